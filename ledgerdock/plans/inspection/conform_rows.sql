SELECT
  row_id,
  failed = '' AS is_good,
  nullif(failed, '') AS failed_columns,
  nullif(concat_ws('|',
    if(failed LIKE '%transaction_id%', transaction_id, NULL),
    if(failed LIKE '%customer_id%', customer_id, NULL),
    if(failed LIKE '%transaction_date%', transaction_date, NULL),
    if(failed LIKE '%amount%', amount, NULL)
  ), '') AS failed_values,
  if(is_good, typed_id, NULL) AS transaction_id,
  if(is_good, typed_customer, NULL) AS customer_id,
  if(is_good, typed_date, NULL) AS transaction_date,
  if(is_good, typed_amount, NULL) AS amount,
  if(is_good, nullif(receipt, ''), NULL) AS receipt,
  NULL::VARCHAR AS currency
FROM (SELECT *, ${typed_values} FROM txn_staging)
