WITH first_try AS (
  SELECT row_id, failed = '' AS is_loaded FROM (SELECT *, ${typed_values} FROM txn_staging)
), cleaned AS (
  SELECT
    row_id,
    nullif(nullif(trim(COLUMNS('^(transaction_id|customer_id|transaction_date|amount)$'), ' '),
      'NULL'), 'n/a')
  FROM txn_staging
), widened AS (
  SELECT * REPLACE (
    regexp_replace(transaction_date, '^([0-9]{2})\.([0-9]{2})\.([0-9]{4})$', '\3-\2-\1')
      AS transaction_date,
    regexp_replace(amount, '^(-?[0-9]+),([0-9]{1,2})$', '\1.\2') AS amount
  )
  FROM cleaned
)
SELECT
  row_id,
  CASE WHEN is_loaded THEN 'loaded' WHEN failed = '' THEN 'recovered' ELSE 'quarantined' END
    AS outcome,
  nullif(failed, '') AS failed_columns,
  if(failed = '', typed_id, NULL) AS transaction_id,
  if(failed = '', typed_customer, NULL) AS customer_id,
  if(failed = '', typed_date, NULL) AS transaction_date,
  if(failed = '', typed_amount, NULL) AS amount
FROM (SELECT *, ${typed_values} FROM widened) JOIN first_try USING (row_id)
