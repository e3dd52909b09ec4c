-- Columns: the four transaction values that are not text, converted, and which of them fail.
if(regexp_full_match(transaction_id, '-?[0-9]+'), TRY_CAST(transaction_id AS BIGINT), NULL)
  AS typed_id,
if(regexp_full_match(customer_id, '-?[0-9]+'), TRY_CAST(customer_id AS BIGINT), NULL)
  AS typed_customer,
if(regexp_full_match(transaction_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND transaction_date > '0001',
  TRY_CAST(transaction_date AS DATE), NULL) AS typed_date,
if(regexp_full_match(amount, '-?[0-9]+(\.[0-9]{1,2}0*)?'), TRY_CAST(amount AS DECIMAL(18,2)), NULL)
  AS typed_amount,
concat_ws(',',
  if(transaction_id != '' AND typed_id IS NULL, 'transaction_id', NULL),
  if(customer_id != '' AND typed_customer IS NULL, 'customer_id', NULL),
  if(transaction_date != '' AND typed_date IS NULL, 'transaction_date', NULL),
  if(amount != '' AND typed_amount IS NULL, 'amount', NULL)
) AS failed
