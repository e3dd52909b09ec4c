SELECT
  record_id, file_id, typed_id AS transaction_id, typed_customer AS customer_id,
  typed_date AS transaction_date, typed_amount AS amount, status, priority
FROM (${record_outcomes})
WHERE outcome = 'loaded'
