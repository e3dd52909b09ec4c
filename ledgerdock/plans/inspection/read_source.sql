SELECT
  record_id, file_id, is_malformed,
  if(is_malformed, NULL, transaction_id) AS transaction_id,
  if(is_malformed, NULL, customer_id) AS customer_id,
  if(is_malformed, NULL, transaction_date) AS transaction_date,
  if(is_malformed, NULL, amount) AS amount,
  if(is_malformed, NULL, status) AS status,
  if(is_malformed, NULL, priority) AS priority,
  if(is_malformed, NULL, receipt) AS receipt,
  if(is_malformed, NULL, note) AS note
FROM (${transaction_records})
WHERE names IS NOT NULL
