SELECT
  record_id, outcome,
  if(outcome = 'rejected', failed, NULL) AS failed_columns,
  if(outcome = 'loaded', typed_id, NULL) AS transaction_id,
  if(outcome = 'loaded', typed_customer, NULL) AS customer_id,
  if(outcome = 'loaded', typed_date, NULL) AS transaction_date,
  if(outcome = 'loaded', typed_amount, NULL) AS amount,
  if(outcome = 'loaded', status, NULL) AS status
FROM (${record_outcomes})
