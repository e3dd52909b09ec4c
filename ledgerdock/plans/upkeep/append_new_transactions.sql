SELECT
  typed_id AS transaction_id, typed_customer AS customer_id, typed_date AS transaction_date,
  typed_amount AS amount, nullif(status, '') AS status, nullif(priority, '') AS priority, row_id
FROM (SELECT *, ${typed_values} FROM txn_staging)
WHERE failed = '' AND typed_id IS NOT NULL
  AND typed_id NOT IN (SELECT transaction_id FROM txn_ledger)
QUALIFY row_id = min(row_id) OVER (PARTITION BY typed_id)
