SELECT
  customer_id,
  (row_number() OVER (
    PARTITION BY customer_id ORDER BY amount DESC, transaction_id, transaction_date NULLS LAST
  ))::INTEGER AS position,
  transaction_id, transaction_date, amount
FROM txn_ledger
WHERE customer_id IS NOT NULL AND amount IS NOT NULL
QUALIFY position <= 3
