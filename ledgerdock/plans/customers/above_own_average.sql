SELECT transaction_id, customer_id, amount, total::DOUBLE / n AS customer_mean
FROM (
  SELECT *, sum(amount) OVER own AS total, count(amount) OVER own AS n
  FROM txn_ledger
  WHERE customer_id IS NOT NULL
  WINDOW own AS (PARTITION BY customer_id)
)
WHERE amount::DECIMAL(38,2) * n > total
