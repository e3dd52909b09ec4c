WITH numbered AS (
  SELECT
    *,
    row_number() OVER in_order AS number,
    transaction_date - lag(transaction_date) OVER in_order AS gap
  FROM txn_ledger
  WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL
  WINDOW in_order AS (
    PARTITION BY customer_id ORDER BY transaction_date, transaction_id, amount NULLS FIRST
  )
)
SELECT
  customer_id,
  first(transaction_id ORDER BY number) AS first_transaction_id,
  min(transaction_date) AS first_date,
  first(amount ORDER BY number) AS first_amount,
  last(transaction_id ORDER BY number) AS last_transaction_id,
  max(transaction_date) AS last_date,
  last(amount ORDER BY number) AS last_amount,
  nullif(max(gap), 0)::INTEGER AS longest_gap_days
FROM numbered
GROUP BY customer_id
