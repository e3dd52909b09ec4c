WITH days AS (
  SELECT customer_id, transaction_date, coalesce(sum(amount), 0) AS spend
  FROM txn_ledger
  WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL
  GROUP BY ALL
)
SELECT
  customer_id, transaction_date,
  spend::DOUBLE AS day_spend,
  (sum(spend) OVER (by_date RANGE INTERVAL 29 DAYS PRECEDING))::DOUBLE AS spend_30d,
  (sum(spend) OVER by_date)::DOUBLE AS spend_to_date
FROM days
WINDOW by_date AS (PARTITION BY customer_id ORDER BY transaction_date)
