WITH months AS (
  SELECT date_trunc('month', transaction_date)::DATE AS month, coalesce(sum(amount), 0) AS total
  FROM txn_ledger
  WHERE transaction_date IS NOT NULL
  GROUP BY month
)
SELECT
  month,
  total::DOUBLE AS revenue,
  (lag(total) OVER (ORDER BY month))::DOUBLE AS previous_revenue,
  (sum(total) OVER (ORDER BY month))::DOUBLE AS running_revenue
FROM months
