SELECT
  date_trunc('month', transaction_date)::DATE AS month,
  count(*) AS n_transactions,
  count(DISTINCT customer_id) AS n_customers,
  sum(amount)::DOUBLE AS revenue,
  count(*) FILTER (recorded_at >= '2001-01-01') AS rows_added
FROM txn_ledger
WHERE transaction_date IS NOT NULL
GROUP BY month
