SELECT
  date_trunc('month', transaction_date)::DATE AS month,
  count(*) AS n_transactions,
  count(DISTINCT customer_id) AS n_customers,
  sum(amount)::DOUBLE AS revenue
FROM txn_ledger
GROUP BY month
