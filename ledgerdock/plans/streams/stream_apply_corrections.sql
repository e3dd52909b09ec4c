SELECT
  date_trunc('month', transaction_date)::DATE AS month,
  count(*) AS n_transactions,
  count(change_id) AS n_corrected,
  sum(amount)::DOUBLE AS revenue
FROM (${corrected_ledger})
GROUP BY month
