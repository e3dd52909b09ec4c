SELECT
  date_trunc('month', transaction_date)::DATE AS month,
  count(*) AS n_transactions,
  count(*) FILTER (delay > 0) AS n_late,
  count(*) FILTER (delay < 0) AS n_early,
  max(delay)::INTEGER AS max_delay_days,
  count(*) FILTER (after_close) AS n_after_close,
  coalesce(sum(amount) FILTER (after_close), 0)::DOUBLE AS revenue_after_close
FROM (
  SELECT
    *,
    recorded_at::DATE - transaction_date AS delay,
    date_trunc('month', recorded_at) > date_trunc('month', transaction_date) AS after_close
  FROM txn_ledger
  WHERE transaction_date IS NOT NULL
)
GROUP BY month
