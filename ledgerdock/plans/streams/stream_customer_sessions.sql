WITH marked AS (
  SELECT
    customer_id, recorded_at, amount,
    recorded_at > lag(recorded_at) OVER (PARTITION BY customer_id ORDER BY recorded_at)
      + INTERVAL 30 MINUTES AS starts_anew
  FROM txn_ledger
  WHERE customer_id IS NOT NULL
)
SELECT
  customer_id,
  min(recorded_at) AS session_start,
  max(recorded_at) AS session_end,
  count(*) AS n_transactions,
  sum(amount)::DOUBLE AS revenue
FROM (
  SELECT
    *,
    count(*) FILTER (starts_anew) OVER (PARTITION BY customer_id ORDER BY recorded_at) AS number
  FROM marked
)
GROUP BY customer_id, number
