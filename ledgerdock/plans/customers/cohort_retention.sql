WITH visits AS (
  SELECT DISTINCT customer_id, date_trunc('month', transaction_date)::DATE AS month
  FROM txn_ledger
  WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL
),
cohorts AS (
  SELECT customer_id, min(month) AS cohort_month, count(*) OVER (PARTITION BY min(month)) AS size
  FROM visits
  GROUP BY customer_id
)
SELECT
  cohort_month,
  date_diff('month', cohort_month, month)::INTEGER AS months_since,
  count(*) AS n_active,
  size AS cohort_size,
  count(*) / size AS retention
FROM visits JOIN cohorts USING (customer_id)
GROUP BY cohort_month, month, size
