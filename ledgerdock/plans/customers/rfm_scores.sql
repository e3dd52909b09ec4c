WITH behaviour AS (
  SELECT
    customer_id,
    (max(max(transaction_date)) OVER () - max(transaction_date))::INTEGER AS recency_days,
    count(*) AS frequency,
    coalesce(sum(amount), 0) AS total,
    count(*) OVER () AS n
  FROM txn_ledger
  WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL
  GROUP BY customer_id
)
SELECT
  customer_id, recency_days, frequency,
  total::DOUBLE AS revenue,
  (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // n)::INTEGER AS r_score,
  (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // n)::INTEGER AS f_score,
  (1 + 5 * (rank() OVER (ORDER BY total) - 1) // n)::INTEGER AS m_score
FROM behaviour
