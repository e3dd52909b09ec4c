WITH ranked AS (
  SELECT
    customer_id,
    sum(amount) AS own,
    row_number() OVER best_first AS position,
    sum(sum(amount)) OVER best_first AS cumulative,
    sum(sum(amount)) OVER () AS total
  FROM txn_ledger
  WHERE customer_id IS NOT NULL
  GROUP BY customer_id
  HAVING sum(amount) > 0
  WINDOW best_first AS (ORDER BY sum(amount) DESC, customer_id)
)
SELECT
  customer_id, position,
  own::DOUBLE AS revenue,
  cumulative::DOUBLE / total::DOUBLE AS cumulative_share,
  CASE
    WHEN (cumulative - own) * 100 < total * 80 THEN 'A'
    WHEN (cumulative - own) * 100 < total * 95 THEN 'B'
    ELSE 'C'
  END AS revenue_class
FROM ranked
