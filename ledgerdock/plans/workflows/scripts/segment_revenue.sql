-- Revenue by customer segment. Transactions of unknown customers drop out.

-- name: segment_revenue
WITH spending AS (
  -- One row per customer before the join, however many transactions a customer has.
  SELECT customer_id, count(*) AS n_transactions, sum(amount) AS revenue
  FROM transaction
  GROUP BY customer_id
),
segments AS (
  -- A customer file that was sent twice must not count its customers' transactions twice.
  SELECT DISTINCT customer_id, segment FROM customer
)
SELECT
  segment,
  sum(n_transactions) AS n_transactions,
  count(*) AS n_customers,
  CAST(sum(revenue) AS DOUBLE) AS revenue
FROM spending JOIN segments USING (customer_id)
GROUP BY segment;
