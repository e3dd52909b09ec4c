-- Transactions by customer segment, priority and year. Unknown customers have no segment.

-- name: priority_revenue
WITH spending AS (
  -- A few rows per customer before the join, however many transactions a customer has.
  SELECT
    customer_id,
    priority,
    year(transaction_date) AS year,
    count(*) AS n_transactions,
    sum(amount) AS revenue,
    sum(length(note)) AS note_chars
  FROM transaction
  GROUP BY ALL
)
SELECT
  string(segment) AS segment,
  string(priority) AS priority,
  year,
  sum(n_transactions) AS n_transactions,
  count(customer_id) AS n_customers,
  CAST(sum(revenue) AS DOUBLE) AS revenue,
  sum(note_chars) AS note_chars
FROM spending LEFT JOIN (SELECT DISTINCT customer_id, segment FROM customer) USING (customer_id)
GROUP BY ALL;
