-- An analysis of the customers and transactions of the year :year, in four results.
-- The first column of each result names its rows, and all the others are numbers.

-- name: customer_months
-- The only scan of the transactions; everything below starts from these totals.
CREATE TABLE customer_months USING parquet AS
SELECT
  customer_id,
  trunc(transaction_date, 'month') AS month,
  count(*) AS n_transactions,
  count(amount) AS n_amounts,
  sum(amount) AS revenue
FROM transaction
WHERE transaction_date BETWEEN make_date(:year, 1, 1) AND make_date(:year, 12, 31)
GROUP BY ALL;

-- name: months
SELECT
  month,
  sum(n_transactions) AS n_transactions,
  count(customer_id) AS n_customers,
  sum(revenue) AS revenue,
  try_divide(double(sum(revenue)), sum(n_amounts)) AS average_amount,
  try_divide(double(sum(revenue)), double(sum(sum(revenue)) OVER ())) AS revenue_share
FROM customer_months
GROUP BY month;

-- name: regular_customers
-- The registered customers who bought in every month of the year.
WITH regulars AS (
  SELECT
    customer_id,
    sum(n_transactions) AS n_transactions,
    double(sum(revenue)) / 12 AS monthly_revenue,
    try_divide(double(sum(revenue)), sum(n_amounts)) AS average_amount
  FROM customer_months
  GROUP BY customer_id
  HAVING count(*) = 12
)
SELECT * FROM regulars LEFT SEMI JOIN customer USING (customer_id);

-- name: segments
SELECT
  segment,
  count(DISTINCT customer_id) AS n_customers,
  sum(n_transactions) AS n_transactions,
  sum(revenue) AS revenue
FROM customer_months JOIN customer USING (customer_id)
GROUP BY segment;

-- name: active_months
-- Registered customers by the number of months in which they bought, 0 included.
WITH activity AS (
  SELECT customer_id, count(*) AS months, sum(revenue) AS revenue
  FROM customer_months
  GROUP BY customer_id
)
SELECT coalesce(months, 0) AS active_months, count(*) AS n_customers, sum(revenue) AS revenue
FROM customer LEFT JOIN activity USING (customer_id)
GROUP BY ALL;
