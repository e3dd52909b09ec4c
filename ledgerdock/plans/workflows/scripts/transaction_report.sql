-- Fills a report table with refunds, registered customers' purchases, and rows without an amount.

-- name: create_report
CREATE TABLE report (transaction_id BIGINT, customer_id BIGINT, amount DECIMAL(18,2)) USING parquet;

-- name: add_refunds
INSERT INTO report
SELECT transaction_id, customer_id, amount FROM transaction WHERE amount < 0;

-- name: add_purchases
-- The rows of the busiest customers are matched by broadcast, so that no task gets all of one's.
-- The rows of all other customers are matched by an ordinary join.
INSERT INTO report BY NAME
WITH purchases AS (
  SELECT transaction_id, customer_id, amount FROM transaction WHERE amount > 0
),
busiest AS (
  SELECT customer_id FROM purchases
  GROUP BY customer_id
  ORDER BY count(*) DESC, customer_id
  LIMIT 10000
),
registered AS (
  SELECT /*+ BROADCAST(busiest) */ customer_id
  FROM customer LEFT SEMI JOIN busiest USING (customer_id)
)
SELECT /*+ BROADCAST(registered) */ *
FROM purchases LEFT SEMI JOIN registered USING (customer_id)
UNION ALL
SELECT /*+ BROADCAST(busiest) */ *
FROM purchases
LEFT ANTI JOIN busiest USING (customer_id)
LEFT SEMI JOIN customer USING (customer_id);

-- name: add_unpriced
INSERT INTO report
SELECT transaction_id, customer_id, amount FROM transaction WHERE amount IS NULL;
