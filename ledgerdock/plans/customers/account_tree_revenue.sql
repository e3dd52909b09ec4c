WITH RECURSIVE accounts AS (
  SELECT customer_id, parent_id, coalesce(sum(amount), 0) AS own
  FROM customer_master LEFT JOIN txn_ledger USING (customer_id)
  GROUP BY ALL
),
paths AS (
  SELECT customer_id, own, [customer_id] AS path
  FROM accounts
  WHERE parent_id IS NULL OR parent_id NOT IN (SELECT customer_id FROM accounts)
  UNION ALL
  SELECT child.customer_id, child.own, list_append(path, child.customer_id)
  FROM paths JOIN accounts AS child ON child.parent_id = paths.customer_id
),
trees AS (
  SELECT customer_id, sum(own) AS total
  FROM (SELECT unnest(path) AS customer_id, own FROM paths)
  GROUP BY customer_id
)
SELECT
  customer_id,
  path[1] AS root_id,
  (len(path) - 1)::INTEGER AS depth,
  accounts.own::DOUBLE AS own_revenue,
  total::DOUBLE AS tree_revenue
FROM accounts LEFT JOIN paths USING (customer_id) LEFT JOIN trees USING (customer_id)
