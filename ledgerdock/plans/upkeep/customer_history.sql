WITH versions AS (
  SELECT customer_id, segment, nation_id, changed_at AS valid_from
  FROM customer_updates
  QUALIFY row_number() OVER (PARTITION BY customer_id, changed_at ORDER BY update_id DESC) = 1
  UNION ALL
  SELECT customer_id, segment, nation_id, NULL FROM customer_master
),
changes AS (
  SELECT * FROM versions
  WINDOW in_order AS (PARTITION BY customer_id ORDER BY valid_from NULLS FIRST)
  QUALIFY row_number() OVER in_order = 1
    OR segment IS DISTINCT FROM lag(segment) OVER in_order
    OR nation_id IS DISTINCT FROM lag(nation_id) OVER in_order
)
SELECT
  customer_id,
  (row_number() OVER in_order)::INTEGER AS version,
  segment, nation_id, valid_from,
  lead(valid_from) OVER in_order AS valid_to,
  lead(valid_from) OVER in_order IS NULL AS is_current
FROM changes
WINDOW in_order AS (PARTITION BY customer_id ORDER BY valid_from NULLS FIRST)
