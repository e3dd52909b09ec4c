WITH deciding AS (
  SELECT * FROM customer_updates
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY changed_at DESC, update_id DESC) = 1
)
SELECT
  new.customer_id, new.customer_name, new.nation_id, new.balance, new.segment, new.changed_at,
  CASE
    WHEN old.customer_id IS NULL THEN 'inserted'
    WHEN new.customer_name IS DISTINCT FROM old.customer_name
      OR new.nation_id IS DISTINCT FROM old.nation_id
      OR new.balance IS DISTINCT FROM old.balance
      OR new.segment IS DISTINCT FROM old.segment THEN 'updated'
    ELSE 'unchanged'
  END AS action
FROM deciding AS new LEFT JOIN customer_master AS old ON new.customer_id = old.customer_id
UNION ALL
SELECT customer_id, customer_name, nation_id, balance, segment, NULL, 'unchanged'
FROM customer_master ANTI JOIN deciding USING (customer_id)
