WITH RECURSIVE contacts AS (
  SELECT * FROM (
    SELECT customer_id, 'email' AS kind, lower(trim(email, ' ')) AS value FROM customer_master
    UNION
    SELECT customer_id, 'phone', regexp_replace(unnest(phones), '[^0-9]', '', 'g')
    FROM customer_master
  )
  WHERE value != ''
),
spokes AS (
  SELECT customer_id, min(customer_id) OVER (PARTITION BY kind, value) AS hub FROM contacts
),
links (one, other) AS (SELECT customer_id, hub FROM spokes UNION SELECT hub, customer_id FROM spokes),
reached (customer_id, origin) AS (
  SELECT customer_id, customer_id FROM customer_master
  UNION
  SELECT other, origin FROM reached JOIN links ON customer_id = one WHERE origin < other
)
SELECT customer_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached
GROUP BY customer_id
