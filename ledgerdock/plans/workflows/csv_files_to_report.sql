WITH transactions AS (
  SELECT typed_customer AS customer_id, typed_amount AS amount
  FROM (${record_outcomes})
  WHERE NOT is_malformed
    AND len(list_distinct(names)) = len(names)
    AND NOT list_has_all(names, ['имя', 'customer_name'])
    AND failed NOT LIKE '%amount%'
),
segments AS (
  SELECT DISTINCT TRY_CAST(customer_id AS BIGINT) AS customer_id, segment
  FROM (${customer_records})
  WHERE NOT is_malformed AND regexp_full_match(customer_id, '-?[0-9]+')
)
SELECT
  segment,
  count(*) AS n_transactions,
  count(DISTINCT customer_id) AS n_customers,
  sum(amount)::DOUBLE AS revenue
FROM transactions JOIN segments USING (customer_id)
GROUP BY segment
