WITH cells AS (
  SELECT 'txn_ledger.' || name AS name, value
  FROM (SELECT transaction_id::VARCHAR AS transaction_id, customer_id::VARCHAR AS customer_id,
          status, priority, receipt, note FROM txn_ledger)
  UNPIVOT INCLUDE NULLS (value FOR name IN (*))
  UNION ALL
  SELECT 'customer_master.' || name, value
  FROM (SELECT customer_id::VARCHAR AS customer_id, nation_id::VARCHAR AS nation_id,
          parent_id::VARCHAR AS parent_id, customer_name, segment, email FROM customer_master)
  UNPIVOT INCLUDE NULLS (value FOR name IN (*))
  UNION ALL
  SELECT 'nation_codes.' || name, value
  FROM (SELECT nation_id::VARCHAR AS nation_id, nation_name, region_name FROM nation_codes)
  UNPIVOT INCLUDE NULLS (value FOR name IN (*))
), counts AS (
  SELECT name, nullif(value, '') AS value, count(*) AS n FROM cells GROUP BY ALL
), totals AS (
  SELECT name, count(value) AS n_values, sum(n) FILTER (value IS NOT NULL) AS filled,
    count(value) = sum(n) AS is_key
  FROM counts GROUP BY name
), described AS (
  FROM counts JOIN totals USING (name)
)
SELECT
  source.name AS source_column,
  target.name AS target_column,
  source.n_values AS source_values,
  count(*) AS shared_values,
  sum(source.n) / any_value(source.filled) AS row_coverage,
  target.is_key AS target_is_key,
  sum(source.n * target.n)::BIGINT AS join_rows
FROM described source JOIN described target
  ON source.value = target.value AND source.name != target.name
GROUP BY ALL
