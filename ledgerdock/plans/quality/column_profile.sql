WITH cells AS (${staged_cells}),
commonest AS (
  SELECT column_name, value AS top_value, count(*) AS top_count
  FROM cells
  WHERE value != ''
  GROUP BY column_name, value
  QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value) = 1
)
SELECT
  column_name,
  count(batch_id) AS row_count,
  count(batch_id) - count(value) AS null_count,
  count(*) FILTER (value = '') AS empty_count,
  count(DISTINCT nullif(value, '')) AS distinct_count,
  min(length(nullif(value, '')))::INTEGER AS min_length,
  max(length(nullif(value, '')))::INTEGER AS max_length,
  top_value, top_count
FROM (SELECT column_name FROM (DESCRIBE txn_staging) WHERE column_type = 'VARCHAR')
LEFT JOIN cells USING (column_name)
LEFT JOIN commonest USING (column_name)
GROUP BY ALL
