WITH named AS (
  SELECT
    *,
    if(lower(trim(source_name, ' ')) = 'имя', 'customer_name', trim(source_name, ' ')) AS column_name
  FROM (
    SELECT
      upload_id,
      generate_subscripts(fields, 1)::INTEGER AS position,
      unnest(fields) AS source_name
    FROM (${upload_lines})
    WHERE line_number = 1
  )
)
SELECT *, count(*) OVER (PARTITION BY upload_id, lower(column_name)) > 1 AS collides
FROM named
