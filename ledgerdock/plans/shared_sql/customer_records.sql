-- Each record of each decodable upload without a repeated name, with its fields as text.
WITH lines AS (${upload_lines}),
headers AS (
  SELECT
    upload_id,
    list_transform(fields, lambda name:
      if(lower(trim(name, ' ')) = 'имя', 'customer_name', lower(trim(name, ' ')))) AS names
  FROM lines
  WHERE line_number = 1
)
SELECT
  upload_id,
  len(fields) != len(names) AS is_malformed,
  nullif(fields[list_position(names, 'customer_id')], '') AS customer_id,
  nullif(fields[list_position(names, 'customer_name')], '') AS customer_name,
  nullif(fields[list_position(names, 'nation_id')], '') AS nation_id,
  nullif(fields[list_position(names, 'balance')], '') AS balance,
  nullif(fields[list_position(names, 'segment')], '') AS segment
FROM lines JOIN headers USING (upload_id)
WHERE line_number > 1 AND len(list_distinct(names)) = len(names)
