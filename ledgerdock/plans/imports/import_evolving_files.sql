WITH mentions AS (
  SELECT name, false AS is_added, NULL AS received_at, NULL AS file_id, place
  FROM (VALUES ('transaction_id', 1), ('amount', 2)) AS declared (name, place)
  UNION ALL
  SELECT unnest(names), true, received_at, file_id, generate_subscripts(names, 1)
  FROM (${transaction_headers})
  WHERE NOT is_bad_header
),
firsts AS (
  SELECT * FROM mentions
  QUALIFY row_number() OVER (PARTITION BY name ORDER BY is_added, received_at, file_id) = 1
),
loaded AS (SELECT * FROM (${transaction_records}) WHERE NOT is_bad_header AND NOT is_malformed),
cells AS (SELECT unnest(names) AS name, unnest(fields) AS value FROM loaded)
SELECT
  name AS column_name,
  (row_number() OVER (ORDER BY is_added, received_at, file_id, place))::INTEGER AS position,
  file_id AS added_by_file,
  (SELECT count(*) FROM loaded) AS row_count,
  (SELECT count(*) FROM cells WHERE cells.name = firsts.name AND value != '') AS non_null_count
FROM firsts
