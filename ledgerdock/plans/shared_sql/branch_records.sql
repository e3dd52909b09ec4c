-- Each branch record that has six fields, with those fields as text.
SELECT
  record_id, branch,
  nullif(fields[1], '') AS transaction_id,
  nullif(fields[2], '') AS customer_id,
  nullif(fields[3], '') AS transaction_date,
  nullif(fields[4], '') AS amount,
  nullif(fields[5], '') AS receipt,
  nullif(fields[6], '') AS note
FROM (
  SELECT *, list_transform(
    regexp_extract_all(';' || raw_text, ';("(?:[^"]|"")*"|[^;]*)', 1),
    lambda field: if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field)
  ) AS fields
  FROM txn_local_records
)
WHERE len(fields) = 6
