-- Each transaction record with its fields as text; `names` is null if its file is unknown.
SELECT
  record_id, file_id, names, fields, is_bad_header,
  len(fields) != len(names) AS is_malformed,
  nullif(fields[list_position(names, 'transaction_id')], '') AS transaction_id,
  nullif(fields[list_position(names, 'customer_id')], '') AS customer_id,
  nullif(fields[list_position(names, 'transaction_date')], '') AS transaction_date,
  nullif(fields[list_position(names, 'amount')], '') AS amount,
  nullif(fields[list_position(names, 'status')], '') AS status,
  nullif(fields[list_position(names, 'priority')], '') AS priority,
  nullif(fields[list_position(names, 'receipt')], '') AS receipt,
  nullif(fields[list_position(names, 'note')], '') AS note
FROM (
  SELECT record_id, file_id, ${comma_fields} AS fields
  FROM (SELECT *, raw_text AS line FROM txn_csv_records)
)
LEFT JOIN (${transaction_headers}) USING (file_id)
