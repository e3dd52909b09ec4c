-- Each transaction file with its column names.
SELECT
  *,
  len(list_distinct(names)) < len(names) AS repeats_name,
  repeats_name OR list_contains(names, '') AS is_bad_header
FROM (
  SELECT *, list_transform(${comma_fields}, lambda name: lower(trim(name, ' '))) AS names
  FROM (SELECT file_id, folder, received_at, header_line AS line FROM txn_csv_files)
)
