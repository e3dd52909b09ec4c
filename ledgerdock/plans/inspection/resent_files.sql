WITH contents AS (
  SELECT file_id, list(raw_text ORDER BY raw_text) AS records FROM txn_csv_records GROUP BY file_id
)
SELECT
  file_id,
  first_value(file_id) OVER (PARTITION BY names, records ORDER BY received_at, file_id)
    AS first_file_id,
  len(records) AS record_count
FROM (${transaction_headers}) JOIN contents USING (file_id)
QUALIFY file_id != first_file_id
