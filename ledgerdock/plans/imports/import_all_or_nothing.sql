WITH files AS (
  SELECT
    file_id,
    CASE
      WHEN headers.is_bad_header THEN 'bad_header'
      WHEN bool_or(is_malformed) THEN 'malformed'
      WHEN bool_or(failed != '') THEN 'rejected'
      ELSE 'loaded'
    END AS outcome,
    count(record_id) AS record_count,
    coalesce(sum(typed_amount), 0) AS total
  FROM (${transaction_headers}) AS headers LEFT JOIN (${record_outcomes}) USING (file_id)
  GROUP BY file_id, headers.is_bad_header
)
SELECT
  file_id, outcome, record_count,
  if(outcome = 'loaded', record_count, 0) AS rows_loaded,
  if(outcome = 'loaded', total, 0)::DOUBLE AS amount_loaded
FROM files
