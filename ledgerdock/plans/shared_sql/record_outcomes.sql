-- Each transaction record with its converted values and what an import does with it.
SELECT
  *,
  CASE
    WHEN names IS NULL OR is_bad_header THEN 'bad_header'
    WHEN is_malformed THEN 'malformed'
    WHEN failed != '' THEN 'rejected'
    ELSE 'loaded'
  END AS outcome
FROM (SELECT *, ${typed_values} FROM (${transaction_records}))
