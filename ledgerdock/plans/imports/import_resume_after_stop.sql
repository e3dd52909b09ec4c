SELECT
  batch_id,
  count(*) FILTER (failed = '') AS rows_loaded,
  count(*) FILTER (failed != '') AS rows_quarantined,
  coalesce(sum(typed_amount) FILTER (failed = ''), 0)::DOUBLE AS amount_loaded
FROM (SELECT *, ${typed_values} FROM txn_staging)
GROUP BY batch_id
