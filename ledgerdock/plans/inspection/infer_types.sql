SELECT batch_id, column_name, ${first_fitting_type} AS inferred_type, count(value) AS non_null_count
FROM (
  SELECT
    *,
    if(regexp_full_match(value, '-?(0|[1-9][0-9]*)(\.[0-9]+)?'), value, NULL) AS number,
    value > '0001' AND TRY_CAST(value[:10] AS DATE) IS NOT NULL AS has_day,
    has_day AND regexp_full_match(value, '\d{4}-\d\d-\d\d') AS is_date,
    has_day AND regexp_full_match(value, '\d{4}-\d\d-\d\d ([01]\d|2[0-3])(:[0-5]\d){2}(\.\d{1,6})?')
      AS is_timestamp
  FROM (SELECT * REPLACE (nullif(value, '') AS value) FROM (${staged_cells}))
)
GROUP BY batch_id, column_name
