WITH kinds AS (
  SELECT
    *,
    value > '0001' AND TRY_CAST(value[:10] AS DATE) IS NOT NULL AS has_day,
    CASE
      WHEN regexp_full_match(value, '-?(0|[1-9][0-9]*)(\.[0-9]+)?') THEN 'NUMBER'
      WHEN lower(value) IN ('true', 'false') THEN 'BOOLEAN'
      WHEN has_day AND regexp_full_match(value, '\d{4}-\d\d-\d\d') THEN 'DATE'
      WHEN has_day
        AND regexp_full_match(value, '\d{4}-\d\d-\d\d ([01]\d|2[0-3])(:[0-5]\d){2}(\.\d{1,6})?')
        THEN 'TIMESTAMP'
      ELSE 'TEXT'
    END AS kind
  FROM (${staged_cells})
  WHERE value != ''
)
SELECT
  batch_id, column_name, usual_kind,
  count(*) AS n_values,
  count(*) FILTER (kind != usual_kind) AS n_blocking,
  min(value) FILTER (kind != usual_kind) AS example
FROM (SELECT *, mode(kind) OVER (PARTITION BY batch_id, column_name) AS usual_kind FROM kinds)
WHERE usual_kind != 'TEXT'
GROUP BY batch_id, column_name, usual_kind
HAVING n_blocking > 0 AND n_blocking * 5 <= n_values
