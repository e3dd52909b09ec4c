WITH spelled AS (
  SELECT upload_id, encoding, regexp_replace(hex(content), '..', '\0 ', 'g') AS bytes
  FROM customer_csv_files
), judged AS (
  SELECT *,
    [try(decode(unhex(replace(line, ' ', '')))) IS NULL FOR line IN split(bytes, '0A ')] AS are_bad
  FROM spelled
)
SELECT
  upload_id,
  CASE
    WHEN NOT regexp_matches(bytes, '[89A-F]. ') THEN 'ASCII'
    WHEN NOT list_contains(are_bad, true) THEN 'UTF-8'
    WHEN NOT contains(bytes, '98 ') THEN 'windows-1251'
    ELSE 'unknown'
  END AS detected,
  len([1 FOR is_bad IN are_bad IF is_bad]) AS bad_lines,
  list_position(are_bad, true)::BIGINT AS first_bad_line,
  detected IN ('ASCII', 'UTF-8') AS default_safe,
  detected IN ('ASCII', if(encoding = 'windows-1251', encoding, 'UTF-8')) AS label_safe
FROM judged
