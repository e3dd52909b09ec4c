-- An aggregate over the columns value, number (in plain notation), is_date and is_timestamp.
CASE
  WHEN count(value) = 0 THEN 'STRING'
  WHEN count_if(lower(value) IN ('true', 'false')) = count(value) THEN 'BOOLEAN'
  WHEN count(number) = count(value) THEN CASE
    WHEN bool_and(number NOT LIKE '%.%') AND count(TRY_CAST(number AS BIGINT)) = count(value)
      THEN 'BIGINT'
    WHEN max(len(ltrim(split_part(number, '.', 1), '-'))) + max(len(split_part(number, '.', 2))) <= 18
      THEN 'DECIMAL(18,' || max(len(split_part(number, '.', 2))) || ')'
    WHEN max(len(ltrim(split_part(number, '.', 1), '-'))) + max(len(split_part(number, '.', 2))) <= 38
      THEN 'DECIMAL(38,' || max(len(split_part(number, '.', 2))) || ')'
    ELSE 'STRING'
  END
  WHEN count_if(is_date) = count(value) THEN 'DATE'
  WHEN count_if(is_timestamp) = count(value) THEN 'TIMESTAMP_NTZ'
  ELSE 'STRING'
END
