WITH checked AS (
  SELECT
    *,
    CASE
      WHEN column_name IN ('transaction_id', 'customer_id') THEN CASE
        WHEN NOT regexp_full_match(value, '-?[0-9]+') THEN 'bad_format'
        WHEN TRY_CAST(value AS BIGINT) IS NULL THEN 'out_of_range'
      END
      WHEN column_name = 'transaction_date' THEN CASE
        WHEN NOT regexp_full_match(value, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN 'bad_format'
        WHEN value < '0001' OR TRY_CAST(value AS DATE) IS NULL THEN 'out_of_range'
      END
      WHEN column_name = 'amount' THEN CASE
        WHEN NOT regexp_full_match(value, '-?[0-9]+(\.[0-9]+)?') THEN 'bad_format'
        WHEN regexp_matches(value, '^-?0*[1-9][0-9]{16}') THEN 'out_of_range'
        WHEN regexp_matches(value, '\.[0-9]{2}0*[1-9]') THEN 'would_round'
      END
    END AS reason
  FROM (${staged_cells})
  WHERE value != ''
)
SELECT batch_id, column_name, reason, count(*) AS n_values, min(value) AS example
FROM checked
WHERE reason IS NOT NULL
GROUP BY ALL
