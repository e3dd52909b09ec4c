SELECT branch, column_name, ${first_fitting_type} AS inferred_type, count(value) AS non_null_count
FROM (
  SELECT
    *,
    if(regexp_full_match(value, '-?(0|[1-9]\d*|[1-9]\d{0,2}( \d{3})+)(,\d+)?'),
      replace(replace(value, ' ', ''), ',', '.'), NULL) AS number,
    regexp_full_match(value, '\d\d\.\d\d\.\d{4}') AND value NOT LIKE '%0000'
      AND try_strptime(value, '%d.%m.%Y') IS NOT NULL AS is_date,
    false AS is_timestamp
  FROM (${branch_records}) UNPIVOT INCLUDE NULLS (
    value FOR column_name IN (transaction_id, customer_id, transaction_date, amount, receipt, note)
  )
)
GROUP BY branch, column_name
