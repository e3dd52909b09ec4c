WITH compared AS (
  SELECT *, first_value(names) OVER (PARTITION BY folder ORDER BY received_at, file_id) AS baseline
  FROM (${transaction_headers})
)
SELECT
  file_id, folder,
  names = baseline AS same_header,
  coalesce(array_to_string(list_sort(list_distinct(
    list_filter(baseline, lambda name: NOT list_contains(names, name)))), ','), '') AS missing_columns,
  coalesce(array_to_string(list_sort(list_distinct(
    list_filter(names, lambda name: NOT list_contains(baseline, name)))), ','), '') AS extra_columns,
  bool_and(names = baseline) OVER (PARTITION BY folder) AS folder_readable
FROM compared
