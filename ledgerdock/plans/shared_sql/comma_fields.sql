-- An expression: the unquoted fields of the comma-separated record in the column `line`.
list_transform(
  regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1),
  lambda field: if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field)
)
