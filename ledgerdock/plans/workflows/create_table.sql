WITH counted (table_name, columns, types, row_count, counts) AS (
  SELECT
    'transaction',
    ['transaction_id', 'customer_id', 'transaction_date', 'amount', 'status', 'priority',
      'receipt', 'note', 'recorded_at'],
    ['BIGINT', 'BIGINT', 'DATE', 'DECIMAL(18,2)', 'STRING', 'STRING', 'STRING', 'STRING',
      'TIMESTAMP_NTZ'],
    count(*),
    [count(transaction_id), count(customer_id), count(transaction_date), count(amount),
      count(status), count(priority), count(receipt), count(note), count(recorded_at)]
  FROM txn_ledger
  UNION ALL
  SELECT
    'customer',
    ['customer_id', 'customer_name', 'nation_id', 'balance', 'segment', 'parent_id', 'email',
      'phones', 'address'],
    ['BIGINT', 'STRING', 'BIGINT', 'DECIMAL(18,2)', 'STRING', 'BIGINT', 'STRING', 'ARRAY<STRING>',
      'STRUCT<`city`: STRING, `postcode`: STRING>'],
    count(*),
    [count(customer_id), count(customer_name), count(nation_id), count(balance), count(segment),
      count(parent_id), count(email), count(phones), count(address)]
  FROM customer_master
)
SELECT *, table_name = 'transaction' AND position <= 4 AS is_declared
FROM (
  SELECT
    table_name,
    unnest(columns) AS column_name,
    generate_subscripts(columns, 1)::INTEGER AS position,
    unnest(types) AS data_type,
    row_count,
    unnest(counts) AS non_null_count
  FROM counted
)
