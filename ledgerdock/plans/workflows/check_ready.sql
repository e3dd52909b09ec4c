SELECT 'transaction' AS table_name, 'transaction_id' AS column_name, count(*) AS row_count,
  count(transaction_id) AS non_null_count, if(count(*) = 0, 'empty', 'ok') AS status
FROM txn_ledger
UNION ALL
SELECT 'transaction', unnest(['customer_id', 'transaction_date', 'amount']), count(*),
  unnest([count(customer_id), count(transaction_date), count(amount)]),
  if(count(*) = 0, 'empty', 'ok')
FROM txn_ledger
UNION ALL
SELECT 'transaction', 'currency', count(*), NULL, 'missing_column' FROM txn_ledger
UNION ALL
SELECT 'customer', unnest(['customer_id', 'segment', 'balance']), count(*),
  unnest([count(customer_id), count(segment), count(balance)]), if(count(*) = 0, 'empty', 'ok')
FROM customer_master
UNION ALL
VALUES
  ('refund', 'amount', 0, 0, 'empty'),
  ('refund', 'reason', 0, NULL, 'missing_column'),
  ('pending', 'amount', NULL, NULL, 'missing_table')
