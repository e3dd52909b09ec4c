-- A value is wrapped in a list so that null is counted as one of the distinct values.
SELECT
  transaction_id,
  count(*) AS n_rows,
  count(DISTINCT entry) AS n_versions,
  if(n_versions = 1, 'copy', 'conflict') AS kind,
  concat_ws(',',
    if(count(DISTINCT [customer_id]) > 1, 'customer_id', NULL),
    if(count(DISTINCT [transaction_date]) > 1, 'transaction_date', NULL),
    if(count(DISTINCT [amount]) > 1, 'amount', NULL),
    if(count(DISTINCT [status]) > 1, 'status', NULL),
    if(count(DISTINCT [priority]) > 1, 'priority', NULL),
    if(count(DISTINCT [receipt]) > 1, 'receipt', NULL),
    if(count(DISTINCT [note]) > 1, 'note', NULL),
    if(count(DISTINCT [recorded_at]) > 1, 'recorded_at', NULL)
  ) AS differing_columns
FROM txn_ledger AS entry
GROUP BY transaction_id
HAVING count(*) > 1
