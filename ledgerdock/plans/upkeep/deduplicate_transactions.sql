SELECT
  transaction_id, customer_id, transaction_date, amount, status, priority, recorded_at,
  count(*) OVER (PARTITION BY transaction_id) - 1 AS rows_dropped
FROM txn_ledger
QUALIFY row_number() OVER (
  PARTITION BY transaction_id
  ORDER BY recorded_at DESC, amount DESC NULLS LAST, customer_id DESC NULLS LAST,
    transaction_date DESC NULLS LAST, status DESC NULLS LAST, priority DESC NULLS LAST
) = 1
