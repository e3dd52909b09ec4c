-- One row per staged row and text column, nulls included.
SELECT batch_id, column_name, value
FROM txn_staging UNPIVOT INCLUDE NULLS (value FOR column_name IN (
  transaction_id, customer_id, transaction_date, amount, status, priority, receipt, note, online,
  posted_at, bank_ref
))
