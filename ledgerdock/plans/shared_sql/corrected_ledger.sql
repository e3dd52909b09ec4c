-- The ledger after each transaction's last correction.
SELECT transaction_id, customer_id, transaction_date, amount, status, priority, change_id
FROM txn_corrections
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY changed_at DESC, change_id DESC) = 1
  AND NOT is_deleted
UNION ALL
SELECT transaction_id, customer_id, transaction_date, amount, status, priority, NULL
FROM txn_ledger ANTI JOIN txn_corrections USING (transaction_id)
