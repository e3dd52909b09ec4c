SELECT DISTINCT change_id, recorded_at, transaction_id, changed_at, is_deleted
FROM txn_ledger JOIN txn_corrections USING (transaction_id)
WHERE changed_at BETWEEN recorded_at AND recorded_at + INTERVAL 168 HOURS
