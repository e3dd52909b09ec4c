SELECT DISTINCT * FROM txn_ledger
