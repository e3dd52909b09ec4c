SELECT transaction_id, customer_id, transaction_date, amount, status, priority
FROM txn_ledger
WHERE year(transaction_date) = 2000 AND status = 'F' AND amount >= 250000
