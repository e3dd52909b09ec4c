SELECT transaction_date, segment, count(*) AS n_transactions, sum(amount)::DOUBLE AS revenue
FROM txn_ledger JOIN customer_master USING (customer_id)
WHERE transaction_date IS NOT NULL
GROUP BY ALL
