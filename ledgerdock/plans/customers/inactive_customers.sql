SELECT customer_id, customer_name, segment
FROM customer_master AS register
WHERE NOT EXISTS (
  SELECT 1 FROM txn_ledger
  WHERE customer_id = register.customer_id AND year(transaction_date) = 2000
)
