SELECT customer_id, customer_name, segment
FROM customer_master
WHERE customer_id IN (
  SELECT customer_id FROM txn_ledger WHERE year(transaction_date) = 1998
  INTERSECT
  SELECT customer_id FROM txn_ledger WHERE year(transaction_date) = 1999
  INTERSECT
  SELECT customer_id FROM txn_ledger WHERE year(transaction_date) = 2000
)
