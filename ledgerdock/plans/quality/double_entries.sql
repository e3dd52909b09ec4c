SELECT
  customer_id, transaction_date, amount,
  count(*) AS n_ids,
  min(transaction_id) AS first_id,
  max(transaction_id) AS last_id,
  (sum(amount) - amount)::DOUBLE AS amount_at_stake
FROM (SELECT DISTINCT transaction_id, customer_id, transaction_date, amount FROM txn_ledger)
WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL AND amount IS NOT NULL
GROUP BY customer_id, transaction_date, amount
HAVING count(*) > 1
