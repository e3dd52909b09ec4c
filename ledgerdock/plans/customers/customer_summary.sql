SELECT
  customer_id, customer_name,
  count(transaction_id) AS n_transactions,
  coalesce(sum(amount), 0)::DOUBLE AS revenue,
  min(transaction_date) AS first_date,
  max(transaction_date) AS last_date
FROM customer_master LEFT JOIN txn_ledger USING (customer_id)
GROUP BY ALL
