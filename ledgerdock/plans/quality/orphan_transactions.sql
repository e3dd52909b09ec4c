SELECT
  customer_id,
  count(*) AS n_transactions,
  sum(amount)::DOUBLE AS revenue,
  min(transaction_date) AS first_date,
  max(transaction_date) AS last_date
FROM txn_ledger ANTI JOIN customer_master USING (customer_id)
GROUP BY customer_id
