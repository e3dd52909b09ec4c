SELECT
  segment,
  count(*) AS n_transactions,
  count(DISTINCT customer_id) AS n_customers,
  sum(amount)::DOUBLE AS revenue
FROM txn_ledger JOIN customer_master USING (customer_id)
GROUP BY segment
