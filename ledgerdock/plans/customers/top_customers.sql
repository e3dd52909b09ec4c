SELECT
  (row_number() OVER (ORDER BY sum(amount) DESC, customer_id))::INTEGER AS position,
  customer_id, customer_name,
  sum(amount)::DOUBLE AS revenue
FROM txn_ledger JOIN customer_master USING (customer_id)
WHERE amount IS NOT NULL
GROUP BY customer_id, customer_name
QUALIFY position <= 10
