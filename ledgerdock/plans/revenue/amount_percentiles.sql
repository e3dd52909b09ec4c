SELECT
  segment,
  count(*) AS n_amounts,
  min(amount) AS min_amount,
  quantile_cont(amount::DECIMAL(30,8), 0.25)::DECIMAL(30,4)::DOUBLE AS p25,
  quantile_cont(amount::DECIMAL(30,8), 0.5)::DECIMAL(30,4)::DOUBLE AS p50,
  quantile_cont(amount::DECIMAL(30,8), 0.75)::DECIMAL(30,4)::DOUBLE AS p75,
  quantile_cont(amount::DECIMAL(30,8), 0.99)::DECIMAL(30,4)::DOUBLE AS p99,
  max(amount) AS max_amount
FROM txn_ledger JOIN customer_master USING (customer_id)
WHERE amount IS NOT NULL
GROUP BY segment
