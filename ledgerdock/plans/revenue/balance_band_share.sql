SELECT
  CASE
    WHEN balance IS NULL THEN 'unknown'
    WHEN balance < 0 THEN 'negative'
    WHEN balance < 5000 THEN 'low'
    ELSE 'high'
  END AS band,
  count(*) AS n_transactions,
  sum(amount)::DOUBLE AS revenue,
  sum(amount)::DOUBLE / nullif(sum(sum(amount)) OVER (), 0)::DOUBLE AS revenue_share
FROM txn_ledger JOIN customer_master USING (customer_id)
GROUP BY band
