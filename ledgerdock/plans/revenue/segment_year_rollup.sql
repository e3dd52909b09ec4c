SELECT
  (grouping(segment) + grouping(year))::INTEGER AS level,
  segment, year,
  count(*) AS n_transactions,
  sum(amount)::DOUBLE AS revenue
FROM (SELECT *, year(transaction_date)::INTEGER AS year FROM txn_ledger)
JOIN customer_master USING (customer_id)
GROUP BY ROLLUP (segment, year)
HAVING count(*) > 0
