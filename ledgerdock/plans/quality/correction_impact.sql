SELECT
  date_trunc('month', transaction_date)::DATE AS month,
  count(*) FILTER (side = -1) - count(*) FILTER (side = 1 AND change_id IS NULL) AS rows_removed,
  count(change_id) AS rows_added,
  coalesce(sum(side * amount::DECIMAL(28,2)), 0)::DOUBLE AS revenue_change
FROM (
  SELECT transaction_date, amount, change_id, 1 AS side FROM (${corrected_ledger})
  UNION ALL
  SELECT transaction_date, amount, NULL, -1 FROM txn_ledger
)
GROUP BY month
HAVING rows_removed + rows_added > 0
