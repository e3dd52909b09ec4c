SELECT
  status,
  'year''s end; --' AS label,
  count(*) FILTER (transaction_date < '2000-01-01') AS rows_before,
  coalesce(sum(amount) FILTER (transaction_date < '2000-01-01'), 0)::DOUBLE AS revenue_before,
  count(*) AS rows_after,
  coalesce(sum(amount), 0)::DOUBLE AS revenue_after
FROM txn_ledger
WHERE transaction_date IS NOT NULL
GROUP BY status
