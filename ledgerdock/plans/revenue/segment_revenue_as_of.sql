WITH updates AS (
  SELECT customer_id, changed_at, segment
  FROM customer_updates
  QUALIFY row_number() OVER (PARTITION BY customer_id, changed_at ORDER BY update_id DESC) = 1
)
SELECT
  year(recorded_at)::INTEGER AS year,
  if(updates.customer_id IS NULL, register.segment, updates.segment) AS segment,
  count(*) AS n_transactions,
  sum(amount)::DOUBLE AS revenue
FROM txn_ledger AS ledger
ASOF LEFT JOIN updates ON ledger.customer_id = updates.customer_id AND recorded_at >= changed_at
LEFT JOIN customer_master AS register ON ledger.customer_id = register.customer_id
WHERE updates.customer_id IS NOT NULL OR register.customer_id IS NOT NULL
GROUP BY ALL
