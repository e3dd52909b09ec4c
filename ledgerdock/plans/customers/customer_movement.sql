WITH active AS (
  SELECT DISTINCT customer_id, year(transaction_date) AS year
  FROM txn_ledger
  WHERE customer_id IS NOT NULL
)
SELECT
  customer_id,
  CASE WHEN later.year IS NULL THEN 'lost' WHEN earlier.year IS NULL THEN 'gained' ELSE 'kept' END
    AS movement
FROM (FROM active WHERE year = 1999) AS earlier
FULL JOIN (FROM active WHERE year = 2000) AS later USING (customer_id)
