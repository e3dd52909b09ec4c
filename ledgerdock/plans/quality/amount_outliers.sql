WITH centred AS (
  SELECT
    transaction_id, customer_id, amount,
    median(amount::DECIMAL(30,4)) OVER (PARTITION BY customer_id) AS middle
  FROM txn_ledger
  WHERE customer_id IS NOT NULL AND amount IS NOT NULL
  QUALIFY count(*) OVER (PARTITION BY customer_id) >= 10
),
spread AS (
  SELECT *, median(abs(amount - middle)) OVER (PARTITION BY customer_id) AS usual FROM centred
)
SELECT
  transaction_id, customer_id, amount,
  middle::DOUBLE AS median_amount,
  usual::DOUBLE AS median_deviation
FROM spread
WHERE usual > 0 AND abs(amount - middle) > 10 * usual
