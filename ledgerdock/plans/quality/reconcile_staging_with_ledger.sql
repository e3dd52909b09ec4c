WITH staged AS (
  SELECT
    typed_id AS transaction_id, count(*) AS n, sum(typed_amount) AS total,
    list_sort(list(DISTINCT {customer: typed_customer, day: typed_date, amount: typed_amount}))
      AS versions
  FROM (SELECT *, ${typed_values} FROM txn_staging)
  WHERE failed = '' AND typed_id IS NOT NULL
  GROUP BY typed_id
),
ledger AS (
  SELECT
    transaction_id, count(*) AS n, sum(amount) AS total,
    list_sort(list(DISTINCT {customer: customer_id, day: transaction_date, amount: amount}))
      AS versions
  FROM txn_ledger
  GROUP BY transaction_id
)
SELECT
  CASE
    WHEN ledger.n IS NULL THEN 'only_staging'
    WHEN staged.n IS NULL THEN 'only_ledger'
    WHEN staged.versions IS NOT DISTINCT FROM ledger.versions THEN 'equal'
    ELSE 'different'
  END AS outcome,
  count(*) AS n_ids,
  coalesce(sum(staged.n), 0)::BIGINT AS staged_rows,
  coalesce(sum(ledger.n), 0)::BIGINT AS ledger_rows,
  coalesce(sum(staged.total), 0)::DOUBLE AS staged_amount,
  coalesce(sum(ledger.total), 0)::DOUBLE AS ledger_amount
FROM staged FULL JOIN ledger USING (transaction_id)
GROUP BY outcome
