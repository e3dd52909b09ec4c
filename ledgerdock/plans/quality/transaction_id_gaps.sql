SELECT
  (id + 1)::BIGINT AS first_missing,
  (next_id - 1)::BIGINT AS last_missing,
  TRY_CAST(next_id - id - 1 AS BIGINT) AS n_missing
FROM (
  SELECT transaction_id::HUGEINT AS id, lead(id) OVER (ORDER BY id) AS next_id FROM txn_ledger
)
WHERE next_id > id + 1
