WITH sizes AS (
  SELECT
    count(*) FILTER (amount < 0) AS refunds,
    count(*) FILTER (amount > 0 AND customer_id IN (SELECT customer_id FROM customer_master))
      AS purchases,
    count(*) FILTER (amount IS NULL) AS unpriced
  FROM txn_ledger
)
SELECT * FROM (
  VALUES
    (1, 1, 'create_report', 'done', 0),
    (1, 2, 'add_refunds', 'done', (SELECT refunds FROM sizes)),
    (1, 3, 'add_purchases', 'failed', NULL),
    (1, 4, 'add_unpriced', 'not_run', NULL),
    (2, 1, 'create_report', 'skipped', NULL),
    (2, 2, 'add_refunds', 'skipped', NULL),
    (2, 3, 'add_purchases', 'done', (SELECT refunds + purchases FROM sizes)),
    (2, 4, 'add_unpriced', 'done', (SELECT refunds + purchases + unpriced FROM sizes))
) AS log (attempt, position, statement, outcome, report_rows)
