-- Totals per status before and after the rows from :cutoff on are taken in, marked with :label.

-- name: create_working
CREATE TABLE working USING parquet AS
SELECT transaction_id, transaction_date, amount, status
FROM transaction
WHERE transaction_date < :cutoff;

-- name: create_snapshot
CREATE TABLE snapshot USING parquet AS
SELECT status, count(*) AS n_rows, sum(amount) AS revenue
FROM working
GROUP BY status;

-- name: append_later_rows
INSERT INTO working BY NAME
SELECT transaction_id, transaction_date, amount, status
FROM transaction
WHERE transaction_date >= :cutoff;

-- name: create_totals
CREATE VIEW totals AS
SELECT status, count(*) AS n_rows, sum(amount) AS revenue
FROM working
GROUP BY status;

-- name: comparison
SELECT
  totals.status,
  :label AS label,
  coalesce(snapshot.n_rows, 0) AS rows_before,
  CAST(coalesce(snapshot.revenue, 0) AS DOUBLE) AS revenue_before,
  totals.n_rows AS rows_after,
  CAST(coalesce(totals.revenue, 0) AS DOUBLE) AS revenue_after
FROM totals LEFT JOIN snapshot ON totals.status <=> snapshot.status;
