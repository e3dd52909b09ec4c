SELECT
  nullif(regexp_extract(priority, '^ *([0-9]{1,9}) *-', 1), '')::INTEGER AS priority_number,
  nullif(lower(trim(priority[strpos(priority, '-') + 1:], ' ')), '') AS priority_label,
  count(*) AS n_transactions
FROM txn_ledger
GROUP BY ALL
