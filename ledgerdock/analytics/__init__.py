"""Reports and models over transactions and customers, written as DataFrame transformations.

`ledger` follows the `sources.datasets.LEDGER` schema. `customers` follows the `CUSTOMERS` schema,
with one row per customer_id. Unless documented otherwise, ledger rows are not deduplicated,
string comparisons are exact, and revenue is the exact sum of the non-null amounts.

The ledger may be heavily skewed by customer. Reports therefore aggregate it before joins and
window functions, and use `join_lookup` or `OrderedGroups` when they need row-level data.
"""
