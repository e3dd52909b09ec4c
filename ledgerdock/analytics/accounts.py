"""Customer identity resolution and account hierarchy rollups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerdock.functions.measures import as_double
from ledgerdock.operators.graph import connected_groups, roll_up_tree
from ledgerdock.operators.skew import join_lookup


def customer_identity_groups(customers: DataFrame) -> DataFrame:
    """Group customers linked directly or transitively by a shared email or phone number.

    Emails are trimmed and lowercased, and phone numbers are normalized to digits. Returns each
    customer with its group_id (the lowest customer_id in the group) and group_size.
    """
    emails = customers.selectExpr(
        "customer_id", "'email' AS kind", "lower(trim(email)) AS value"
    )
    phones = customers.select(
        "customer_id", F.explode("phones").alias("phone")
    ).selectExpr(
        "customer_id", "'phone' AS kind", "regexp_replace(phone, '[^0-9]', '') AS value"
    )
    contacts = (
        emails.unionByName(phones)
        .where("value != ''")
        .select("customer_id", F.concat_ws(":", "kind", "value").alias("contact"))
    )
    components = connected_groups(contacts, "customer_id", "contact")
    group_sizes = components.groupBy("group_id").agg(
        (F.count("*") + 1).alias("group_size")
    )
    customer_groups = customers.join(components, "customer_id", "left").select(
        "customer_id", F.coalesce("group_id", "customer_id").alias("group_id")
    )
    return join_lookup(customer_groups, group_sizes, ["group_id"], "left").selectExpr(
        "customer_id", "group_id", "coalesce(group_size, 1) AS group_size"
    )


def account_tree_revenue(ledger: DataFrame, customers: DataFrame) -> DataFrame:
    """Return each account's root, depth in the hierarchy, own revenue and subtree revenue.

    Accounts whose parent chain leads into a cycle report only their own revenue.
    """
    revenues = ledger.groupBy("customer_id").agg(F.sum("amount").alias("revenue"))
    accounts = customers.join(revenues, "customer_id", "left").select(
        "customer_id", "parent_id", F.zeroifnull("revenue").alias("own_revenue")
    )
    return roll_up_tree(accounts, "customer_id", "parent_id", "own_revenue").select(
        "customer_id",
        "root_id",
        F.col("depth").cast("int"),
        as_double("own_revenue"),
        F.col("subtree_total").cast("double").alias("tree_revenue"),
    )
