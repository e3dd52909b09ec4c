"""Incrementally aggregate daily revenue per customer segment from a transaction stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ledgerdock.analytics.revenue import rollup_aggregates, totals_by
from ledgerdock.operators.skew import join_lookup
from ledgerdock.streaming.sink import Sink, make_idempotent_merge_handler
from ledgerdock.tables.partitioning import Partitioning
from ledgerdock.tables.table import add_missing_columns


def track_daily_segment_revenue(
    ledger: DataFrame, customers: DataFrame, sink: Sink
) -> StreamingQuery:
    """Maintain n_transactions and exact revenue per transaction_date and segment in the sink.

    `customers` is a static lookup table; transactions with no matching customer are excluded.
    Late rows count toward their own transaction_date, no matter how late they arrive.
    """
    table = sink.table(Partitioning.by_period("transaction_date", "year"))
    add_missing_columns(
        table,
        "transaction_date date, segment string, n_transactions bigint, revenue decimal(38,2)",
    )
    segments = customers.select("customer_id", "segment")
    keys = ["transaction_date", "segment"]

    def merge_totals(existing_df: DataFrame, batch_df: DataFrame) -> DataFrame:
        batch_totals = totals_by(
            join_lookup(batch_df, segments, ["customer_id"]), *keys
        )
        return (
            existing_df.select(batch_totals.columns)
            .union(batch_totals)
            .groupBy(keys)
            .agg(*rollup_aggregates())
        )

    dated_df = ledger.where("transaction_date IS NOT NULL")
    sales = dated_df.select("customer_id", "transaction_date", "amount")
    return sink.start(sales, make_idempotent_merge_handler(table, merge_totals))
