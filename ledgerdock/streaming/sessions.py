"""Sessionize each customer's transactions by inactivity gap."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerdock.analytics.revenue import rollup_aggregates
from ledgerdock.functions.measures import epoch_seconds
from ledgerdock.operators.key_filter import split_by_keys
from ledgerdock.operators.skew import reduce_by_key
from ledgerdock.sizing import estimate_task_count
from ledgerdock.streaming.sink import (
    BY_MICRO_BATCH,
    MICRO_BATCH,
    Sink,
    append_batch_idempotently,
    with_batch_id,
)
from ledgerdock.tables.merge import rewrite_affected_partitions
from ledgerdock.tables.partitioning import PERIOD_COLUMN, Partitioning, period_start_sql
from ledgerdock.tables.table import Table, add_missing_columns

_SESSION_SCHEMA = (
    "customer_id bigint, session_start timestamp_ntz, session_end timestamp_ntz, "
    f"n_transactions bigint, revenue decimal(38,2), {PERIOD_COLUMN} date, {MICRO_BATCH} bigint"
)


@dataclass(frozen=True)
class Sessions:
    """Per-customer sessions based on recorded_at, maintained in the sink's table.

    A gap of exactly `max_pause` continues a session, and a late row can merge two sessions.
    Stored sessions are split at `period` boundaries, so that a row affects only its own
    partition, and are merged again on read.

    Each micro-batch only appends its own sessions to the auxiliary table `_recent`, which `read`
    includes. They are compacted into the main table once they exceed `fold_share` of its row count.
    """

    sink: Sink
    max_pause: timedelta = timedelta(minutes=30)
    period: str = "day"
    fold_share: float = 0.5

    def __post_init__(self) -> None:
        if self.max_pause < timedelta(seconds=1):
            raise ValueError("max_pause must be at least a second")

    def track(self, ledger: DataFrame) -> StreamingQuery:
        """Start consuming a stream of transactions, skipping rows with a null customer_id."""
        table, recent_table = self._tables()
        events = ledger.where("customer_id IS NOT NULL").selectExpr(
            "customer_id",
            "recorded_at AS session_start",
            "recorded_at AS session_end",
            "1L AS n_transactions",
            "amount AS revenue",
            f"{period_start_sql('recorded_at', self.period)} AS {PERIOD_COLUMN}",
        )

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            append_batch_idempotently(recent_table, self._fold(batch_df), batch_id)
            row_count, pending_df = _get_pending_sessions(table, recent_table)
            if pending_df.count() > self.fold_share * row_count:
                rewrite_affected_partitions(
                    table,
                    pending_df,
                    lambda df: with_batch_id(self._fold(df, pending_df), batch_id),
                )

        return self.sink.start(events, process_batch)

    def read(self) -> DataFrame:
        """Return all sessions: customer_id, session_start, session_end, n_transactions, revenue."""
        max_gap = f"INTERVAL {self.max_pause.total_seconds():f} SECONDS"
        earliest_period = period_start_sql(f"session_start - {max_gap}", self.period)
        latest_period = period_start_sql(f"session_end + {max_gap}", self.period)
        table, recent_table = self._tables()
        _, pending_df = _get_pending_sessions(table, recent_table)
        affected_df, unaffected_df = split_by_keys(
            table.read(), pending_df, ["customer_id", PERIOD_COLUMN]
        )
        spans = self._fold(affected_df, pending_df).unionByName(
            unaffected_df.drop(MICRO_BATCH)
        )
        # Merging adds no spans at period boundaries and leaves at most two per customer there.
        is_at_boundary = F.expr(f"{earliest_period} != {latest_period}")
        boundary_count = (
            table.read().unionByName(pending_df).where(is_at_boundary).count()
        )
        boundary_spans = spans.where(is_at_boundary)
        if (task_count := estimate_task_count(table.spark, boundary_count)) > 1:
            boundary_spans = boundary_spans.repartition(task_count, "customer_id")
        merged_df = self._join_spans(boundary_spans, "customer_id")
        return (
            spans.where(~is_at_boundary)
            .select(merged_df.columns)
            .unionByName(merged_df)
        )

    def _tables(self) -> tuple[Table, Table]:
        partitioning = Partitioning.by_period("session_start", self.period)
        tables = self.sink.table(partitioning), self.sink.table(
            BY_MICRO_BATCH, "_recent"
        )
        for table in tables:
            add_missing_columns(table, _SESSION_SCHEMA)
        return tables

    def _fold(self, *dfs: DataFrame) -> DataFrame:
        # Spans that start in the same max_pause-wide bucket always share a session. Pre-aggregating
        # by bucket limits even a heavily skewed customer to one row per bucket in the period.
        time_bucket = F.floor(
            epoch_seconds("session_start") / int(self.max_pause.total_seconds())
        )
        keys = ["customer_id", PERIOD_COLUMN]
        return reduce_by_key(
            reduce(DataFrame.unionByName, dfs),
            keys,
            lambda spans: self._join_spans(spans, *keys),
            thin_out=lambda spans: _merge_spans(spans, *keys, time_bucket),
        )

    def _join_spans(self, spans: DataFrame, *keys: str) -> DataFrame:
        """Merge each key's time spans that overlap or are at most `max_pause` apart."""
        window = Window.partitionBy(*keys).orderBy("session_start")
        prev_max_end = F.max("session_end").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        flagged_df = spans.withColumn(
            "is_first", F.col("session_start") > prev_max_end + self.max_pause
        )
        numbered_df = flagged_df.withColumn(
            "number", F.count_if("is_first").over(window)
        )
        return _merge_spans(numbered_df, *keys, "number").drop("number")


def _get_pending_sessions(table: Table, recent_table: Table) -> tuple[int, DataFrame]:
    """Return the main table's row count and the sessions appended since the last compaction."""
    row_count, last_compacted_batch = (
        table.read().agg(F.count("*"), F.max(MICRO_BATCH)).first()
    )
    return row_count, recent_table.read().where(
        F.col(MICRO_BATCH) > (last_compacted_batch if row_count else -1)
    )


def _merge_spans(spans: DataFrame, *keys: Column | str) -> DataFrame:
    return spans.groupBy(*keys).agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        *rollup_aggregates(),
    )
