"""Stream-stream join of transactions and their corrections."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerdock.operators.key_filter import split_by_keys
from ledgerdock.operators.skew import find_hot_keys, salted_join
from ledgerdock.storage import materialize
from ledgerdock.streaming.sink import (
    BY_MICRO_BATCH,
    MICRO_BATCH,
    Sink,
    append_batch_idempotently,
    with_batch_id,
)
from ledgerdock.tables.merge import append_missing, read_affected_partitions
from ledgerdock.tables.partitioning import Partitioning
from ledgerdock.tables.table import add_missing_columns


def match_corrections(
    ledger: DataFrame,
    corrections: DataFrame,
    sink: Sink,
    days: int = 7,
    period: str = "day",
) -> StreamingQuery:
    """Join each ledger entry to changes to its transaction made within `days` after it.

    An entry is a distinct (transaction_id, recorded_at) pair. Join state for both sides is kept in
    the auxiliary table `_seen`, so either may arrive first. A match is written to the sink by the
    micro-batch that contains the later arrival.
    """
    entries = ledger.selectExpr("transaction_id", "recorded_at AS time")
    changes = corrections.selectExpr(
        "transaction_id", "changed_at AS time", "change_id", "is_deleted"
    )
    events = entries.unionByName(changes, allowMissingColumns=True)

    state_table = sink.table(Partitioning.by_period("time", period), "_seen")
    add_missing_columns(state_table, with_batch_id(events, 0).schema)
    matches_table = sink.table(BY_MICRO_BATCH)
    add_missing_columns(
        matches_table,
        with_batch_id(
            _join_entries_to_changes(state_table.read(), state_table.read(), days), 0
        ).schema,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_missing(state_table, with_batch_id(batch_df, batch_id), batch_df.columns)
        batch_dates = batch_df.selectExpr("date(time) AS day").distinct()
        window_dates = batch_dates.selectExpr(
            f"explode(sequence(day - {days}, day + {days})) AS time"
        )
        state_df, _ = read_affected_partitions(state_table, window_dates)
        candidates = materialize(
            split_by_keys(state_df, batch_df, ["transaction_id"])[0], "related"
        )
        is_hot_key = find_hot_keys(candidates, ["transaction_id"])
        is_new = F.col(MICRO_BATCH) == batch_id
        new_entry_matches = _join_entries_to_changes(
            candidates.where(is_new), candidates, days, is_hot_key
        )
        old_entry_matches = _join_entries_to_changes(
            candidates.where(~is_new), candidates.where(is_new), days, is_hot_key
        )
        append_batch_idempotently(
            matches_table, new_entry_matches.union(old_entry_matches), batch_id
        )

    return sink.start(events, process_batch)


def _join_entries_to_changes(
    left_events: DataFrame,
    right_events: DataFrame,
    days: int,
    is_hot_key: Column | None = None,
) -> DataFrame:
    """Range-join the ledger entries in `left_events` to the changes in `right_events`."""
    # With time buckets `days` wide, a matching change is in its entry's bucket or the next. Adding
    # the bucket to the join key means a hot ID is only compared with changes close in time.
    time_bucket = F.floor(F.unix_date(F.col("time").cast("date")) / days)
    entries = left_events.where("change_id IS NULL").select(
        "transaction_id", time_bucket.alias("slot"), F.col("time").alias("recorded_at")
    )
    candidate_buckets = F.explode(F.array(time_bucket, time_bucket - 1))
    changes = right_events.where("change_id IS NOT NULL").withColumn(
        "slot", candidate_buckets
    )
    recorded_at = F.col("recorded_at")
    changed_at = F.col("time").alias("changed_at")
    return (
        salted_join(entries, changes, ["transaction_id", "slot"], is_hot_key)
        .where(
            F.col("time").between(
                recorded_at, recorded_at + F.lit(timedelta(days=days))
            )
        )
        .select("change_id", "recorded_at", "transaction_id", changed_at, "is_deleted")
    )
