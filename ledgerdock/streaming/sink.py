"""Output tables, checkpoints and exactly-once writes for streaming jobs."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerdock.errors import ConfigurationError, PlannedStop
from ledgerdock.tables.database import Database
from ledgerdock.tables.merge import rewrite_affected_partitions
from ledgerdock.tables.partitioning import Partitioning
from ledgerdock.tables.table import (
    Table,
    add_missing_columns,
    append_rows,
    replace_partitions,
)

# Column holding the ID of the micro-batch that wrote the row.
MICRO_BATCH = "micro_batch"
BY_MICRO_BATCH = Partitioning(MICRO_BATCH, data_type="bigint")


@dataclass(frozen=True)
class Sink:
    """The target table `name` in a database, along with its auxiliary tables and checkpoint.

    Restarting a job with the same sink resumes from the checkpoint. With a trigger `interval`, such
    as "1 minute", the job keeps running; without one it processes the available data and stops. To
    test recovery, `stop_at_batch` makes the job raise PlannedStop at that micro-batch.
    """

    database: Database
    name: str
    interval: str | None = None
    stop_at_batch: int | None = None

    def table(
        self, partitioning: Partitioning | None = None, suffix: str = ""
    ) -> Table:
        """Return the target or an auxiliary table, creating it without columns on the first run."""
        return self.database.ensure_table(self.name + suffix, partitioning)

    def start(
        self, stream: DataFrame, batch_handler: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        """Start or resume a query that calls `batch_handler` with each micro-batch and its ID."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            if batch_id == self.stop_at_batch:
                raise PlannedStop(f"at micro-batch {batch_id}")
            batch_handler(batch_df, batch_id)

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        checkpoint = f"{self.database.path}/{self.name}.checkpoint"
        writer = stream.writeStream.foreachBatch(process_batch).trigger(**trigger)
        return writer.option("checkpointLocation", checkpoint).start()


def with_batch_id(df: DataFrame, batch_id: int) -> DataFrame:
    """Add the micro-batch ID column to `df`."""
    return df.withColumn(MICRO_BATCH, F.lit(batch_id).cast("bigint"))


def append_batch_idempotently(table: Table, df: DataFrame, batch_id: int) -> None:
    """Write `df` to its batch's partition of a `BY_MICRO_BATCH` table, overwriting it on retry."""
    df = with_batch_id(df, batch_id)
    add_missing_columns(table, df.schema)
    current_or_later_df = table.read().where(F.col(MICRO_BATCH) >= batch_id)
    if not current_or_later_df.inputFiles():
        append_rows(table, df, [batch_id])
    elif current_or_later_df.where(F.col(MICRO_BATCH) > batch_id).inputFiles():
        raise ConfigurationError(
            f"{table.name} is ahead of its stream; was the checkpoint lost?"
        )
    else:
        replace_partitions(table, df, [batch_id])


def make_idempotent_merge_handler(
    table: Table, merge_fn: Callable[[DataFrame, DataFrame], DataFrame]
) -> Callable[[DataFrame, int], None]:
    """Return a handler that overwrites affected partitions with `merge_fn(existing_df, batch_df)`.

    Incoming rows are skipped for partitions already tagged with the batch ID, so retries are
    idempotent. Intended for tables that stay small, such as daily aggregates.
    """
    add_missing_columns(table, f"{MICRO_BATCH} bigint")
    partition_expr = table.partitioning.value()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        def merge_batch(existing_df: DataFrame) -> DataFrame:
            committed_df = existing_df.where(F.col(MICRO_BATCH) == batch_id).select(
                partition_expr.alias("_done")
            )
            is_committed = partition_expr.eqNullSafe(F.col("_done"))
            # At most one row per partition is broadcast.
            pending_df = batch_df.join(
                F.broadcast(committed_df.distinct()), is_committed, "left_anti"
            )
            return with_batch_id(
                merge_fn(existing_df.drop(MICRO_BATCH), pending_df), batch_id
            )

        rewrite_affected_partitions(table, batch_df, merge_batch)

    return process_batch
