"""Streaming ingestion: typed CSV imports and deduplication of redelivered rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ledgerdock.functions.columns import as_schema
from ledgerdock.functions.formats import Formats
from ledgerdock.ingest.record_import import NO_ORIGIN, Origin, check_series
from ledgerdock.session import run_concurrently
from ledgerdock.sources.series import CsvLayout, SplitFiles
from ledgerdock.streaming.sink import BY_MICRO_BATCH, Sink, append_batch_idempotently
from ledgerdock.tables.merge import append_missing
from ledgerdock.tables.partitioning import Partitioning
from ledgerdock.tables.table import add_missing_columns


def import_record_stream(
    records: DataFrame,
    files: DataFrame,
    sink: Sink,
    schema: StructType | str,
    layout: CsvLayout | None = None,
    formats: Formats | None = None,
    origin: Origin = NO_ORIGIN,
) -> StreamingQuery:
    """Load a stream of CSV records as `schema`, using headers from the static `files` DataFrame.

    The inputs are the same as for `SplitFiles.of`. Invalid records are written to the auxiliary
    table `_quarantine` with their raw text and a rejection reason.
    """
    target_schema = as_schema(schema)
    table = sink.table(BY_MICRO_BATCH)
    quarantine = sink.table(BY_MICRO_BATCH, "_quarantine")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        validated = check_series(
            SplitFiles.of(files, batch_df, layout), target_schema, formats, origin
        )
        valid_df, invalid_df = validated.split()
        run_concurrently(
            table.spark,
            lambda: append_batch_idempotently(table, valid_df, batch_id),
            lambda: append_batch_idempotently(quarantine, invalid_df, batch_id),
        )

    return sink.start(records, process_batch)


def deduplicate_stream(
    rows: DataFrame, sink: Sink, time: str, period: str = "day"
) -> StreamingQuery:
    """Write each distinct row once, no matter how late its duplicates arrive.

    Duplicates share the same value in the `time` column, so only the matching `period` partitions
    are scanned.
    """
    table = sink.table(Partitioning.by_period(time, period))
    add_missing_columns(table, rows.schema)
    return sink.start(
        rows, lambda batch_df, _: append_missing(table, batch_df, batch_df.columns)
    )
