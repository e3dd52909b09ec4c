"""Jobs that replay full tables through a streaming query and return the sink's output."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerdock.functions.measures import as_double, month_of
from ledgerdock.plans.conventions import (
    CHANGE_ORDER,
    ORIGIN,
    TRANSACTION_COLUMNS,
    TYPED_COLUMNS_SCHEMA,
    file_id,
    source_record_id,
)
from ledgerdock.sources.datasets import (
    CORRECTIONS,
    CSV_FILES,
    CSV_RECORDS,
    CUSTOMERS,
    LEDGER,
    Dataset,
)
from ledgerdock.streaming.changes import CdcTable
from ledgerdock.streaming.loading import deduplicate_stream, import_record_stream
from ledgerdock.streaming.matching import match_corrections
from ledgerdock.streaming.replay import run_with_restart, replay_as_stream
from ledgerdock.streaming.sessions import Sessions
from ledgerdock.streaming.sink import Sink
from ledgerdock.streaming.totals import track_daily_segment_revenue
from ledgerdock.tables.database import Database
from ledgerdock.tables.partitioning import PERIOD_COLUMN
from ledgerdock.tables.table import add_missing_columns

# Minimum number of micro-batches per replay. A simulated restart stops the query after the first.
_NUM_BATCHES = 3
_STOP_AFTER_BATCHES = 1

_PERIOD = "month"


def stream_import_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest streamed CSV records exactly once across a restart and return the valid rows."""
    sink = Sink(Database.scratch(spark, "stream_import"), "transaction")
    records = _stream_dataset(spark, CSV_RECORDS, data_dir)
    files = CSV_FILES.read(spark, data_dir)
    schema = f"{TYPED_COLUMNS_SCHEMA}, status string, priority string"
    start_query = partial(
        import_record_stream, records, files, schema=schema, origin=ORIGIN
    )
    run_with_restart(start_query, sink, _STOP_AFTER_BATCHES)
    return (
        sink.table().read().select(source_record_id(), file_id(), *TRANSACTION_COLUMNS)
    )


def stream_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate redelivered transactions across a restart and return the stored rows."""
    sink = Sink(Database.scratch(spark, "stream_deduplicate"), "transaction")
    ledger = _stream_dataset(spark, LEDGER, data_dir)
    start_query = partial(
        deduplicate_stream, ledger, time="recorded_at", period=_PERIOD
    )
    run_with_restart(start_query, sink, _STOP_AFTER_BATCHES)
    return sink.table().read().drop(PERIOD_COLUMN)


def stream_daily_segment_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily revenue per segment across a restart, including all late-arriving data."""
    sink = Sink(Database.scratch(spark, "stream_totals"), "daily_revenue")
    transactions = _stream_dataset(
        spark, LEDGER, data_dir, "customer_id", "transaction_date", "amount"
    )
    start_query = partial(
        track_daily_segment_revenue, transactions, CUSTOMERS.read(spark, data_dir)
    )
    run_with_restart(start_query, sink, _STOP_AFTER_BATCHES)
    totals = sink.table().read()
    return totals.select(
        "transaction_date", "segment", "n_transactions", as_double("revenue")
    )


def stream_apply_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge streamed corrections into the ledger across a restart and return monthly totals."""
    sink = Sink(Database.scratch(spark, "stream_corrections"), "transaction")
    table = sink.database.store_by_id(
        sink.name, LEDGER.read(spark, data_dir), "transaction_id"
    )
    add_missing_columns(table, "change_id bigint")
    make_cdc_table = partial(CdcTable, keys=["transaction_id"], order=CHANGE_ORDER)
    corrections = _stream_dataset(spark, CORRECTIONS, data_dir)
    run_with_restart(
        lambda sink: make_cdc_table(sink).track(corrections), sink, _STOP_AFTER_BATCHES
    )
    return (
        make_cdc_table(sink)
        .read()
        .groupBy(month_of("transaction_date").alias("month"))
        .agg(
            F.count("*").alias("n_transactions"),
            F.count("change_id").alias("n_corrected"),
            F.sum("amount").cast("double").alias("revenue"),
        )
    )


def stream_customer_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize streamed transactions per customer with a 30-minute inactivity gap."""
    sink = Sink(Database.scratch(spark, "stream_sessions"), "sessions")
    sessions = Sessions(sink, period=_PERIOD)
    transactions = _stream_dataset(
        spark, LEDGER, data_dir, "customer_id", "recorded_at", "amount"
    )
    sessions.track(transactions).awaitTermination()
    return sessions.read().withColumn("revenue", as_double("revenue"))


def stream_match_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join streamed transactions to streamed corrections made within a week after recording."""
    sink = Sink(Database.scratch(spark, "stream_matches"), "quick_corrections")
    transactions = _stream_dataset(
        spark, LEDGER, data_dir, "transaction_id", "recorded_at"
    )
    corrections = _stream_dataset(spark, CORRECTIONS, data_dir)
    match_corrections(
        transactions, corrections, sink, period=_PERIOD
    ).awaitTermination()
    matches = sink.table().read()
    return matches.select(
        "change_id", "recorded_at", "transaction_id", "changed_at", "is_deleted"
    )


def _stream_dataset(
    spark: SparkSession, dataset: Dataset, data_dir: str, *columns: str
) -> DataFrame:
    schema = dataset.read(spark, data_dir).select(*columns or "*").schema
    return replay_as_stream(spark, dataset.path(data_dir), schema, _NUM_BATCHES)
