"""Tests for streaming jobs with late data, restarts between batches and micro-batch replays."""

from __future__ import annotations

import os
from collections.abc import Callable
from dataclasses import dataclass, field
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException

from ledgerdock import Database, Partitioning, load_rows
from ledgerdock.errors import ConfigurationError, SchemaError
from ledgerdock.plans.streams.jobs import stream_customer_sessions
from ledgerdock.sizing import ROWS_PER_TASK_SETTING
from ledgerdock.sources.datasets import CSV_FILES, CSV_RECORDS
from ledgerdock.streaming.changes import CdcTable
from ledgerdock.streaming.loading import deduplicate_stream, import_record_stream
from ledgerdock.streaming.matching import match_corrections
from ledgerdock.streaming.replay import (
    run_with_restart,
    replay_as_stream,
    stream_parquet,
)
from ledgerdock.streaming.sessions import Sessions
from ledgerdock.streaming.sink import (
    BY_MICRO_BATCH,
    Sink,
    append_batch_idempotently,
    make_idempotent_merge_handler,
)
from ledgerdock.streaming.totals import track_daily_segment_revenue
from ledgerdock.tables.revisions import Revisions
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_matches_sql,
    as_multiset,
    create_df,
    new_session_with_settings,
    work_of,
)

MIDNIGHT = datetime(2000, 1, 1)


@dataclass(frozen=True)
class CrashingSink(Sink):
    """Sink that fails after writing a micro-batch but before Spark commits it to the checkpoint."""

    def start(self, stream, handle):
        def handle_and_crash(batch_df, batch_id):
            handle(batch_df, batch_id)
            raise RuntimeError("planned crash")

        return super().start(stream, handle_and_crash)


@pytest.fixture
def sink(database) -> Sink:
    return Sink(database, "target")


def run_deliveries_with_crash(
    sink: Sink, schema: str, start_query: Callable, *deliveries: list[tuple]
) -> None:
    """Run the query once per input batch, injecting a crash and restarting on the last batch."""
    spark = sink.database.spark
    input_dir = f"{sink.database.path}/inbox"
    for rows in deliveries:
        create_df(spark, schema, rows).coalesce(1).write.parquet(input_dir, "append")
        stream = stream_parquet(spark, input_dir, schema)
        if rows is deliveries[-1]:
            with pytest.raises(StreamingQueryException, match="planned crash"):
                start_query(
                    stream, CrashingSink(sink.database, sink.name)
                ).awaitTermination()
            # Simulate losing the in-memory catalog. Dropping external tables keeps their files.
            for table_info in spark.sql(
                f"SHOW TABLES IN {sink.database.name}"
            ).collect():
                spark.sql(f"DROP TABLE {table_info.namespace}.{table_info.tableName}")
        start_query(stream, sink).awaitTermination()


@pytest.mark.parametrize("files", [1, 4])
def test_replay_delivers_each_row_exactly_once_across_restart(
    spark, sink, tmp_path, files
):
    spark.range(0, 8, numPartitions=files).write.parquet(f"{tmp_path}/table")
    os.utime(max((tmp_path / "table").glob("part-*")), (0, 0))
    batch_log = []

    def start_query(sink):
        batch_log.append("start")
        return sink.start(
            stream, lambda batch_df, _: batch_log.append(as_multiset(batch_df))
        )

    stream = replay_as_stream(spark, f"{tmp_path}/table", "id bigint", batches=2)
    run_with_restart(start_query, sink, stop_after=1)
    assert batch_log[0::2] == ["start", "start"]
    assert [batch.total() for batch in batch_log[1::2]] == [4, 4]
    assert batch_log[1] + batch_log[3] == as_multiset(zip(range(8)))


def test_each_record_is_imported_exactly_once(spark, sink):
    files_df = create_df(spark, CSV_FILES.schema, [(1, "in", "a.csv", "id", MIDNIGHT)])
    run_deliveries_with_crash(
        sink,
        CSV_RECORDS.schema,
        lambda records_df, sink: import_record_stream(
            records_df, files_df, sink, "id bigint"
        ),
        [(1, 1, "7")],
        [(2, 1, "7"), (3, 1, "x"), (4, 2, "8")],
    )
    assert as_multiset(sink.table().read().select("id")) == as_multiset([(7,), (7,)])
    quarantined_df = (
        sink.table(suffix="_quarantine").read().select("raw_text", "reason")
    )
    assert as_multiset(quarantined_df) == as_multiset(
        [("x", "rejected"), ("8", "unknown_file")]
    )


def test_removes_duplicates_across_restarts(sink):
    old_row = (1, None, MIDNIGHT)
    empty_note_row = (1, "", MIDNIGHT)
    new_row = (2, None, datetime(2005, 1, 1))
    run_deliveries_with_crash(
        sink,
        "id bigint, note string, at timestamp_ntz",
        lambda rows, sink: deduplicate_stream(rows, sink, "at"),
        [old_row, old_row, new_row],
        [old_row, empty_note_row],
    )
    assert as_multiset(sink.table().read().select("id", "note", "at")) == as_multiset(
        [old_row, empty_note_row, new_row]
    )


@pytest.mark.parametrize("merge_share", [0.1, 10])
def test_cdc_ignores_stale_changes(spark, sink, merge_share):
    initial_df = create_df(
        spark, "id bigint, note string", [(1, "a"), (2, "b"), (3, "c"), (3, "c")]
    )
    table = sink.database.store_by_id(sink.name, initial_df, "id")
    run_deliveries_with_crash(
        sink,
        "id bigint, note string, is_deleted boolean, version int",
        lambda changes_df, sink: CdcTable(sink, ["id"], ["version"], merge_share).track(
            changes_df
        ),
        [(1, None, True, 5), (2, "newer", False, 5)],
        [(1, "revived", False, 4), (2, None, True, 4), (4, "added", False, 1)],
    )
    cdc_table = CdcTable(sink, ["id"], ["version"])
    expected = as_multiset([(2, "newer"), (3, "c"), (3, "c"), (4, "added")])
    assert as_multiset(cdc_table.read().select("id", "note")) == expected
    cdc_table.merge_pending()
    assert as_multiset(table.read().select("id", "note")) == expected


def test_late_rows_are_counted_once_by_event_date(spark, sink):
    customers_df = create_df(spark, "customer_id bigint, segment string", [(1, None)])
    earlier_date = date(1995, 1, 1)
    later_date = date(2001, 1, 1)
    run_deliveries_with_crash(
        sink,
        "customer_id bigint, transaction_date date, amount decimal(18,2)",
        lambda ledger_df, sink: track_daily_segment_revenue(
            ledger_df, customers_df, sink
        ),
        [(1, earlier_date, Decimal(1)), (1, later_date, None)],
        [
            (1, earlier_date, Decimal(2)),
            (9, earlier_date, Decimal(4)),
            (1, None, Decimal(8)),
        ],
    )
    totals_df = (
        sink.table()
        .read()
        .select("transaction_date", "segment", "n_transactions", "revenue")
    )
    assert as_multiset(totals_df) == as_multiset(
        [(earlier_date, None, 2, 3), (later_date, None, 1, None)]
    )


def test_crash_during_partition_swap_loses_no_data(spark, sink, monkeypatch):
    schema = "customer_id bigint, transaction_date date, amount decimal(18,2)"
    customers_df = create_df(spark, "customer_id bigint, segment string", [(1, "A")])
    sales_df = create_df(
        spark, schema, [(1, date(year, 1, 1), Decimal(1)) for year in (1999, 2000)]
    )
    input_dir = f"{sink.database.path}/inbox"

    def run_query():
        stream = stream_parquet(spark, input_dir, schema)
        track_daily_segment_revenue(stream, customers_df, sink).awaitTermination()

    original_register = Revisions._register

    def crash_during_register(revisions, folders):
        if not any("000000002" in folder for folder in folders.values()):
            return original_register(revisions, folders)
        table_name = revisions.table.sql_name
        spark.sql(
            f"ALTER TABLE {table_name} DROP PARTITION (partition_period = {min(folders)})"
        )
        raise RuntimeError("planned crash")

    sales_df.write.parquet(input_dir, "append")
    run_query()
    sales_df.write.parquet(input_dir, "append")
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="planned"
    ):
        patch.setattr(Revisions, "_register", crash_during_register)
        run_query()
    run_query()
    assert as_multiset(
        sink.table().read().select("n_transactions", "revenue")
    ) == as_multiset([(2, 2)] * 2)


def test_retry_completes_partial_partition_overwrite(spark, database):
    table = database.create_table("t", "n bigint, part int", Partitioning("part"))
    handle_batch = make_idempotent_merge_handler(
        table,
        lambda existing_df, new_df: existing_df.union(new_df)
        .groupBy("part")
        .sum("n")
        .toDF("part", "n"),
    )
    partially_merged_rows = [(11, 1, 7), (10, 2, 6)]
    load_rows(
        table,
        create_df(
            spark, "n bigint, part int, micro_batch bigint", partially_merged_rows
        ),
    )
    handle_batch(create_df(spark, "n bigint, part int", [(1, 1), (1, 2)]), 7)
    assert as_multiset(table.read().select("part", "n")) == as_multiset(
        [(1, 11), (2, 11)]
    )


@pytest.mark.parametrize("fold_share", [0, 10])
def test_late_row_merges_sessions_across_partitions(sink, fold_share):
    def at_minute(minutes: float) -> datetime:
        return MIDNIGHT + timedelta(minutes=minutes)

    run_deliveries_with_crash(
        sink,
        "customer_id bigint, recorded_at timestamp_ntz, amount decimal(18,2)",
        lambda ledger_df, sink: Sessions(sink, fold_share=fold_share).track(ledger_df),
        [
            (1, at_minute(-60), Decimal(1)),
            (1, at_minute(0), None),
            (1, at_minute(30.001), None),
            (None, at_minute(0), None),
        ],
        [(1, at_minute(-30), Decimal(2)), (2, at_minute(600), None)],
    )
    assert as_multiset(Sessions(sink).read()) == as_multiset(
        [
            (1, at_minute(-60), at_minute(0), 3, 3),
            (1, at_minute(30.001), at_minute(30.001), 1, None),
            (2, at_minute(600), at_minute(600), 1, None),
        ]
    )


@pytest.mark.parametrize("customers", [3_000, 6_000])
def test_sessions_per_task_stay_bounded_as_stream_grows(spark, customers):
    spark_session = new_session_with_settings(
        spark, LARGE_DATA_SETTINGS | {ROWS_PER_TASK_SETTING: "200"}
    )
    # Customer 0 is a hot key with a third of the rows, and every session falls on a day boundary.
    ledger_df = spark_session.range(-customers // 2, customers).selectExpr(
        "greatest(id, 0) AS customer_id",
        "TIMESTAMP_NTZ '2000-01-01' AS recorded_at",
        "1.00 AS amount",
    )
    sessions = Sessions(Sink(Database.scratch(spark_session, "test"), "target"))
    ledger_df.write.parquet(input_dir := f"{sessions.sink.database.path}/inbox")
    with work_of(spark_session) as metrics:
        sessions.track(
            stream_parquet(spark_session, input_dir, ledger_df.schema)
        ).awaitTermination()
        actual = as_multiset(sessions.read().select("customer_id", "n_transactions"))
    assert actual == as_multiset(ledger_df.groupBy("customer_id").count())
    assert metrics.most_rows_shuffled_to_a_task < 300


def test_sessions_match_sql_with_many_small_tasks(spark, awkward_dir):
    spark_session = new_session_with_settings(
        spark, LARGE_DATA_SETTINGS | {ROWS_PER_TASK_SETTING: "50"}
    )
    assert_matches_sql(spark_session, stream_customer_sessions, awkward_dir)


def test_checkpoint_reset_does_not_overwrite_existing_rows(spark, sink):
    table = sink.table(BY_MICRO_BATCH)
    for batch_id in (0, 1, 1):
        append_batch_idempotently(table, spark.range(2), batch_id)
    with pytest.raises(ConfigurationError, match="checkpoint"):
        append_batch_idempotently(table, spark.range(1), 0)
    assert table.read().count() == 4


def test_restart_with_different_partitioning_is_rejected(sink):
    sink.table(Partitioning.by_period("at", "day"))
    with pytest.raises(SchemaError, match="was created with"):
        sink.table(Partitioning.by_period("at", "month"))


def test_transactions_match_corrections_regardless_of_arrival_order(sink):
    def start_query(events_df, sink):
        ledger_df = events_df.where("change_id IS NULL").withColumnRenamed(
            "at", "recorded_at"
        )
        corrections_df = events_df.where("change_id IS NOT NULL").withColumnRenamed(
            "at", "changed_at"
        )
        return match_corrections(ledger_df, corrections_df, sink)

    window_end = MIDNIGHT + timedelta(days=7)
    after_window_end = window_end + timedelta(microseconds=1)
    run_deliveries_with_crash(
        sink,
        "transaction_id bigint, at timestamp_ntz, change_id bigint, is_deleted boolean",
        start_query,
        [
            (1, MIDNIGHT, None, None),
            (2, window_end, 20, True),
            (1, MIDNIGHT, 10, False),
        ],
        [
            (2, MIDNIGHT, None, None),
            (1, window_end, 11, False),
            (1, after_window_end, 12, False),
        ]
        + [(1, MIDNIGHT, None, None), (1, MIDNIGHT, 10, False)],
    )
    assert as_multiset(sink.table().read().select("change_id")) == as_multiset(
        [(10,), (11,), (20,)]
    )


@dataclass(frozen=True)
class MetricsSink(Sink):
    """Sink that records the total number of rows shuffled and written per micro-batch."""

    costs: list[int] = field(default_factory=list)

    def start(self, stream, handle):
        def handle_and_measure(batch_df, batch_id):
            with work_of(batch_df.sparkSession) as metrics:
                handle(batch_df, batch_id)
            self.costs.append(metrics.shuffled_rows + metrics.written_rows)

        return super().start(stream, handle_and_measure)


def apply_as_changes(rows, sink):
    initial_df = rows.sparkSession.range(5_000).toDF("transaction_id")
    sink.database.store_by_id(sink.name, initial_df, "transaction_id")
    return CdcTable(sink, ["transaction_id"], ["change_id"], merge_share=0.12).track(
        rows
    )


@pytest.mark.parametrize(
    "start",
    [
        lambda rows, sink: deduplicate_stream(rows, sink, "recorded_at"),
        lambda rows, sink: Sessions(sink).track(rows),
        lambda rows, sink: match_corrections(rows, rows, sink),
        apply_as_changes,
    ],
    ids=["copies", "sessions", "matches", "changes"],
)
def test_micro_batch_cost_stays_bounded_as_table_grows(large, start):
    sink = MetricsSink(Database.scratch(large, "test"), "target")
    # All ten micro-batches target the same partition, so partition pruning cannot help.
    source_df = large.range(0, 1_000, numPartitions=10).selectExpr(
        *(f"id AS {name}" for name in ("transaction_id", "customer_id", "change_id")),
        *(
            f"TIMESTAMP_NTZ '2000-01-01' AS {name}"
            for name in ("recorded_at", "changed_at")
        ),
        "1.00 AS amount",
        "false AS is_deleted",
    )
    source_df.write.parquet(input_dir := f"{sink.database.path}/inbox")
    start(
        stream_parquet(large, input_dir, source_df.schema, files_per_batch=1), sink
    ).awaitTermination()
    assert len(sink.costs) == 10
    assert sink.costs[-1] <= min(1.2 * sink.costs[0], 20 * 100)
