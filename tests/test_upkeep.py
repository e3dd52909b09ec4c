"""Tests for merges, upserts, refreshes and resumable imports, with a focus on idempotency."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest

from ledgerdock import Partitioning, add_missing_columns
from ledgerdock.analytics.summaries import (
    refresh_monthly_summary,
    store_monthly_summary,
)
from ledgerdock.ingest.resumable import BatchImport
from ledgerdock.tables.merge import append_missing, merge_changes, upsert_rows
from tests.support import simulate_restart, as_multiset, create_df

ID_PARTITIONING = Partitioning.by_id("id", shards=4, ids_per_run=10)
parametrize_partitioning = pytest.mark.parametrize(
    "partitioning", [None, ID_PARTITIONING]
)


def get_input_files(table, condition: str = "true") -> set[str]:
    return set(table.read().where(condition).inputFiles())


@parametrize_partitioning
def test_merge_is_idempotent(spark, database, partitioning):
    initial_rows = [
        (1, "old"),
        (1, "old too"),
        (2, "kept"),
        (2, "kept"),
        (10, "doomed"),
        (20, "far"),
    ]
    table = database.store(
        "t", create_df(spark, "id bigint, note string", initial_rows), partitioning
    )
    change_rows = [
        (1, "latest", False, 2),
        (1, None, True, 1),
        (3, None, False, 1),
        (4, None, True, 1),
        (10, "revived", False, 1),
        (10, None, True, 2),
    ]
    changes_df = create_df(
        spark,
        "id bigint, note string, is_deleted boolean, version int",
        change_rows * 2,
    )
    for _ in range(2):
        merged_df = merge_changes(table, changes_df, ["id"], ["version"]).select(
            "id", "note"
        )
        assert as_multiset(merged_df) == as_multiset(
            [(1, "latest"), (2, "kept"), (2, "kept"), (3, None), (20, "far")]
        )


def test_merge_rewrites_only_affected_shards(spark, database):
    table = database.store("t", spark.range(40), ID_PARTITIONING)
    original_files = get_input_files(table)
    unaffected_files = get_input_files(table, "partition_shard != 1")
    changes_df = create_df(
        spark, "id bigint, is_deleted boolean, version int", [(15, True, 1)]
    )
    assert merge_changes(table, changes_df, ["id"], ["version"]).count() == 39
    assert get_input_files(table) & original_files == unaffected_files


@parametrize_partitioning
def test_upsert_preserves_omitted_columns_and_ignores_stale_updates(
    spark, database, partitioning
):
    initial_df = create_df(
        spark, "id bigint, name string, city string", [(1, "a", "x"), (2, "b", "y")]
    )
    table = database.store("t", initial_df, partitioning)
    add_missing_columns(table, "version int")
    current_rows = [(1, "c", 1), (1, None, 2), (30, "new", 1)]
    stale_rows = [(1, "stale", 1)]
    for update_rows in (current_rows, current_rows, stale_rows):
        updates_df = create_df(
            spark, "id bigint, name string, version int", update_rows
        )
        result_df = upsert_rows(table, updates_df, ["id"], ["version"]).select(
            "id", "name", "city"
        )
        assert as_multiset(result_df) == as_multiset(
            [(1, None, "x"), (2, "b", "y"), (30, "new", None)]
        )


@parametrize_partitioning
def test_missing_keys_are_appended_once(spark, database, partitioning):
    table = database.store(
        "t", create_df(spark, "id bigint, n int", [(1, 0)]), partitioning
    )
    incoming_df = create_df(
        spark, "id bigint, n int", [(1, 1), (25, 3), (25, 2), (None, 4)]
    )
    for _ in range(2):
        result_df = append_missing(table, incoming_df, ["id"], ["n"]).select("id", "n")
        assert as_multiset(result_df) == as_multiset([(1, 0), (25, 2), (None, 4)])


def test_incremental_refresh_rewrites_only_months_with_new_rows(spark, database):
    initial_load_time = datetime(2000, 3, 1)
    first_cutoff = datetime(2000, 4, 1)
    ledger_df = create_df(
        spark,
        "customer_id bigint, transaction_date date, amount decimal(18,2), "
        "recorded_at timestamp_ntz",
        [
            (1, date(2000, 1, 5), Decimal(1), initial_load_time),
            (1, date(2000, 2, 5), Decimal(2), initial_load_time),
            (1, date(2000, 1, 9), Decimal(4), first_cutoff),
            (2, date(2000, 4, 1), None, first_cutoff),
        ],
    )
    summary_table = store_monthly_summary(
        database, "s", ledger_df.where("recorded_at < '2000-04-01'")
    )
    original_files = get_input_files(summary_table)
    february_files = get_input_files(summary_table, "month = '2000-02-01'")
    for _ in range(2):
        refreshed_df = (
            refresh_monthly_summary(summary_table, ledger_df, first_cutoff)
            .orderBy("month")
            .drop("month")
        )
        assert refreshed_df.collect() == [(2, 1, 5, 1), (1, 1, 2, 0), (1, 1, None, 1)]
    assert get_input_files(summary_table) & original_files == february_files

    second_cutoff = datetime(2000, 5, 1)
    ledger_df = ledger_df.union(
        create_df(
            spark,
            ledger_df.schema.toDDL(),
            [(3, date(2000, 2, 7), None, second_cutoff)],
        )
    )
    refreshed_df = refresh_monthly_summary(
        summary_table, ledger_df, second_cutoff
    ).orderBy("month")
    assert [row.rows_added for row in refreshed_df.collect()] == [0, 1, 0]


def test_interrupted_import_resumes_from_persisted_state(spark, database):
    rows = [(batch_id, text) for batch_id in (5, 1, 9, 3) for text in ("7", "7", "bad")]
    source_df = create_df(spark, "batch_id bigint, id string", rows)

    def fail_on_batch_three(batch_id: int) -> None:
        if batch_id == 3:
            raise InterruptedError

    initial_import = BatchImport.create(database, "t", "id bigint")
    with pytest.raises(InterruptedError):
        initial_import.run(source_df, batches_per_write=2, approve=fail_on_batch_three)
    assert as_multiset(initial_import.journal.read().select("batch_id")) == as_multiset(
        [(1,)]
    )
    assert as_multiset(initial_import.table.read()) == as_multiset([(7, 1), (7, 3)] * 2)
    committed_files = get_input_files(initial_import.table, "batch_id = 1")

    database = simulate_restart(database)
    resumed_import = BatchImport.open(database, "t")
    assert resumed_import.run(source_df, batches_per_write=2) == 3
    assert committed_files < get_input_files(resumed_import.table)
    assert as_multiset(resumed_import.table.read()) == as_multiset(
        [(7, 1), (7, 3), (7, 5), (7, 9)] * 2
    )
    assert resumed_import.quarantine.read().count() == 4

    final_files = get_input_files(resumed_import.table) | get_input_files(
        resumed_import.journal
    )
    assert BatchImport.open(database, "t").run(source_df) == 0
    assert (
        get_input_files(resumed_import.table) | get_input_files(resumed_import.journal)
        == final_files
    )
