"""Tests for table creation, schema evolution and data loading."""

from __future__ import annotations

from datetime import date
from decimal import Decimal
from unittest.mock import patch

import pytest

from ledgerdock import Partitioning, add_missing_columns, create_table, load_rows
from ledgerdock.errors import SchemaError, TableExistsError, TableNotFoundError
from ledgerdock.tables.table import replace_partitions
from tests.support import simulate_restart, as_multiset, create_df


def test_new_table_is_empty(database):
    table = database.create_table("transaction", "id bigint, amount decimal(18,2)")
    assert table.read().count() == 0
    assert table.schema.simpleString() == "struct<id:bigint,amount:decimal(18,2)>"


def test_table_is_not_registered_until_it_has_columns(spark, database):
    table = database.create_table("pending")
    assert not spark.catalog.tableExists(table.name)
    with pytest.raises(TableNotFoundError):
        table.read()
    add_missing_columns(table, "id bigint")
    assert [
        table_info.name for table_info in spark.catalog.listTables(database.name)
    ] == ["pending"]


@pytest.mark.parametrize("schema", [None, "id bigint"])
def test_create_table_rejects_name_or_path_in_use(spark, database, tmp_path, schema):
    table = database.create_table("taken", schema)
    with pytest.raises(TableExistsError, match="name"):
        create_table(spark, table.name, tmp_path)
    with pytest.raises(TableExistsError, match="not empty"):
        create_table(spark, f"{database.name}.other", table.path)


def test_create_table_rejects_non_empty_directory_without_modifying_it(
    spark, database, tmp_path
):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(TableExistsError):
        create_table(spark, f"{database.name}.t", tmp_path, "id bigint")
    assert [path.name for path in tmp_path.iterdir()] == ["notes.txt"]


@pytest.mark.parametrize("schema", [None, "id bigint"])
def test_table_can_be_opened_by_name(database, schema):
    table = database.create_table("t", schema, Partitioning.by_id("id", 4))
    assert database.open_table("t") == table
    assert simulate_restart(database).open_table("t").schema == table.schema
    with pytest.raises(TableNotFoundError):
        database.open_table("absent")


@pytest.mark.parametrize(
    "partitioning", [None, Partitioning.by_id("id", 2, ids_per_run=1)]
)
def test_open_table_recovers_current_data_and_schema_after_restart(
    spark, database, partitioning
):
    table = database.store("t", spark.range(9), partitioning)
    load_rows(table, spark.range(2), "overwrite")
    add_missing_columns(table, "note string")
    load_rows(table, create_df(spark, "id bigint, note string", [(5, "late")]))
    with pytest.raises(Exception, match="broken"):
        load_rows(
            table,
            spark.range(9).where("assert_true(id < 8, 'broken') IS NULL"),
            "overwrite",
        )
    reopened_table = simulate_restart(database).open_table("t")
    assert reopened_table.schema == table.schema
    assert as_multiset(reopened_table.read().select("id", "note")) == as_multiset(
        [(0, None), (1, None), (5, "late")]
    )


def test_open_table_discovers_externally_written_partition(spark, database):
    table = database.create_table("t", "id bigint, part int", Partitioning("part"))
    spark.range(1).write.parquet(f"{table.location}/part=7")
    assert as_multiset(database.open_table("t").read()) == as_multiset([(0, 7)])


def test_adding_columns_does_not_rewrite_data_files(spark, database):
    table = database.store("t", create_df(spark, "id bigint", [(1,)]))
    original_files = table.read().inputFiles()
    incoming_ddl = "`Город, район` string, ID string, `a.b` struct<`c d`: int>"
    schema = add_missing_columns(table, incoming_ddl)
    assert schema.fieldNames() == ["id", "Город, район", "a.b"]
    assert schema["id"].dataType.simpleString() == "bigint"
    assert add_missing_columns(table, incoming_ddl) == schema
    assert table.read().inputFiles() == original_files
    load_rows(table, create_df(spark, "`a.b` struct<`c d`: int>", [({"c d": 7},)]))
    assert as_multiset(table.read()) == as_multiset(
        [(1, None, None), (None, None, (7,))]
    )


def test_load_rows_resolves_columns_by_name_and_preserves_duplicates(spark, database):
    table = database.create_table("t", "id bigint, amount decimal(18,2), note string")
    df = create_df(spark, "AMOUNT decimal(5,1), id int", [(Decimal("1.5"), 7)] * 2)
    load_rows(table, df)
    assert as_multiset(load_rows(table, df)) == as_multiset(
        [(7, Decimal("1.50"), None)] * 4
    )
    for _ in range(2):
        assert as_multiset(load_rows(table, df, "overwrite")) == as_multiset(
            [(7, Decimal("1.50"), None)] * 2
        )


@pytest.mark.parametrize(
    "offered", ["other bigint", "amount decimal(18,3)", "amount string"]
)
def test_load_rows_rejects_unknown_columns_and_lossy_casts(spark, database, offered):
    table = database.create_table("t", "amount decimal(18,2)")
    with pytest.raises(SchemaError):
        load_rows(table, create_df(spark, offered, []))


def test_load_rows_rejects_unknown_write_mode(spark, database):
    with pytest.raises(ValueError, match="mode"):
        load_rows(database.create_table("t", "id bigint"), spark.range(1), "replace")


@pytest.mark.parametrize(
    "partitioning", [None, Partitioning.by_id("id", 2, ids_per_run=1)]
)
def test_overwrite_can_read_target_table_and_preserves_data_on_failure(
    spark, database, partitioning
):
    table = database.store("t", spark.range(4), partitioning)
    with pytest.raises(Exception, match="broken"):
        load_rows(
            table,
            table.read().where("assert_true(id < 3, 'broken') IS NULL"),
            "overwrite",
        )
    assert table.read().count() == 4
    load_rows(table, table.read().selectExpr("id * 2 AS id"), "overwrite")
    assert as_multiset(database.open_table("t").read().select("id")) == as_multiset(
        [(0,), (2,), (4,), (6,)]
    )
    retired_folders = table.retired_folders()
    assert retired_folders and not any(
        table.location.endswith(folder) for folder in retired_folders
    )


def test_replace_partitions_clears_partitions_without_replacement_rows(spark, database):
    days = [date(2000, 1, 5), date(2000, 2, 5), date(2000, 3, 5), None]
    table = database.store(
        "t", create_df(spark, "day date", zip(days)), Partitioning.by_period("day")
    )
    unaffected_files = (
        table.read().where("partition_period = '2000-03-01'").inputFiles()
    )
    replacement_df = create_df(spark, "day date", [(date(2000, 1, 9),)])
    result_df = replace_partitions(
        table, replacement_df, [date(2000, 1, 1), date(2000, 2, 1), None]
    )
    assert as_multiset(result_df.select("day")) == as_multiset(
        [(date(2000, 1, 9),), (date(2000, 3, 5),)]
    )
    assert set(unaffected_files) < set(result_df.inputFiles())


def test_replaced_partitions_accept_appends_and_persist_across_restart(spark, database):
    def make_df(*rows):
        return create_df(spark, "id bigint, part string", rows)

    special_chars = "a/b='${c}'"
    table = database.store(
        "t", make_df((1, special_chars), (2, None), (3, "kept")), Partitioning("part")
    )
    replace_partitions(
        table, make_df((4, special_chars), (5, None)), [special_chars, None]
    )
    add_missing_columns(table, "note string")
    replace_partitions(table, make_df((6, None)), [None])
    load_rows(table, make_df((7, special_chars)))
    reopened_table = simulate_restart(database).open_table("t")
    assert reopened_table.schema == table.schema
    expected = as_multiset(
        [(4, special_chars), (7, special_chars), (6, None), (3, "kept")]
    )
    assert (
        as_multiset(reopened_table.read().drop("note"))
        == as_multiset(table.read().drop("note"))
        == expected
    )
    retired_df = spark.read.parquet(*table.retired_folders(), recursiveFileLookup=True)
    assert as_multiset(retired_df.select("id")) == as_multiset([(1,), (2,), (5,)])


def test_reopening_table_preserves_replaced_partitions(spark, database):
    table = database.store(
        "t", spark.range(1, 3).selectExpr("id", "id AS p"), Partitioning("p")
    )
    replace_partitions(table, create_df(spark, "id bigint, p bigint", [(11, 1)]), [1])
    load_rows(
        database.open_table("t"), create_df(spark, "id bigint, p bigint", [(21, 1)])
    )
    for db in (database, simulate_restart(database)):
        assert as_multiset(db.open_table("t").read().select("id")) == as_multiset(
            zip([2, 11, 21])
        )


@pytest.mark.parametrize(
    ("kind", "values"),
    [
        ("string", ["a/b='${c}' 5%", "_é", None]),
        ("date", [date(2000, 1, 5)]),
        ("bigint", [-7]),
    ],
)
def test_open_table_recovers_partitions_missing_from_catalog(
    spark, database, kind, values
):
    df = create_df(spark, f"id bigint, p {kind}", enumerate(values))
    database.create_table("t", df.schema, Partitioning("p"))
    load_rows(simulate_restart(database).open_table("t"), df)
    for _ in range(2):
        assert as_multiset(database.open_table("t").read()) == as_multiset(df)


@pytest.mark.parametrize(
    ("step", "ids"), [("write_text", [1, 2]), ("Revisions._register", [11, 12])]
)
def test_replace_partitions_is_atomic_on_crash(spark, database, step, ids):
    table = database.store(
        "t", spark.range(1, 3).selectExpr("id", "id AS p"), Partitioning("p")
    )
    crash_patch = patch(
        f"ledgerdock.tables.revisions.{step}", side_effect=InterruptedError
    )
    with crash_patch, pytest.raises(InterruptedError):
        replace_partitions(table, table.read().selectExpr("id + 10 AS id", "p"), [1, 2])
    for db in (simulate_restart(database), database):
        assert as_multiset(db.open_table("t").read().select("id")) == as_multiset(
            zip(ids)
        )


def test_table_path_supports_quotes_and_spaces(spark, database, tmp_path):
    table = create_table(
        spark, f"{database.name}.t", tmp_path / "year's end", "id bigint"
    )
    load_rows(table, spark.range(1))
    assert load_rows(table, spark.range(3), "overwrite").count() == 3
