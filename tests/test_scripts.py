"""Tests for readiness checks, SQL scripts, end-to-end workflows and the CLI."""

from __future__ import annotations

import pytest

from ledgerdock import (
    Database,
    TableSpec,
    check_ready,
    load_rows,
    load_script,
    run_script,
    run_workflow,
)
from ledgerdock.errors import NotReadyError, ScriptError
from tests.support import as_multiset, create_df

WORKFLOW_TOML = """
database = "shop"
path = "{folder}/warehouse"
script = "report.sql"
args = {{ least = 0 }}

[tables.transaction]
source = "{folder}/transactions.csv"
required = ["customer_id", "amount"]
options = {{ sep = ";" }}
formats = {{ decimal_mark = ",", grouping_mark = " " }}

[tables.customer]
source = "{folder}/customers.csv"
required = ["customer_id", "segment"]
rename = {{ "сегмент" = "segment" }}
"""


def test_reports_each_readiness_status(spark, database):
    database.store(
        "full", create_df(spark, "id bigint, note string", [(1, None), (1, None)])
    )
    database.create_table("bare", "id bigint")
    database.create_table("pending")
    required_columns = {
        "full": ["ID", "note", "x"],
        "bare": ["id", "x"],
        "pending": ["id"],
        "no": ["id"],
    }
    assert as_multiset(
        check_ready(spark, required_columns, database.name)
    ) == as_multiset(
        [
            ("full", "ID", 2, 2, "ok"),
            ("full", "note", 2, 0, "ok"),
            ("full", "x", 2, None, "missing_column"),
            ("bare", "id", 0, 0, "empty"),
            ("bare", "x", 0, None, "missing_column"),
            ("pending", "id", None, None, "missing_table"),
            ("no", "id", None, None, "missing_table"),
        ]
    )


def test_parameter_binding_prevents_sql_injection(spark):
    # Synthetic SQL injection payload.
    label = "x'; DROP TABLE t; -- \\ :other"
    results = run_script(
        spark, {"one": "SELECT :label", "two": "SELECT 2"}, {"label": label}
    )
    assert {name: df.first()[0] for name, df in results.items()} == {
        "one": label,
        "two": 2,
    }


def test_script_stops_on_first_error_and_resumes_from_failed_statement(database):
    statements = {
        "create": "CREATE TABLE report USING parquet AS SELECT 0L AS id",
        "fill": "INSERT INTO report SELECT id FROM late",
        "count": "SELECT count(*) FROM report",
    }
    with pytest.raises(ScriptError, match="'fill'") as exc_info:
        run_script(database.session(), statements)
    assert list(exc_info.value.results) == ["create"]
    database.store("late", database.spark.range(2))
    results = run_script(
        database.session(), statements, start_at=exc_info.value.statement
    )
    assert results["count"].first()[0] == 3


def test_script_session_inherits_settings_but_not_temp_views(large, database):
    large.range(5).createTempView("shadowed")
    database.store("shadowed", database.spark.range(2))
    session = Database(large, database.name, database.path).session()
    assert session.table("shadowed").count() == 2
    assert session.conf.get("spark.sql.autoBroadcastJoinThreshold") == "-1"
    assert large.catalog.currentDatabase() == "default"


def test_workflow_does_not_run_script_when_tables_are_not_ready(spark, database):
    table_spec = TableSpec(
        "t", lambda table: load_rows(table, spark.range(1)), ["amount"], "id bigint"
    )
    with pytest.raises(NotReadyError, match="t.amount: missing_column"):
        run_workflow(
            database, [table_spec], {"mark": "CREATE VIEW started AS SELECT 1"}
        )
    assert not spark.catalog.tableExists(f"{database.name}.started")


def test_load_script_splits_statements_on_name_comments(tmp_path):
    path = tmp_path / "script.sql"
    path.write_text(
        "-- About it.\n\n-- name: one\nSELECT ';';\n-- name: two\r\nSELECT 2\n"
    )
    assert load_script(path) == {"one": "SELECT ';';", "two": "SELECT 2"}
    for invalid_script in (
        "SELECT 1",
        "SELECT 0;\n-- name: a\nSELECT 1",
        "-- name: a\n1\n-- name: a\n2",
    ):
        path.write_text(invalid_script)
        with pytest.raises(ValueError):
            load_script(path)
