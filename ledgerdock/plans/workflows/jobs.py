"""Jobs that create and load the transaction and customer tables, then run a SQL script."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from functools import partial, reduce
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerdock.errors import ScriptError
from ledgerdock.functions.measures import as_double
from ledgerdock.functions.sql import typed_literal
from ledgerdock.ingest.record_import import import_records
from ledgerdock.ingest.table_import import import_table
from ledgerdock.operators.profiling import describe_columns
from ledgerdock.plans.conventions import (
    TYPED_COLUMNS_SCHEMA,
    UPLOAD_LAYOUT,
    read_customer_files,
    read_transaction_files,
)
from ledgerdock.scripting import readiness, script
from ledgerdock.scripting.workflow import TableSpec, run_workflow
from ledgerdock.session import run_concurrently
from ledgerdock.sources.datasets import CUSTOMERS, LEDGER, Dataset
from ledgerdock.sources.series import FileSeries
from ledgerdock.tables.database import Database
from ledgerdock.tables.table import Table

SCRIPTS_DIR = Path(__file__).with_name("scripts")


def create_import_segment_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the ledger and customers without declared schemas and report revenue by segment."""
    database = Database.scratch(spark, "segment_revenue")
    table_specs = [_transaction_spec(data_dir), _customer_spec(data_dir)]
    results = run_workflow(
        database, table_specs, script.load_script(SCRIPTS_DIR / "segment_revenue.sql")
    )
    return results["segment_revenue"]


def csv_files_to_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report revenue by segment from the raw CSV files, quarantining invalid input.

    Only the columns the report needs are declared, so only those are validated. Each table has a
    quarantine table that holds rejected records and files along with the rejection reason.
    """
    database = Database.scratch(spark, "csv_report")

    def build_spec(
        name: str, series: FileSeries, column_types: Mapping[str, str]
    ) -> TableSpec:
        quarantine = database.create_table(f"{name}_quarantine")
        load = partial(import_records, series=series, quarantine=quarantine)
        schema = ", ".join(
            f"{column} {data_type}" for column, data_type in column_types.items()
        )
        return TableSpec(name, load, required=list(column_types), schema=schema)

    transactions = read_transaction_files(spark, data_dir, UPLOAD_LAYOUT)
    customers = read_customer_files(spark, data_dir)
    table_specs = [
        build_spec(
            "transaction",
            transactions,
            {"customer_id": "bigint", "amount": "decimal(18,2)"},
        ),
        build_spec(
            "customer", customers, {"customer_id": "bigint", "segment": "string"}
        ),
    ]
    results = run_workflow(
        database, table_specs, script.load_script(SCRIPTS_DIR / "segment_revenue.sql")
    )
    return results["segment_revenue"]


def yearly_analysis(spark: SparkSession, data_dir: str, year: int = 2000) -> DataFrame:
    """Import both tables, run the analysis script for `year` and return all of its results.

    Results are unioned in long format with the columns statement, subject, measure and value.
    """
    database = Database.scratch(spark, "yearly_analysis")
    table_specs = [_transaction_spec(data_dir), _customer_spec(data_dir)]
    statements = script.load_script(SCRIPTS_DIR / "yearly_analysis.sql")
    results = run_workflow(database, table_specs, statements, {"year": year})
    reports = [
        _unpivot_measures(name, result)
        for name, result in results.items()
        if result.columns
    ]
    return reduce(DataFrame.unionByName, reports)


def create_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and load both tables, then describe the columns available to a script.

    The transaction table declares four typed columns; the customer table declares none.
    """
    database = Database.scratch(spark, "new_tables")
    tables = {
        "transaction": database.create_table("transaction", TYPED_COLUMNS_SCHEMA),
        "customer": database.create_table("customer"),
    }
    declared_column_counts = {name: len(table.schema) for name, table in tables.items()}
    _import_ledger_and_customers(*tables.values(), data_dir)
    column_descriptions = [
        describe_columns(table.read()).selectExpr(
            f"'{name}' AS table_name",
            "*",
            f"position <= {declared_column_counts[name]} AS is_declared",
        )
        for name, table in tables.items()
    ]
    return reduce(DataFrame.union, column_descriptions)


def check_ready(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run readiness checks on two loaded tables, an empty table and a table with no columns."""
    database = Database.scratch(spark, "readiness")
    transaction_table = database.create_table("transaction")
    customer_table = database.create_table("customer")
    database.create_table("refund", "amount decimal(18,2)")
    database.create_table("pending")
    _import_ledger_and_customers(transaction_table, customer_table, data_dir)
    required_columns = {
        "transaction": [
            "transaction_id",
            "customer_id",
            "transaction_date",
            "amount",
            "currency",
        ],
        "customer": ["customer_id", "segment", "balance"],
        "refund": ["amount", "reason"],
        "pending": ["amount"],
    }
    return readiness.check_ready(spark, required_columns, database.name)


def run_script(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = date(2000, 1, 1),
    label: str = "year's end; --",
) -> DataFrame:
    """Compare totals per status before and after a script appends rows from `cutoff` onward."""
    database = Database.scratch(spark, "cutoff_totals")
    statements = script.load_script(SCRIPTS_DIR / "totals_around_cutoff.sql")
    _import_dataset(database.create_table("transaction"), LEDGER, data_dir)
    results = script.run_script(
        database.session(), statements, {"cutoff": cutoff, "label": label}
    )
    return results["comparison"]


def script_stop_and_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the report script until it fails without customer data, then import that data and resume.

    Returns a log of both attempts, with each statement's outcome and resulting report row count.
    """
    database = Database.scratch(spark, "script_restart")
    transaction_table = database.create_table("transaction")
    customer_table = database.create_table("customer")
    statements = script.load_script(SCRIPTS_DIR / "transaction_report.sql")

    _import_dataset(transaction_table, LEDGER, data_dir)
    first_log, error = _run_script_attempt(database, statements, start_at=None)
    _import_dataset(customer_table, CUSTOMERS, data_dir)
    second_log, error = _run_script_attempt(
        database, statements, start_at=error.statement
    )
    if error:
        raise error

    log = [(1, *entry) for entry in first_log] + [(2, *entry) for entry in second_log]
    values_sql = ", ".join(f"({', '.join(map(typed_literal, entry))})" for entry in log)
    columns = "attempt, position, statement, outcome, report_rows"
    log_df = spark.sql(f"VALUES {values_sql} AS log ({columns})")
    return log_df.withColumn("report_rows", F.col("report_rows").cast("bigint"))


def _run_script_attempt(
    database: Database, statements: Mapping[str, str], start_at: str | None
) -> tuple[list[tuple], ScriptError | None]:
    """Run the report script once and return its log and the error that stopped it, if any."""
    session = database.session()
    report_row_counts: dict[str, int] = {}

    def record_row_count(name: str, _: DataFrame) -> None:
        report_row_counts[name] = session.table("report").count()

    failure = None
    try:
        script.run_script(
            session, statements, start_at=start_at, on_done=record_row_count
        )
    except ScriptError as error:
        failure = error
    outcomes = script.get_statement_outcomes(
        statements, start_at, failure and failure.statement
    )
    log = [
        (position, name, outcomes[name], report_row_counts.get(name))
        for position, name in enumerate(statements, 1)
    ]
    return log, failure


def _import_dataset(table: Table, source: Dataset, data_dir: str) -> DataFrame:
    return import_table(table, source.path(data_dir), format="parquet")


def _import_ledger_and_customers(
    transaction_table: Table, customer_table: Table, data_dir: str
) -> None:
    run_concurrently(
        transaction_table.spark,
        lambda: _import_dataset(transaction_table, LEDGER, data_dir),
        lambda: _import_dataset(customer_table, CUSTOMERS, data_dir),
    )


def _transaction_spec(data_dir: str) -> TableSpec:
    load = partial(_import_dataset, source=LEDGER, data_dir=data_dir)
    return TableSpec(
        "transaction", load, ["customer_id", "transaction_date", "amount", "status"]
    )


def _customer_spec(data_dir: str) -> TableSpec:
    load = partial(_import_dataset, source=CUSTOMERS, data_dir=data_dir)
    return TableSpec("customer", load, ["customer_id", "segment"])


def _unpivot_measures(statement_name: str, result: DataFrame) -> DataFrame:
    subject_column, *measure_columns = result.columns
    return result.select(
        F.lit(statement_name).alias("statement"),
        F.col(subject_column).cast("string").alias("subject"),
        *map(as_double, measure_columns),
    ).unpivot(["statement", "subject"], measure_columns, "measure", "value")
