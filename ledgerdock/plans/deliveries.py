"""Jobs that ingest CSV files from storage directories passed as arguments."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerdock.functions.formats import Formats
from ledgerdock.ingest.record_import import (
    LOADED,
    import_records,
    require_control_total,
)
from ledgerdock.ingest.table_import import import_table
from ledgerdock.plans.conventions import (
    BRANCH_FORMATS,
    BRANCH_SEPARATOR,
    ORIGIN,
    TYPED_COLUMNS_SCHEMA,
    TYPED_COLUMN_NAMES,
    file_id,
    source_record_id,
)
from ledgerdock.plans.workflows.jobs import SCRIPTS_DIR
from ledgerdock.scripting.script import load_script
from ledgerdock.scripting.workflow import TableSpec, run_workflow
from ledgerdock.sources.landing import land_csv_files
from ledgerdock.sources.series import SplitFiles
from ledgerdock.tables.database import Database
from ledgerdock.tables.table import Table

# Maps the headers in the Russian offices' exports to canonical column names.
RUSSIAN_COLUMN_MAPPING = {
    "номер": "transaction_id",
    "клиент": "customer_id",
    "дата": "transaction_date",
    "сумма": "amount",
    "приоритет": "priority",
    "примечание": "note",
    "имя": "customer_name",
    "баланс": "balance",
    "сегмент": "segment",
}


@dataclass(frozen=True)
class CsvSourceConfig:
    """Encoding, delimiters, column mapping and value formats of a source's CSV files."""

    encoding: str
    separator: str
    rename: Mapping[str, str]
    formats: Formats
    line_end: str = "\n"

    def import_into(self, table: Table, path: str) -> DataFrame:
        """Import the source's CSV files at `path` into `table` in one step."""
        csv_options = {
            "sep": self.separator,
            "lineSep": self.line_end,
            "multiLine": True,
        }
        return import_table(
            table,
            path,
            rename=self.rename,
            formats=self.formats,
            encoding=self.encoding,
            **csv_options,
        )


RUSSIAN_OFFICE_CONFIG = CsvSourceConfig(
    "windows-1251", BRANCH_SEPARATOR, RUSSIAN_COLUMN_MAPPING, BRANCH_FORMATS
)


def report_on_local_files(
    database: Database,
    transactions_path: str,
    customers_path: str,
    source_config: CsvSourceConfig = RUSSIAN_OFFICE_CONFIG,
) -> DataFrame:
    """Create, load and validate the transaction and customer tables, then run the report script.

    Schemas are inferred from the files. The report is grouped by segment, priority and year.
    """
    required_cols = ["customer_id", "transaction_date", "amount", "priority", "note"]
    table_specs = [
        TableSpec(
            "transaction",
            partial(source_config.import_into, path=transactions_path),
            required_cols,
        ),
        TableSpec(
            "customer",
            partial(source_config.import_into, path=customers_path),
            ["customer_id", "segment"],
        ),
    ]
    statements = load_script(SCRIPTS_DIR / "priority_revenue.sql")
    return run_workflow(database, table_specs, statements)["priority_revenue"]


def import_transaction_folder(database: Database, path: str) -> DataFrame:
    """Import CSV files of any size and with varying headers, quarantining rejected records.

    Returns each record's file_id (the file path), record_id and outcome from the stored tables.
    Loaded records include their typed values, status and note; rejected records include raw_text.
    """
    table = database.create_table("transaction", TYPED_COLUMNS_SCHEMA)
    quarantine = database.create_table("quarantine")
    source_files = SplitFiles.of(*land_csv_files(database.spark, path))
    added_cols = import_records(table, source_files, quarantine, origin=ORIGIN)
    require_control_total(source_files.records, table, quarantine)

    optional_exprs = [
        name if name in added_cols else f"string(NULL) AS {name}"
        for name in ("status", "note")
    ]
    loaded = table.read().select(
        file_id(),
        source_record_id(),
        F.lit(LOADED).alias("outcome"),
        *TYPED_COLUMN_NAMES,
        *map(F.expr, optional_exprs),
    )
    rejected = quarantine.read().where("record_id IS NOT NULL")
    rejected = rejected.selectExpr(
        "file_id", "record_id", "reason AS outcome", "raw_text"
    )
    return loaded.unionByName(rejected, allowMissingColumns=True)
