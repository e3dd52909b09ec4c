"""Load transaction and customer data into Spark tables, validate it, and build reports."""

from ledgerdock.functions.formats import Formats
from ledgerdock.ingest.conform import conform_rows
from ledgerdock.ingest.inference import infer_types
from ledgerdock.ingest.naming import derive_columns
from ledgerdock.ingest.table_import import import_table
from ledgerdock.scripting.readiness import check_ready
from ledgerdock.scripting.script import load_script, run_script
from ledgerdock.scripting.workflow import TableSpec, run_workflow
from ledgerdock.session import build_session
from ledgerdock.sources.files import read_source, write_csv
from ledgerdock.sources.verification import require_utf8
from ledgerdock.tables.database import Database
from ledgerdock.tables.partitioning import Partitioning
from ledgerdock.tables.table import (
    Table,
    add_missing_columns,
    create_table,
    load_rows,
    open_table,
)

__all__ = [
    "Database",
    "Formats",
    "Partitioning",
    "Table",
    "TableSpec",
    "add_missing_columns",
    "build_session",
    "check_ready",
    "conform_rows",
    "create_table",
    "derive_columns",
    "import_table",
    "infer_types",
    "load_rows",
    "load_script",
    "open_table",
    "read_source",
    "require_utf8",
    "run_script",
    "run_workflow",
    "write_csv",
]
