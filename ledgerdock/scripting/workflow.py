"""Workflow orchestration: create, load and validate tables, then run a SQL script."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from ledgerdock.scripting.readiness import require_ready
from ledgerdock.scripting.script import run_script
from ledgerdock.session import run_concurrently
from ledgerdock.tables.database import Database
from ledgerdock.tables.table import Table

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class TableSpec:
    """Specification of a workflow input table.

    `load` imports data into the table, `required` lists the columns the script needs, and `schema`
    declares any columns whose types must not be inferred during import.
    """

    name: str
    load: Callable[[Table], object]
    required: Sequence[str]
    schema: StructType | str | None = None


def run_workflow(
    database: Database,
    table_specs: Sequence[TableSpec],
    statements: Mapping[str, str],
    args: Mapping[str, object] | None = None,
    start_at: str | None = None,
    on_done: Callable[[str, DataFrame], None] | None = None,
) -> dict[str, DataFrame]:
    """Create, load and validate all tables, then return the results of `run_script`.

    The script references tables by unqualified name. It runs only if every table is non-empty and
    has its required columns. If `start_at` is set, the tables from a previous run are reused
    without reloading and the script resumes from that statement.
    """
    if start_at is None:
        _create_and_import(database, table_specs)
    else:
        for spec in table_specs:
            database.open_table(spec.name)
    logger.info("checking the tables")
    require_ready(
        database.spark,
        {spec.name: spec.required for spec in table_specs},
        database.name,
    )
    return run_script(database.session(), statements, args, start_at, on_done)


def _create_and_import(database: Database, table_specs: Sequence[TableSpec]) -> None:
    logger.info(
        "creating %s in %s", ", ".join(spec.name for spec in table_specs), database.name
    )
    import_steps = [
        partial(spec.load, database.create_table(spec.name, spec.schema))
        for spec in table_specs
    ]
    logger.info("importing")
    run_concurrently(database.spark, *import_steps)
