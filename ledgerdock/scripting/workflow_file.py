"""Load and run workflows defined in TOML configuration files."""

from __future__ import annotations

import tomllib
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from ledgerdock.errors import ConfigurationError
from ledgerdock.functions.formats import Formats
from ledgerdock.ingest.table_import import import_table
from ledgerdock.scripting.script import load_script
from ledgerdock.scripting.workflow import TableSpec, run_workflow
from ledgerdock.tables.database import Database


@dataclass(frozen=True)
class WorkflowFile:
    """Workflow configuration: database, input tables and script. See the README for the format.

    If `path` is omitted, tables are created in a new database in the cluster's shared directory.
    """

    database: str
    tables: Sequence[TableSpec]
    statements: Mapping[str, str]
    path: str | None = None
    args: Mapping[str, object] = field(default_factory=dict)

    @classmethod
    def read(cls, path: str | Path) -> WorkflowFile:
        """Parse and validate a workflow file, resolving its `script` path relative to the file."""
        path = Path(path)
        try:
            config = tomllib.loads(path.read_text(encoding="utf-8"))
            statements = load_script(path.parent / config.pop("script"))
            table_specs = [
                _build_table_spec(name, **table_config)
                for name, table_config in config.pop("tables").items()
            ]
            return cls(tables=table_specs, statements=statements, **config)
        except KeyError as missing_key:
            raise ConfigurationError(f"{path} lacks {missing_key}") from missing_key
        except (OSError, TypeError, ValueError) as error:
            raise ConfigurationError(f"{path}: {error}") from error

    def run(
        self,
        spark: SparkSession,
        start_at: str | None = None,
        on_done: Callable[[str, DataFrame], None] | None = None,
    ) -> dict[str, DataFrame]:
        """Run the workflow; see `run_workflow`."""
        if start_at is not None and not (self.path and start_at in self.statements):
            raise ConfigurationError(
                "a restart needs a path, and the name of a statement"
            )
        if self.path:
            database = Database.at(spark, self.database, self.path)
        else:
            database = Database.scratch(spark, self.database)
        return run_workflow(
            database, self.tables, self.statements, self.args, start_at, on_done
        )


def _build_table_spec(
    name: str,
    source: str,
    required: Sequence[str],
    schema: str | None = None,
    format: str = "csv",
    rename: Mapping[str, str] | None = None,
    formats: Mapping[str, str] | None = None,
    options: Mapping[str, object] | None = None,
) -> TableSpec:
    value_formats = Formats(**formats or {})
    load = partial(
        import_table,
        path=source,
        format=format,
        rename=rename,
        formats=value_formats,
        **options or {},
    )
    return TableSpec(name, load, required, schema)
