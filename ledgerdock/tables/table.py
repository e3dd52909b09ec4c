"""Table creation, schema evolution and data loading.

Tables are ordinary external Parquet tables in the Spark catalog, so they can be queried with SQL.
Data files are stored in a version directory under the table path. An overwrite writes a new
version and then points the catalog at it, so it can read the rows it replaces, and a failure
leaves them intact. Partition overwrites work the same way; see `revisions`. The `create_table`
arguments are saved alongside the versions, so a later application can open the table even without
a persistent catalog. Assumes a single writer per table.
"""

from __future__ import annotations

import json
import re
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from ledgerdock.errors import SchemaError, TableExistsError, TableNotFoundError
from ledgerdock.functions.columns import as_schema
from ledgerdock.functions.convert import is_lossless_cast, type_name
from ledgerdock.functions.sql import literal, quote
from ledgerdock.storage import list_dir, make_dirs, read_text, write_text
from ledgerdock.tables.partitioning import Partitioning
from ledgerdock.tables.revisions import Revisions

_DECLARATION_FILE = "_declaration.json"
_OVERWRITE_DONE_FILE = "_complete"


@dataclass(frozen=True)
class Table:
    """A table handle. The schema and data are always resolved through the catalog."""

    spark: SparkSession
    name: str
    path: str
    partitioning: Partitioning | None = None

    @property
    def sql_name(self) -> str:
        """The table name, quoted for use in SQL."""
        return quote_table_name(self.name)

    @property
    def has_columns(self) -> bool:
        """False if the table was declared without a schema and is awaiting its first import."""
        return self.spark.catalog.tableExists(self.sql_name)

    @property
    def schema(self) -> StructType:
        """The current schema."""
        return (
            self.spark.table(self.sql_name).schema if self.has_columns else StructType()
        )

    @property
    def location(self) -> str:
        """The current version directory."""
        return self._details()["location"]

    @property
    def properties(self) -> dict[str, str]:
        """The table's properties in the catalog."""
        return self._details().get("table_properties", {})

    def read(self) -> DataFrame:
        """Read the table as a DataFrame."""
        if not self.has_columns:
            raise TableNotFoundError(
                f"{self.name} has no columns yet; import data into it first"
            )
        return self.spark.table(self.sql_name)

    def retired_folders(self) -> list[str]:
        """Return obsolete directories that a retention job can delete once they have no readers."""
        current_version = self.location.rpartition("/")[2]
        old_versions = [
            version
            for version in _list_versions(self)
            if not version.endswith(current_version)
        ]
        return (
            old_versions + _get_revisions(self).retired_folders()
            if self.partitioning
            else old_versions
        )

    def _details(self) -> dict:
        (row,) = self.spark.sql(f"DESCRIBE EXTENDED {self.sql_name} AS JSON").collect()
        return json.loads(row[0])


def quote_table_name(name: str) -> str:
    """Quote each part of `table` or `database.table`."""
    return ".".join(map(quote, name.split(".")))


def create_table(
    spark: SparkSession,
    name: str,
    path: str,
    schema: StructType | str | None = None,
    partitioning: Partitioning | None = None,
) -> Table:
    """Create an empty table with a full, partial or empty schema.

    Fails if the name is taken or `path` is not empty. Spark does not support tables without
    columns, so an empty schema only reserves the name and path; the table becomes visible to SQL
    once columns are added.
    """
    table = Table(spark, name, str(path).rstrip("/"), partitioning)
    if _is_in_catalog(table):
        raise TableExistsError(f"the name {name} is taken")
    if list_dir(spark, table.path):
        raise TableExistsError(f"{table.path} is not empty")
    initial_schema = _find_new_columns(StructType(), as_schema(schema))
    _register(table, initial_schema, _next_version_path(table))
    partition_spec = partitioning and asdict(partitioning)
    metadata = {"schema": initial_schema.jsonValue(), "partitioning": partition_spec}
    write_text(spark, f"{table.path}/{_DECLARATION_FILE}", json.dumps(metadata))
    return table


def open_table(spark: SparkSession, name: str, path: str) -> Table:
    """Open a table created at `path` by `create_table`.

    If the table is missing from the catalog, it is re-registered with its declared schema plus
    any additional columns found in its data files.
    """
    path = str(path).rstrip("/")
    if _DECLARATION_FILE not in list_dir(spark, path):
        raise TableNotFoundError(f"no table was declared at {path}")
    metadata = json.loads(read_text(spark, f"{path}/{_DECLARATION_FILE}"))
    partitioning = metadata["partitioning"] and Partitioning(**metadata["partitioning"])
    table = Table(spark, name, path, partitioning)
    if not _is_in_catalog(table):
        _reregister_table(table, StructType.fromJson(metadata["schema"]))
    if table.has_columns:
        # A writer may have crashed between writing a partition and updating the catalog.
        if partitioning:
            _get_revisions(table).recover()
        spark.catalog.refreshTable(table.sql_name)
    return table


def add_missing_columns(table: Table, schema: StructType | str) -> StructType:
    """Add the columns of `schema` that are missing from the table, and return the new schema.

    This is a metadata-only change: existing rows read as null in the new columns. Names are
    matched case-insensitively, and existing columns are never dropped or retyped.
    """
    current_schema = table.schema
    new_columns = _find_new_columns(current_schema, as_schema(schema))
    if not new_columns:
        return current_schema
    if current_schema:
        table.spark.sql(
            f"ALTER TABLE {table.sql_name} ADD COLUMNS ({_schema_to_ddl(new_columns)})"
        )
    else:
        _register(table, new_columns, _list_versions(table)[0])
        table.spark.sql(f"DROP VIEW {_placeholder_table_name(table.name)}")
    return table.schema


def load_rows(table: Table, df: DataFrame, mode: str = "append") -> DataFrame:
    """Write `df` without deduplicating, and return the table's rows.

    Columns are matched by name, and missing ones are filled with null. Unknown columns and lossy
    casts raise `SchemaError`; see `add_missing_columns` and `conform_rows`.
    """
    validate_load_mode(mode)
    if mode == "append":
        return append_rows(table, df)
    _switch_to_new_version(table, _align_to_table(table, df))
    return _refresh_and_read(table)


def append_rows(
    table: Table, df: DataFrame, partitions: Sequence | None = None
) -> DataFrame:
    """Append `df` as in `load_rows`. Passing the target `partitions` may avoid a shuffle."""
    sync_committed_revisions(table)
    _align_to_table(table, df, partitions).write.insertInto(table.sql_name)
    return _refresh_and_read(table)


def replace_partitions(table: Table, df: DataFrame, partitions: Sequence) -> DataFrame:
    """Overwrite `partitions` with `df`, and return all of the table's rows.

    Every row of `df` must belong to `partitions`, and `df` may read from them. The commit is
    atomic: after a crash, `open_table` finds either all of them replaced or none.
    """
    _get_revisions(table).commit(_align_to_table(table, df, partitions), partitions)
    return _refresh_and_read(table)


def sync_committed_revisions(table: Table) -> None:
    """Register any committed partition overwrites not yet reflected in the catalog."""
    if table.partitioning:
        _get_revisions(table).finish()


def validate_load_mode(mode: str) -> None:
    """Raise `ValueError` if `load_rows` does not support `mode`."""
    if mode not in ("append", "overwrite"):
        raise ValueError(f"mode must be append or overwrite, not {mode!r}")


def _refresh_and_read(table: Table) -> DataFrame:
    # Streaming queries write through a separate session, leaving this session's file listing stale.
    table.spark.catalog.refreshTable(table.sql_name)
    return table.read()


def _get_revisions(table: Table) -> Revisions:
    return Revisions(table, f"{table.path}/{table.location.rpartition('/')[2]}")


def _schema_to_ddl(schema: StructType) -> str:
    return ", ".join(
        f"{quote(field.name)} {type_name(field.dataType)}" for field in schema
    )


def _find_new_columns(
    current_schema: StructType, source_schema: StructType
) -> StructType:
    existing_names = {field.name.lower() for field in current_schema}
    new_fields = [
        field for field in source_schema if field.name.lower() not in existing_names
    ]
    return StructType(
        [StructField(field.name, field.dataType) for field in new_fields]
    ).toNullable()


def _align_to_table(
    table: Table, df: DataFrame, partitions: Sequence | None = None
) -> DataFrame:
    """Align `df` to the table schema, since `insertInto` resolves columns by position."""
    schema = table.read().schema
    if unknown_cols := _find_new_columns(schema, df.schema).fieldNames():
        raise SchemaError(f"{table.name} has no column {', '.join(unknown_cols)}")
    source_fields = {field.name.lower(): field for field in df.schema}
    select_exprs = []
    for field in schema:
        source = source_fields.get(field.name.lower())
        if source and not is_lossless_cast(source.dataType, field.dataType):
            raise SchemaError(
                f"{source.simpleString()} does not fit {field.simpleString()}"
            )
        value_sql = quote(source.name) if source else "NULL"
        select_exprs.append(
            f"CAST({value_sql} AS {type_name(field.dataType)}) AS {quote(field.name)}"
        )
    aligned_df = df.selectExpr(select_exprs)
    return (
        table.partitioning.arrange(aligned_df, partitions)
        if table.partitioning
        else aligned_df
    )


def _switch_to_new_version(table: Table, df: DataFrame) -> None:
    location = _next_version_path(table)
    df.write.parquet(
        location, partitionBy=table.partitioning and table.partitioning.column
    )
    write_text(table.spark, f"{location}/{_OVERWRITE_DONE_FILE}", "")
    if table.partitioning is None:
        table.spark.sql(
            f"ALTER TABLE {table.sql_name} SET LOCATION {literal(location)}"
        )
    else:
        # Registered partitions keep their own locations, so recreate the catalog entry.
        table.spark.sql(f"DROP TABLE {table.sql_name}")
        _register(table, df.schema.toNullable(), location)
        table.spark.catalog.recoverPartitions(table.sql_name)


def _register(table: Table, schema: StructType, location: str) -> None:
    """Register the table in the catalog, or create a placeholder view if the schema is empty."""
    partition_clause = ""
    if schema and table.partitioning:
        schema = table.partitioning.extend(schema)
        partition_clause = f"PARTITIONED BY ({quote(table.partitioning.column)})"
    make_dirs(table.spark, location)
    if schema:
        definition = f"({_schema_to_ddl(schema)}) USING parquet {partition_clause} LOCATION {literal(location)}"
        table.spark.sql(f"CREATE TABLE {table.sql_name} {definition}")
    else:
        table.spark.sql(
            f"CREATE VIEW {_placeholder_table_name(table.name)} AS SELECT 1 AS reserved"
        )


def _reregister_table(table: Table, declared_schema: StructType) -> None:
    spark = table.spark
    first_version, *later_versions = _list_versions(table)
    committed_versions = [
        version
        for version in later_versions
        if _OVERWRITE_DONE_FILE in list_dir(spark, version)
    ]
    location = max(committed_versions, default=first_version)
    file_schema = StructType()
    data_dirs = [location, *Revisions(table, location).folders_in_use()]
    files_df = spark.read.load(data_dirs, format="binaryFile", recursiveFileLookup=True)
    if not files_df.select("path").isEmpty():
        file_schema = spark.read.parquet(
            *data_dirs, mergeSchema=True, recursiveFileLookup=True
        ).schema
    _register(
        table,
        StructType(
            [*declared_schema, *_find_new_columns(declared_schema, file_schema)]
        ),
        location,
    )


def _is_in_catalog(table: Table) -> bool:
    return table.has_columns or table.spark.catalog.tableExists(
        _placeholder_table_name(table.name)
    )


def _placeholder_table_name(name: str) -> str:
    return quote_table_name(f"{name}__reserved")


def _list_versions(table: Table) -> list[str]:
    """List the table's version directories, oldest first."""
    names = list_dir(table.spark, table.path)
    return [f"{table.path}/{name}" for name in names if re.fullmatch(r"v\d+", name)]


def _next_version_path(table: Table) -> str:
    versions = _list_versions(table)
    next_version = int(versions[-1].rpartition("/v")[2]) + 1 if versions else 1
    return f"{table.path}/v{next_version:09}"
