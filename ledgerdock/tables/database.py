"""A catalog database whose tables are stored under one root directory."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerdock.errors import SchemaError, TableNotFoundError
from ledgerdock.functions.sql import quote
from ledgerdock.storage import new_scratch_path
from ledgerdock.tables.partitioning import Partitioning
from ledgerdock.tables.table import Table, create_table, load_rows, open_table


@dataclass(frozen=True)
class Database:
    """The namespace and storage location for a job's tables."""

    spark: SparkSession
    name: str
    path: str

    @classmethod
    def at(cls, spark: SparkSession, name: str, path: str) -> Database:
        """Get or create the database `name`, with new tables stored under `path`."""
        path = str(path).rstrip("/")
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quote(name)} LOCATION :path",
            {"path": path},
        )
        return cls(spark, name, path)

    @classmethod
    def scratch(cls, spark: SparkSession, prefix: str) -> Database:
        """Create an empty, uniquely named database in the cluster's shared directory."""
        return cls.at(
            spark, f"{prefix}_{uuid.uuid4().hex[:12]}", new_scratch_path(spark, prefix)
        )

    def create_table(
        self,
        name: str,
        schema: StructType | str | None = None,
        partitioning: Partitioning | None = None,
    ) -> Table:
        """Create an empty table in this database."""
        qualified_name = f"{self.name}.{name}"
        return create_table(
            self.spark, qualified_name, f"{self.path}/{name}", schema, partitioning
        )

    def open_table(self, name: str) -> Table:
        """Open a table in this database's directory, created by this or another application."""
        return open_table(self.spark, f"{self.name}.{name}", f"{self.path}/{name}")

    def ensure_table(
        self, name: str, partitioning: Partitioning | None = None
    ) -> Table:
        """Open a table, or create it without columns if it does not exist."""
        try:
            table = self.open_table(name)
        except TableNotFoundError:
            return self.create_table(name, partitioning=partitioning)
        if partitioning not in (None, table.partitioning):
            raise SchemaError(f"{table.name} was created with {table.partitioning}")
        return table

    def store(
        self, name: str, df: DataFrame, partitioning: Partitioning | None = None
    ) -> Table:
        """Create a table with the schema and rows of `df`."""
        table = self.create_table(name, df.schema, partitioning)
        load_rows(table, df)
        return table

    def store_by_id(self, name: str, df: DataFrame, key: str) -> Table:
        """Create a table from `df`, sharded by the ID column `key` for merges and upserts."""
        return self.store(name, df, Partitioning.by_id_sized_for(key, df))

    def session(self) -> SparkSession:
        """Return an isolated session with this database as its current database.

        It inherits the caller's configuration but not its temporary views, which would shadow
        tables of the same name. A script's USE and SET statements do not affect the caller.
        """
        session = self.spark.newSession()
        inherited_conf = session.conf.getAll
        for key, value in self.spark.conf.getAll.items():
            if inherited_conf.get(key) != value and session.conf.isModifiable(key):
                session.conf.set(key, value)
        session.catalog.setCurrentDatabase(quote(self.name))
        return session
