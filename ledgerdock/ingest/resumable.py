"""Resumable, exactly-once import of numbered batches."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from ledgerdock.functions.formats import Formats
from ledgerdock.ingest.conform import ConformResult, conform_rows
from ledgerdock.session import run_concurrently
from ledgerdock.tables.database import Database
from ledgerdock.tables.partitioning import Partitioning
from ledgerdock.tables.table import (
    Table,
    add_missing_columns,
    load_rows,
    replace_partitions,
)

BATCHES_PER_WRITE = 256

_BATCH_PARTITIONING = Partitioning("batch_id", data_type="bigint")


@dataclass(frozen=True)
class BatchImport:
    """A typed target table, its quarantine table, and a journal of completed batches.

    The target and quarantine tables are partitioned by batch, and writing a batch overwrites its
    partitions. A batch is journaled only after the write, so an interrupted one is rewritten.
    """

    table: Table
    quarantine: Table
    journal: Table

    @classmethod
    def create(
        cls, database: Database, name: str, schema: StructType | str
    ) -> BatchImport:
        """Create table `name` with `schema` plus batch_id, and its quarantine and journal."""
        return cls(
            database.create_table(name, schema, _BATCH_PARTITIONING),
            database.create_table(
                f"{name}_quarantine", partitioning=_BATCH_PARTITIONING
            ),
            database.create_table(
                f"{name}_journal", "batch_id bigint, completed_at timestamp"
            ),
        )

    @classmethod
    def open(cls, database: Database, name: str) -> BatchImport:
        """Open the tables of an existing import."""
        suffixes = ("", "_quarantine", "_journal")
        return cls(*(database.open_table(name + suffix) for suffix in suffixes))

    def pending(self, source: DataFrame) -> DataFrame:
        """Return the source batch IDs that are not yet marked complete."""
        batch_ids_df = source.select("batch_id").distinct()
        return batch_ids_df.join(self.journal.read(), "batch_id", "left_anti")

    def run(
        self,
        source: DataFrame,
        formats: Formats | None = None,
        batches_per_write: int = BATCHES_PER_WRITE,
        approve: Callable[[int], None] | None = None,
    ) -> int:
        """Import pending batches in ascending batch_id order and return the number imported.

        Up to `batches_per_write` batches share one source scan, so an interruption repeats at
        most that much work. `approve` is called for each batch after its rows are written and
        before it is marked complete, e.g. to check control totals. It can raise to abort the run.
        """
        schema = self.table.schema
        add_missing_columns(
            self.quarantine, conform_rows(source, schema).rejected.schema
        )
        pending_batches = self.pending(source).orderBy("batch_id").toLocalIterator()
        completed_count = 0
        for batch_ids in batched(
            (row.batch_id for row in pending_batches), batches_per_write
        ):
            if None in batch_ids:
                raise ValueError("some rows have no batch_id")
            batches_df = source.where(_BATCH_PARTITIONING.among(batch_ids))
            self._write(conform_rows(batches_df, schema, formats), batch_ids)
            self._complete(batch_ids, approve)
            completed_count += len(batch_ids)
        return completed_count

    def _write(self, result: ConformResult, batch_ids: tuple[int, ...]) -> None:
        run_concurrently(
            self.table.spark,
            lambda: replace_partitions(self.table, result.good, batch_ids),
            lambda: replace_partitions(self.quarantine, result.rejected, batch_ids),
        )

    def _complete(
        self, batch_ids: tuple[int, ...], approve: Callable[[int], None] | None
    ) -> None:
        approved_ids = []
        try:
            for batch_id in batch_ids:
                if approve:
                    approve(batch_id)
                approved_ids.append(batch_id)
        finally:
            if approved_ids:
                query = "SELECT explode(:ids) AS batch_id, current_timestamp() AS completed_at"
                load_rows(
                    self.journal, self.journal.spark.sql(query, {"ids": approved_ids})
                )
