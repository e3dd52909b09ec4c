"""Atomic commits of multi-partition overwrites, without deleting or moving files.

New rows are written to a new revision directory, followed by a manifest with the location of every
partition replaced so far, and then a commit marker. Only then are the partition locations updated
in the catalog. The catalog tracks the last applied revision, so it can catch up from the manifest
if it is new or an update was interrupted.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import TYPE_CHECKING
from urllib.parse import unquote

from pyspark.sql import DataFrame

from ledgerdock.functions.sql import literal, quote, typed_literal
from ledgerdock.storage import (
    exists,
    list_dir,
    get_partition_dir_name,
    read_text,
    write_text,
)

if TYPE_CHECKING:
    from ledgerdock.tables.table import Table

# The leading underscore hides these from Spark's partition and data file discovery.
_REVISIONS_DIR = "_revisions"
_MANIFEST_FILE = "_manifest.json"
_COMMIT_MARKER = "_decided"

_REVISION_PROPERTY = "ledgerdock.revision"


@dataclass(frozen=True)
class Revisions:
    """Revision log for one version directory of a partitioned table."""

    table: Table
    version: str

    def commit(self, df: DataFrame, partitions: Sequence) -> None:
        """Commit a new revision that overwrites `partitions` with `df`."""
        spark = self.table.spark
        partition_col = self.table.partitioning.column
        manifest = self.finish()
        revision_ids = self._numbers()
        revision = (
            f"{_REVISIONS_DIR}/{int(revision_ids[-1]) + 1 if revision_ids else 1:09}"
        )
        df.write.parquet(f"{self.version}/{revision}", partitionBy=partition_col)
        for value in partitions:
            manifest[typed_literal(value)] = (
                f"{revision}/{get_partition_dir_name(spark, partition_col, value)}"
            )
        write_text(
            spark, f"{self.version}/{revision}/{_MANIFEST_FILE}", json.dumps(manifest)
        )
        write_text(spark, f"{self.version}/{revision}/{_COMMIT_MARKER}", "")
        self.finish()

    def finish(self) -> dict[str, str]:
        """Sync the catalog to the latest committed revision and return its manifest."""
        revision, manifest = self._last_decided()
        if revision and revision != (
            last_applied := self.table.properties.get(_REVISION_PROPERTY, "")
        ):
            self._register(
                {
                    k: v
                    for k, v in manifest.items()
                    if v.rpartition("/")[0] > last_applied
                }
            )
            property_sql = f"{literal(_REVISION_PROPERTY)} = {literal(revision)}"
            self.table.spark.sql(
                f"ALTER TABLE {self.table.sql_name} SET TBLPROPERTIES ({property_sql})"
            )
        return manifest

    def recover(self) -> None:
        """Run `finish`, then register any appended partitions missing from the catalog.

        Spark's built-in repair would also reset replaced partitions to their original locations.
        """
        self.finish()
        spark = self.table.spark
        registered_dirs = {
            row[0]
            for row in spark.sql(f"SHOW PARTITIONS {self.table.sql_name}").collect()
        }
        null_partition_dir = get_partition_dir_name(
            spark, self.table.partitioning.column, None
        )

        def to_partition_literal(dir_name: str) -> str:
            return typed_literal(
                None
                if dir_name == null_partition_dir
                else unquote(dir_name.partition("=")[2])
            )

        partition_dirs = {name for name in list_dir(spark, self.version) if "=" in name}
        self._register(
            {
                to_partition_literal(name): name
                for name in sorted(partition_dirs - registered_dirs)
            }
        )

    def folders_in_use(self) -> list[str]:
        """Return the revision directories referenced by the current manifest."""
        revisions = {
            path.rpartition("/")[0] for path in self._last_decided()[1].values()
        }
        return [f"{self.version}/{revision}" for revision in sorted(revisions)]

    def retired_folders(self) -> list[str]:
        """Return the directories of superseded partitions and older uncommitted revisions."""
        latest_revision, manifest = self._last_decided()
        active_dirs = set(manifest.values())
        replaced_partitions = {path.rpartition("/")[2] for path in active_dirs}
        obsolete_dirs = replaced_partitions.intersection(
            list_dir(self.table.spark, self.version)
        )
        for revision in (
            f"{_REVISIONS_DIR}/{revision_id}" for revision_id in self._numbers()
        ):
            if latest_revision and revision < latest_revision:
                names = list_dir(self.table.spark, f"{self.version}/{revision}")
                partition_dirs = {f"{revision}/{name}" for name in names if "=" in name}
                obsolete_dirs |= (
                    partition_dirs - active_dirs
                    if partition_dirs & active_dirs
                    else {revision}
                )
        return [f"{self.version}/{path}" for path in sorted(obsolete_dirs)]

    def _numbers(self) -> list[str]:
        return list_dir(self.table.spark, f"{self.version}/{_REVISIONS_DIR}")

    def _last_decided(self) -> tuple[str | None, dict[str, str]]:
        """Return the latest committed revision and its manifest (partition SQL literal to path)."""
        spark = self.table.spark
        for revision in (
            f"{_REVISIONS_DIR}/{revision_id}"
            for revision_id in reversed(self._numbers())
        ):
            revision_dir = f"{self.version}/{revision}"
            if exists(spark, f"{revision_dir}/{_COMMIT_MARKER}"):
                return revision, json.loads(
                    read_text(spark, f"{revision_dir}/{_MANIFEST_FILE}")
                )
        return None, {}

    def _register(self, partition_dirs: Mapping[str, str]) -> None:
        if not partition_dirs:
            return
        partition_col = quote(self.table.partitioning.column)
        locations = {
            f"PARTITION ({partition_col} = {value})": literal(
                f"{self.version}/{relative_path}"
            )
            for value, relative_path in partition_dirs.items()
        }
        add_clauses = " ".join(
            f"{partition} LOCATION {path}" for partition, path in locations.items()
        )
        alter_sql = f"ALTER TABLE {self.table.sql_name}"
        self.table.spark.sql(f"{alter_sql} DROP IF EXISTS {', '.join(locations)}")
        self.table.spark.sql(f"{alter_sql} ADD {add_clauses}")
