"""Apply a change data capture (CDC) stream, which may be out of order, to a table."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerdock.storage import materialize
from ledgerdock.streaming.sink import Sink
from ledgerdock.tables.merge import (
    append_missing,
    apply_changes,
    get_latest_per_key,
    read_affected_partitions,
)
from ledgerdock.tables.table import Table, add_missing_columns, replace_partitions

_IS_MERGED = "is_merged"


@dataclass(frozen=True)
class CdcTable:
    """Merge-on-read CDC for the sink's existing table, which must be sharded by `keys`.

    Changes have the same semantics as in `merge_changes`. Each micro-batch only appends its latest
    change per key, including deletes, to the auxiliary table `_changes`, and `read` applies them.
    A shard is rewritten once its pending changes reach `merge_share` of its row count. Its change
    log is then compacted to the latest change per key, which is retained so that a late change
    cannot undo a newer update or a delete.
    """

    sink: Sink
    keys: Sequence[str]
    order: Sequence[str]
    merge_share: float = 0.1

    def track(self, changes: DataFrame) -> StreamingQuery:
        """Start consuming a stream of changes."""
        table, change_log = self._tables()
        add_missing_columns(
            change_log, changes.withColumn(_IS_MERGED, F.lit(False)).schema
        )

        def process_batch(batch_df: DataFrame, _: int) -> None:
            latest_df = get_latest_per_key(batch_df, self.keys, self.order)
            latest_df = materialize(
                latest_df.withColumn(_IS_MERGED, F.lit(False)), "changes"
            )
            append_missing(change_log, latest_df, batch_df.columns)
            if shards := self._overdue(table, change_log, latest_df):
                self._merge(table, change_log, shards)

        return self.sink.start(changes, process_batch)

    def read(self) -> DataFrame:
        """Return the current snapshot of the table, with pending changes applied."""
        table, change_log = self._tables()
        pending_df = self._deciding(change_log.read()).where(~F.col(_IS_MERGED))
        return apply_changes(
            table.read(), materialize(pending_df, "changes"), self.keys
        )

    def merge_pending(self) -> DataFrame:
        """Merge all pending changes so direct readers see them, and return the table's rows.

        The stream must not be running.
        """
        table, change_log = self._tables()
        if shards := change_log.partitioning.touched_by(
            change_log.read().where(~F.col(_IS_MERGED))
        ):
            self._merge(table, change_log, shards)
        return table.read()

    def _tables(self) -> tuple[Table, Table]:
        table = self.sink.database.open_table(self.sink.name)
        if table.partitioning is None:
            raise ValueError(f"{table.name} needs shards; see Database.store_by_id")
        return table, self.sink.table(table.partitioning, "_changes")

    def _deciding(self, changes: DataFrame) -> DataFrame:
        return get_latest_per_key(changes, self.keys, self.order)

    def _overdue(self, table: Table, change_log: Table, incoming_df: DataFrame) -> list:
        log_df, shards = read_affected_partitions(change_log, incoming_df)
        shard_col = table.partitioning.column
        existing_df = table.read().where(table.partitioning.among(shards))
        weights = log_df.where(~F.col(_IS_MERGED)).select(
            shard_col, F.lit(1.0).alias("weight")
        )
        weights = weights.union(existing_df.select(shard_col, F.lit(-self.merge_share)))
        net_weights = weights.groupBy(shard_col).sum("weight").collect()
        return [shard for shard, net_weight in net_weights if net_weight >= 0]

    def _merge(self, table: Table, change_log: Table, shards: list) -> None:
        # A crash between the two writes is safe: the merge is idempotent and is simply reapplied.
        in_shards = table.partitioning.among(shards)
        latest_df = materialize(
            self._deciding(change_log.read().where(in_shards)), "changes"
        )
        pending_df = latest_df.where(~F.col(_IS_MERGED))
        merged_df = apply_changes(table.read().where(in_shards), pending_df, self.keys)
        replace_partitions(table, merged_df, shards)
        replace_partitions(
            change_log, latest_df.withColumn(_IS_MERGED, F.lit(True)), shards
        )
