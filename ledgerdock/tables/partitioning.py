"""Table partitioning schemes that limit rewrites to the affected partitions."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerdock.errors import SchemaError
from ledgerdock.functions.columns import as_schema, column
from ledgerdock.functions.sql import quote, typed_literal
from ledgerdock.sizing import estimate_size_bytes

# Partition columns added by `by_period` and `by_id`.
PERIOD_COLUMN = "partition_period"
SHARD_COLUMN = "partition_shard"

BYTES_PER_SHARD = 2**30
MIN_SHARDS = 8
MAX_SHARDS = 16_384
IDS_PER_RUN = 65_536
MAX_FILES_PER_TASK = 8


def period_start_sql(time: str, period: str) -> str:
    """Return SQL that truncates the expression `time` to its day, week, month, quarter or year."""
    if period not in ("day", "week", "month", "quarter", "year"):
        raise ValueError(f"unknown period {period!r}")
    date_sql = f"CAST({time} AS DATE)"
    return date_sql if period == "day" else f"trunc({date_sql}, '{period}')"


@dataclass(frozen=True)
class Partitioning:
    """Partition spec for a single string, integer or date column.

    If `rule` (a SQL expression) is set, every load derives the column from it. If `data_type` is
    set, the column need not be declared. `count` is the partition count, if fixed by the rule.
    """

    column: str
    rule: str | None = None
    data_type: str | None = None
    count: int | None = None

    @classmethod
    def by_period(cls, time: str, period: str = "month") -> Partitioning:
        """Partition by the day, week, month, quarter or year of the column `time`."""
        return cls(PERIOD_COLUMN, period_start_sql(quote(time), period), "date")

    @classmethod
    def by_id(
        cls, key: str, shards: int, ids_per_run: int = IDS_PER_RUN
    ) -> Partitioning:
        """Assign ranges of consecutive ids round-robin to a fixed number of shards.

        An id always maps to the same shard, and changes to recent ids affect only a few shards.
        """
        return cls(
            SHARD_COLUMN,
            f"pmod({quote(key)} div {ids_per_run}, {shards})",
            "bigint",
            shards,
        )

    @classmethod
    def by_id_sized_for(cls, key: str, df: DataFrame) -> Partitioning:
        """Partition with `by_id`, targeting about 1 GiB of `df` per shard."""
        shards = estimate_size_bytes(df) // BYTES_PER_SHARD
        return cls.by_id(key, min(max(shards, MIN_SHARDS), MAX_SHARDS))

    def extend(self, schema: StructType) -> StructType:
        """Return `schema` with the partition column appended if it is missing."""
        if self.column in schema.fieldNames():
            return schema
        if self.data_type is None:
            raise SchemaError(
                f"the partition column {self.column} is not among the columns"
            )
        return StructType(
            [*schema, *as_schema(f"{quote(self.column)} {self.data_type}")]
        )

    def value(self) -> Column:
        """Return the expression for a row's partition value."""
        return F.expr(self.rule) if self.rule else column(self.column)

    def arrange(self, df: DataFrame, partitions: Sequence | None = None) -> DataFrame:
        """Prepare `df` for writing to `partitions` (None if the target partitions are unknown).

        Each task writes a file per table partition in its input. If there may be many, rows are
        first rebalanced by the partition column, which also splits skewed partitions.
        """
        df = df.withColumn(self.column, self.value())
        num_partitions = self.count if partitions is None else len(partitions)
        if num_partitions is not None and num_partitions <= MAX_FILES_PER_TASK:
            return df
        return df.hint("rebalance", column(self.column))

    def touched_by(self, df: DataFrame) -> list:
        """Collect the distinct partition values of `df`, at most as many as the catalog will list."""
        return [row[0] for row in df.select(self.value()).distinct().collect()]

    def among(self, partitions: Sequence) -> Column:
        """Return a partition pruning predicate that selects only `partitions`."""
        name = quote(self.column)
        literals = [typed_literal(value) for value in partitions if value is not None]
        conditions = [f"{name} IN ({', '.join(literals)})"] if literals else []
        conditions += [f"{name} IS NULL"] if None in partitions else []
        return F.expr(" OR ".join(conditions) or "false")
