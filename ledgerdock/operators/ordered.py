"""Skew-aware window functions for groups that may be too large for one task."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ledgerdock.operators.skew import find_hot_keys
from ledgerdock.sizing import get_shuffle_partitions
from ledgerdock.storage import materialize

_SLICE = "_slice"
_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by the `by` columns and sorted by the `order` columns, nulls first.

    A standard window sorts each group in a single task. Here only non-skewed groups (`whole`) are
    processed that way. The few hot groups (`sliced`) are range-partitioned into consecutive
    slices. Each slice is windowed separately, then combined with one summary row that accounts
    for the group's other slices. The slice count is bounded by the number of hot groups plus
    shuffle partitions, so the summary rows are broadcast.
    """

    by: tuple[str, ...]
    order: tuple[str, ...]
    whole: DataFrame | None
    sliced: DataFrame | None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        by: Sequence[str],
        order: Sequence[str],
        at_most: int | None = None,
    ) -> OrderedGroups:
        """Group `df`; `at_most` is an optional upper bound on the row count of any group."""
        is_hot = find_hot_keys(df, by, at_most)
        if is_hot is None:
            return cls(tuple(by), tuple(order), df, None)
        sliced = _range_partition_into_slices(df.where(is_hot), by, order)
        return cls(tuple(by), tuple(order), df.where(~is_hot), sliced)

    @classmethod
    def single(cls, df: DataFrame, order: Sequence[str]) -> OrderedGroups:
        """Treat all rows as a single group."""
        return cls((), tuple(order), None, _range_partition_into_slices(df, (), order))

    def rows(self) -> DataFrame:
        """Return all rows, including the columns added so far."""
        if self.sliced is None:
            return self.whole
        sliced = self.sliced.drop(_SLICE)
        return sliced if self.whole is None else self.whole.unionByName(sliced)

    def where(self, condition: Column) -> OrderedGroups:
        """Filter rows; subsequent calculations use only the rows that match."""
        return self._apply(lambda df: df.where(condition))

    def with_column(self, name: str, value: Column) -> OrderedGroups:
        """Add a column computed from the current row only."""
        return self._apply(lambda df: df.withColumn(name, value))

    def reordered(self, order: Sequence[str]) -> OrderedGroups:
        """Return the same groups with a different sort order."""
        return replace(self, order=tuple(order))._apply(
            lambda whole: whole,
            lambda sliced: _range_partition_into_slices(sliced, self.by, order),
        )

    def with_totals(self, **values: Column) -> OrderedGroups:
        """Add the sum of each value over the whole group."""

        def transform_whole(whole: DataFrame) -> DataFrame:
            return whole.withColumns(_sums_over(values, Window.partitionBy(*self.by)))

        def transform_sliced(sliced: DataFrame) -> DataFrame:
            totals = self._across_slices(sliced, values, Window.partitionBy(*self.by))
            return self._carry(sliced, totals, lambda _, total: total)

        return self._apply(transform_whole, transform_sliced)

    def with_running_sums(self, **values: Column) -> OrderedGroups:
        """Add the cumulative sum of each value within its group. Values must be non-null."""

        def add_running_sums(df: DataFrame, keys: Sequence[str]) -> DataFrame:
            window = (
                Window.partitionBy(*keys)
                .orderBy(*self.order)
                .rowsBetween(*_CUMULATIVE_FRAME)
            )
            return df.withColumns(_sums_over(values, window))

        def transform_sliced(sliced: DataFrame) -> DataFrame:
            preceding_slices = (
                Window.partitionBy(*self.by)
                .orderBy(_SLICE)
                .rowsBetween(*_PRECEDING_FRAME)
            )
            offsets = self._across_slices(sliced, values, preceding_slices)
            local_sums = add_running_sums(
                _repartition_by_slice(sliced), [*self.by, _SLICE]
            )
            return self._carry(
                local_sums,
                offsets,
                lambda local_sum, offset: local_sum + F.zeroifnull(offset),
            )

        return self._apply(
            lambda whole: add_running_sums(whole, self.by), transform_sliced
        )

    def with_preceding(self, name: str, value: Column) -> OrderedGroups:
        """Add the previous non-null `value` in the group (lag, ignoring nulls)."""
        return self._with_nearest(name, value, F.asc, F.max_by)

    def with_following(self, name: str, value: Column) -> OrderedGroups:
        """Add the next non-null `value` in the group (lead, ignoring nulls)."""
        return self._with_nearest(name, value, F.desc, F.min_by)

    def _with_nearest(
        self,
        name: str,
        value: Column,
        sort_direction: Callable[[str], Column],
        boundary_agg: Callable[[Column, Column], Column],
    ) -> OrderedGroups:
        def last_non_null(
            expr: Column, keys: Sequence[str], order: Sequence[str]
        ) -> Column:
            window = Window.partitionBy(*keys).orderBy(*map(sort_direction, order))
            return F.last(expr, ignorenulls=True).over(
                window.rowsBetween(*_PRECEDING_FRAME)
            )

        def transform_whole(whole: DataFrame) -> DataFrame:
            return whole.withColumn(name, last_non_null(value, self.by, self.order))

        def transform_sliced(sliced: DataFrame) -> DataFrame:
            keys = [*self.by, _SLICE]
            sort_key = F.when(value.isNotNull(), F.struct(*self.order))
            boundary_values = sliced.groupBy(keys).agg(
                boundary_agg(value, sort_key).alias(name)
            )
            fill_values = boundary_values.withColumn(
                name, last_non_null(F.col(name), self.by, [_SLICE])
            )
            local_values = _repartition_by_slice(sliced).withColumn(
                name, last_non_null(value, keys, self.order)
            )
            return self._carry(local_values, fill_values, F.coalesce)

        return self._apply(transform_whole, transform_sliced)

    def _across_slices(
        self, sliced: DataFrame, values: Mapping[str, Column], slice_window: WindowSpec
    ) -> DataFrame:
        """Return one row per slice, with each value summed over a window of the group's slices."""
        slice_sums = [F.sum(value).alias(name) for name, value in values.items()]
        window_sums = _sums_over({name: F.col(name) for name in values}, slice_window)
        return (
            sliced.groupBy(*self.by, _SLICE).agg(*slice_sums).withColumns(window_sums)
        )

    def _carry(
        self,
        sliced: DataFrame,
        summaries: DataFrame,
        combine: Callable[[Column, Column], Column],
    ) -> DataFrame:
        """Join each row to its slice's summary row and combine the columns that share a name."""
        keys = [*self.by, _SLICE]
        value_cols = [name for name in summaries.columns if name not in keys]
        lookup = summaries.select(
            F.struct(keys).alias("_key"), F.struct(value_cols).alias("_carried")
        )
        return (
            sliced.join(F.broadcast(lookup), F.struct(keys) == F.col("_key"))
            .withColumns(
                {
                    name: combine(F.col(name), F.col("_carried")[name])
                    for name in value_cols
                }
            )
            .drop("_key", "_carried")
        )

    def _apply(
        self,
        transform_whole: Callable[[DataFrame], DataFrame],
        transform_sliced: Callable[[DataFrame], DataFrame] | None = None,
    ) -> OrderedGroups:
        return replace(
            self,
            whole=None if self.whole is None else transform_whole(self.whole),
            sliced=(
                None
                if self.sliced is None
                else (transform_sliced or transform_whole)(self.sliced)
            ),
        )


def _sums_over(values: Mapping[str, Column], window: WindowSpec) -> dict[str, Column]:
    return {name: F.sum(value).over(window) for name, value in values.items()}


def _range_partition_into_slices(
    df: DataFrame, by: Sequence[str], order: Sequence[str]
) -> DataFrame:
    # Break ties on the source partition ID so that even a run of duplicates can be split.
    tagged = df.withColumn("_origin", F.spark_partition_id())
    partitioned = tagged.repartitionByRange(*by, *order, "_origin")
    # Range bounds are resampled on each evaluation; materialize to keep the slices stable.
    return materialize(
        partitioned.withColumn(_SLICE, F.spark_partition_id()).drop("_origin"), "slices"
    )


def _repartition_by_slice(sliced: DataFrame) -> DataFrame:
    return sliced.repartitionById(get_shuffle_partitions(sliced.sparkSession), _SLICE)
