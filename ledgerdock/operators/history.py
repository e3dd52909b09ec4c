"""Temporal operators: SCD Type 2 validity periods and as-of joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerdock.operators.ordered import OrderedGroups


def validity_periods(
    versions: DataFrame, key: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Build SCD Type 2 periods: `key`, version, `tracked_cols`, valid_from, valid_to, is_current.

    `versions` has one row per key and valid_from, where null means an unbounded start. Versions
    that change no tracked column are dropped. valid_to is exclusive, and null in the last period.
    """
    tracked_values = F.struct(*tracked_cols)
    periods = (
        OrderedGroups.of(
            versions.select(key, "valid_from", *tracked_cols), [key], ["valid_from"]
        )
        .with_preceding("_before", tracked_values)
        .where(~tracked_values.eqNullSafe(F.col("_before")))
        .with_running_sums(version=F.lit(1))
        .with_following("valid_to", F.col("valid_from"))
    )
    return periods.rows().select(
        key,
        F.col("version").cast("int"),
        *tracked_cols,
        "valid_from",
        "valid_to",
        F.isnull("valid_to").alias("is_current"),
    )


def join_as_of(
    events: DataFrame, versions: DataFrame, key: str, time: str
) -> DataFrame:
    """Join each event to the latest version of its key at or before the event's `time`.

    See `validity_periods` for the format of `versions`. Unmatched events are dropped. Both sides
    are sorted into one timeline per key, so an event is never paired with multiple versions.
    """
    value_cols = [name for name in versions.columns if name not in (key, "valid_from")]
    version_rows = versions.select(
        key,
        F.col("valid_from").alias("_time"),
        F.lit(False).alias("_is_event"),
        F.struct(*value_cols).alias("_version"),
    )
    event_rows = events.withColumns({"_time": F.col(time), "_is_event": F.lit(True)})
    timeline = event_rows.unionByName(version_rows, allowMissingColumns=True).where(
        F.col(key).isNotNull()
    )
    return (
        OrderedGroups.of(timeline, [key], ["_time", "_is_event"])
        .with_preceding("_in_force", F.col("_version"))
        .rows()
        .where("_is_event AND _in_force IS NOT NULL")
        .select(*events.columns, "_in_force.*")
    )
