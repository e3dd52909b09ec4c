"""Helpers for materializing intermediate results and joining them back to documents."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerdock.storage import materialize

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily make Spark delete each write's shuffle files as soon as the write completes.

    Otherwise Spark keeps them until the next garbage collection, so a multi-step job needs disk
    space for all steps combined rather than just the largest.
    """
    was_enabled = spark.conf.get(_SHUFFLE_CLEANUP_SETTING) == "true"
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        if not was_enabled:
            spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "false")


def store(df: DataFrame, label: str) -> DataFrame:
    """Materialize `df` to shared storage, truncating its lineage and deleting its shuffle files."""
    with releasing_shuffles(df.sparkSession):
        return materialize(df, label)


def row_key(id_col: str, text_col: str) -> Column:
    """Build a non-null join key that distinguishes different texts with the same id.

    The text hash is 64 bits because so many texts may have a null id that 32 bits would collide.
    """
    return F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("version"))


def shuffle_hash_join(texts: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Inner join `texts` to `lookup_df` on the `key` column using a shuffle hash join.

    `lookup_df` is the build side, so the texts are shuffled but never sorted.
    """
    return texts.join(lookup_df.hint("shuffle_hash"), "key")


def update_documents(
    docs: DataFrame,
    join_key: Column,
    lookup_df: DataFrame,
    update_fn: Callable[[Column], Column],
) -> DataFrame:
    """Left join `docs` to `lookup_df` and add the struct fields of `update_fn(fact)` as columns.

    `lookup_df` has the columns `key` and `fact`. `fact` is null for unmatched documents.
    """
    key_col = _temp_column_name()
    fact_col = _temp_column_name()
    lookup_df = lookup_df.select(
        F.col("key").alias(key_col), F.col("fact").alias(fact_col)
    )
    joined = docs.join(
        lookup_df.hint("shuffle_hash"), join_key == F.col(key_col), "left"
    )
    return with_struct_fields(joined, update_fn(F.col(fact_col))).drop(
        key_col, fact_col
    )


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as columns, overwriting existing columns with the same names."""
    temp_col = _temp_column_name()
    df = df.withColumn(temp_col, struct)
    field_names = df.schema[temp_col].dataType.names
    return df.withColumns({name: F.col(temp_col)[name] for name in field_names}).drop(
        temp_col
    )


def evaluate_once(value: Column, fn: Callable[[Column], Column]) -> Column:
    """Return `fn(value)`, evaluating `value` only once even if a lambda in `fn` references it."""
    return F.transform(F.array(value), lambda x: fn(x))[0]


def deterministic_random(*cols: Column | str) -> Column:
    """Hash `cols` to a pseudorandom number in [0, 1) that is stable across task retries."""
    return F.shiftrightunsigned(F.xxhash64(*cols), 11) / float(2**53)


def sample_rows(df: DataFrame, max_rows: int, *cols: str) -> DataFrame:
    """Sample up to `max_rows` rows by hashing `cols`, shuffling only slightly more than that."""
    return (
        df.where(deterministic_random(*cols) * df.count() < 1.1 * max_rows)
        .orderBy(deterministic_random(*cols))
        .limit(max_rows)
    )


def _temp_column_name() -> str:
    return f"_{uuid.uuid4().hex}"
