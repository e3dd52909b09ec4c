"""Bloom filter pruning to avoid shuffling rows that cannot match in a join."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerdock.functions.columns import column
from ledgerdock.operators.skew import join_lookup
from ledgerdock.sizing import fits_broadcast

# Maximum number of 64-bit words in the filter, one per row; nothing else is broadcast. The false
# positive rate is 0.1% with a million keys and 5% with ten million.
_FILTER_WORDS = 2**20


def split_by_keys(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows whose key may be in `other_df` and rows whose key definitely is not.

    Key comparison is null-safe. Neither output is shuffled, and `other_df` can be any size.
    """
    schema = df.schema.toNullable()
    key_hash = F.xxhash64(*[column(key).try_cast(schema[key].dataType) for key in keys])
    word_index = F.pmod(key_hash, F.lit(_FILTER_WORDS))
    bit_positions = [
        F.pmod(F.shiftright(key_hash, shift), F.lit(64)).cast("int")
        for shift in (32, 40, 48)
    ]
    one = F.lit(1).cast("bigint")
    mask = reduce(
        Column.bitwiseOR,
        (F.call_function("shiftleft", one, pos) for pos in bit_positions),
    )
    bloom_filter = F.broadcast(
        other_df.groupBy(word_index.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    )
    might_contain = (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(mask) == mask
    )
    return df.join(bloom_filter, might_contain, "left_semi"), df.join(
        bloom_filter, might_contain, "left_anti"
    )


def anti_join_by_keys(
    df: DataFrame, excluded_keys: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Anti join `df` against distinct keys, shuffling only the rows that may match."""
    if fits_broadcast(excluded_keys):
        return df.join(F.broadcast(excluded_keys), list(keys), "left_anti")
    candidates, unmatched = split_by_keys(df, excluded_keys, keys)
    return join_lookup(candidates, excluded_keys, keys, "left_anti").unionByName(
        unmatched
    )
