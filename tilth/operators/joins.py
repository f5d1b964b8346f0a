"""Null-safe joins, where null keys match each other as they do in ``groupBy``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    equal_null,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

_JOIN_TYPES = ("inner", "left", "full", "semi", "anti")
# Bloom filter size in 64-bit words. A million keys set 3% of its bits.
_BITMAP_WORDS = 2**19


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on null-safe key equality, returning the left columns followed by the right columns.

    Spark gives each side of a null-safe join a dedicated shuffle that no later step depends on.
    This lets adaptive query execution split a skewed key across many tasks.
    """
    if how not in _JOIN_TYPES:
        raise ValueError(f"the kind of join must be one of {_JOIN_TYPES}, not {how!r}")
    if not keys:
        raise ValueError("a join needs at least one key")
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [equal_null(key, right_key) for key, right_key in right_keys.items()]
    joined = left.join(right.withColumnsRenamed(right_keys), conditions, how)
    if how == "full":
        joined = joined.withColumns(
            {key: coalesce(key, right_keys[key]) for key in keys}
        )
    return joined.drop(*right_keys.values())


def natural_join(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
    """Join on all shared column names, using null-safe equality."""
    return null_safe_join(
        left, right, [name for name in left.columns if name in right.columns], how
    )


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those that may match ``keys_df`` and those that definitely do not.

    Uses a broadcast Bloom filter of bounded size, so only the possible matches need shuffling for a
    join with the keys. The key columns must have the same types in both DataFrames.
    """
    key_hash = xxhash64(*keys_df.columns)
    word_index = pmod(shiftright(key_hash, 6), _BITMAP_WORDS)
    mask = call_function(
        "shiftleft", lit(1).cast("bigint"), key_hash.bitwiseAND(63).cast("int")
    )
    bitmap = keys_df.groupBy(word_index.alias("_word_no")).agg(
        bit_or(mask).alias("_word")
    )
    joined = df.join(broadcast(bitmap), word_index == col("_word_no"), "left")
    is_set = coalesce("_word", lit(0)).bitwiseAND(mask) != 0
    return joined.filter(is_set).select(*df.columns), joined.filter(~is_set).select(
        *df.columns
    )
