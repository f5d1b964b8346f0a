"""Order-dependent operations that avoid moving a whole table or key into a single partition."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    get,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from tilth.functions.columns import nested_literal
from tilth.functions.labels import level_rank
from tilth.operators.joins import null_safe_join
from tilth.workspace import checkpoint_rows


def sort_rows(
    df: DataFrame,
    keys: Sequence[str],
    levels: Mapping[str, Iterable[str]] | None = None,
) -> DataFrame:
    """Sort ascending with nulls last. Keys in ``levels`` use the given category order."""
    levels = levels or {}
    sort_keys = [
        level_rank(key, levels[key]) if key in levels else col(key) for key in keys
    ]
    return df.orderBy(*[key.asc_nulls_last() for key in sort_keys])


def with_row_number(sorted_df: DataFrame, output_col: str = "row_no") -> DataFrame:
    """Add consecutive row numbers, starting at 1, to a sorted DataFrame, preserving its order.

    A global window would run in a single task. Instead, each partition numbers its own rows, and
    only one summary row per partition is collected to compute the partition offsets.
    """
    indexed = checkpoint_rows(
        sorted_df.withColumns(
            {
                "_partition": spark_partition_id(),
                "_serial": monotonically_increasing_id(),
            }
        )
    )
    stats = sorted(
        indexed.groupBy("_partition").agg(F.min("_serial"), count("*")).collect()
    )
    offsets = [0] * (stats[-1]["_partition"] + 1 if stats else 0)
    next_row_number = 1
    for partition_id, first_id, row_count in stats:
        offsets[partition_id] = next_row_number - first_id
        next_row_number += row_count
    row_number = col("_serial") + get(
        nested_literal(offsets, "array<bigint>"), "_partition"
    )
    return indexed.select(row_number.alias(output_col), *sorted_df.columns)


def with_previous_row(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Add the preceding row's ``order_cols`` as struct ``previous``, dropping each key's first row.

    Unlike ``lag``, this distributes a skewed key across the partitions of a range sort.
    """
    numbered = with_row_number(sort_rows(df, [*keys, *order_cols]), "_place")
    lagged = numbered.select(
        *keys,
        (col("_place") + 1).alias("_place"),
        struct(*order_cols).alias("previous")
    )
    return null_safe_join(numbered, lagged, ["_place", *keys], "inner").drop("_place")


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest ``order_cols``. Nulls sort lowest.

    The remaining columns break ties. Rows are partially aggregated before the shuffle.
    """
    other_cols = [name for name in df.columns if name not in (*keys, *order_cols)]
    max_rows = df.groupBy(*keys).agg(
        F.max(struct(*order_cols, *other_cols)).alias("_winner")
    )
    return max_rows.select(*keys, "_winner.*").select(*df.columns)
