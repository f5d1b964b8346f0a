"""Balance shard sizes using longest-processing-time (LPT) scheduling.

Groups of rows that must share a shard are sorted by size, and each is assigned to the least-loaded
shard. LPT is sequential, but the loads at any point depend only on how many groups of each size
have been assigned. The starting loads for each range partition are computed from those counts, so
all partitions can run their own min-heaps in parallel. The result is identical to a single heap's.
"""

import heapq
from bisect import bisect_left

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    get,
    greatest,
    lit,
    spark_partition_id,
    struct,
)

from tilth.functions.columns import nested_literal
from tilth.llm.batches import Batches, lengths_to_offsets
from tilth.operators.ordering import with_row_number
from tilth.workspace import checkpoint_rows

# Upper bound on partitions * shards, because the starting loads are broadcast.
_MAX_LOAD_ENTRIES = 2**22


def add_equal_groups(loads: np.ndarray, size: int, count: int) -> None:
    """Update ``loads`` in place, adding each of ``count`` equal-size groups to the lowest load."""
    if count <= 4 * len(loads):
        for _ in range(count):
            loads[loads.argmin()] += size
    elif size:
        # Raise all shards to the highest load level the groups can reach, then assign the remainder.
        def count_groups_needed(level: int) -> np.ndarray:
            return np.maximum(0, -((loads - level) // size))

        levels = range(loads.min(), loads.min() + size * count + 1)
        first_infeasible = bisect_left(
            levels, True, key=lambda level: count_groups_needed(level).sum() > count
        )
        n_assigned = count_groups_needed(levels[first_infeasible - 1])
        loads += n_assigned * size
        add_equal_groups(loads, size, count - n_assigned.sum())


def _compute_starting_loads(
    partitioned: DataFrame, n_shards: int
) -> dict[int, np.ndarray]:
    """Compute the shard loads at the start of each range partition.

    The counts are streamed to the driver. The number of distinct sizes is small: at most the
    square root of twice the total size.
    """
    counts = (
        partitioned.groupBy("range_no", "size")
        .count()
        .orderBy("range_no", desc("size"))
    )
    loads = np.zeros(n_shards, np.int64)
    starting_loads = {}
    for range_no, size, count in counts.toLocalIterator(prefetchPartitions=True):
        if range_no not in starting_loads:
            starting_loads[range_no] = loads.copy()
        add_equal_groups(loads, size, count)
    return starting_loads


def schedule_groups(groups: DataFrame, n_shards: int) -> DataFrame:
    """Assign each ``group`` to a ``shard``, balancing the total ``size`` per shard.

    Ties in size are broken by group key, and ties in load by the lowest shard number.
    """
    if not 0 < n_shards <= _MAX_LOAD_ENTRIES:
        raise ValueError(f"the number of shards must be from 1 to {_MAX_LOAD_ENTRIES}")
    spark = groups.sparkSession
    n_partitions = min(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        _MAX_LOAD_ENTRIES // n_shards,
    )
    sort_cols = (desc("size"), "group")
    ordered = groups.repartitionByRange(n_partitions, *sort_cols).sortWithinPartitions(
        *sort_cols
    )
    partitioned = checkpoint_rows(
        ordered.select("group", "size", spark_partition_id().alias("range_no"))
    )
    starting_loads = spark.sparkContext.broadcast(
        _compute_starting_loads(partitioned, n_shards)
    )

    def schedule_partition(batches: Batches) -> Batches:
        heap: list[tuple[int, int]] = []
        for batch in filter(len, batches):
            if not heap:
                loads = starting_loads.value[batch["range_no"][0].as_py()].tolist()
                heap = sorted((load, shard) for shard, load in enumerate(loads))
            shards = []
            for size in batch["size"].to_numpy().tolist():
                load, shard = heap[0]
                heapq.heapreplace(heap, (load + size, shard))
                shards.append(shard)
            yield batch.select(["group"]).append_column(
                "shard", pa.array(shards, pa.int32())
            )

    return partitioned.mapInArrow(
        schedule_partition, partitioned.select("group").schema.add("shard", "integer")
    )


def assign_shards(
    df: DataFrame, n_shards: int, group: Column, size: Column, order: Column
) -> DataFrame:
    """Return each row as a ``row`` struct with a ``shard`` and a contiguous, zero-based ``slot``.

    Rows with the same ``group``, including null, share a shard. A null or negative ``size`` counts
    as 0. Slots within each shard follow ``order``. A group larger than the average shard size gets
    its own shard. If there are fewer groups than shards, the last shards are left empty.
    """
    staged = checkpoint_rows(
        df.select(
            struct("*").alias("row"),
            struct(group.alias("value")).alias("group"),
            greatest(size.cast("bigint"), lit(0)).alias("size"),
            order.alias("order"),
            # Break ties by source partition to spread equal sort keys across range partitions.
            spark_partition_id().alias("origin"),
        )
    )
    shards = schedule_groups(
        staged.groupBy("group").agg(F.sum("size").alias("size")), n_shards
    )
    assigned = staged.join(shards, "group").orderBy("shard", "order", "origin")
    numbered = with_row_number(assigned.select("row", "shard"))
    counts = dict(numbered.groupBy("shard").count().collect())
    shard_offsets = lengths_to_offsets(
        [counts.get(shard, 0) for shard in range(n_shards)]
    ).tolist()
    slot = (
        col("row_no") - 1 - get(nested_literal(shard_offsets, "array<bigint>"), "shard")
    )
    return numbered.select("row", "shard", slot.alias("slot"))


def write_shards(assigned: DataFrame, folder: str) -> None:
    """Write ``assign_shards`` output as Parquet to ``folder/shard=N``. The folder must not exist."""
    assigned.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        folder
    )
