"""Tests for size-balanced sharding."""

import heapq
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.comparing import assert_rows
from tilth.llm import jobs, sharding
from tilth.llm.corpus import read_corpus_table


def schedule_with_heap(
    sizes: list[int], loads: list[int]
) -> tuple[list[int], list[int]]:
    heap = sorted((load, shard) for shard, load in enumerate(loads))
    shards = []
    for size in sizes:
        shards.append(heap[0][1])
        heapq.heapreplace(heap, (heap[0][0] + size, heap[0][1]))
    return shards, [load for load, _ in sorted(heap, key=lambda entry: entry[1])]


@settings(max_examples=300)
@given(
    loads=st.lists(st.integers(0, 300), min_size=1, max_size=6),
    size=st.integers(0, 9),
    count=st.integers(0, 200),
)
def test_add_equal_groups_matches_heap_loads(loads, size, count):
    updated_loads = np.array(loads)
    sharding.add_equal_groups(updated_loads, size, count)
    assert updated_loads.tolist() == schedule_with_heap([size] * count, loads)[1]


def test_range_partitioned_schedule_matches_single_heap(spark):
    rng = random.Random(0)
    sizes = [*[int(rng.paretovariate(0.8)) for _ in range(3000)], *[7] * 2000, 0]
    groups = sorted(enumerate(sizes), key=lambda group: (-group[1], group[0]))
    shards, _ = schedule_with_heap([size for _, size in groups], [0] * 7)
    actual_df = sharding.schedule_groups(
        spark.createDataFrame(enumerate(sizes), "group int, size bigint"), 7
    )
    assert_rows(
        actual_df,
        [(group, shard) for (group, _), shard in zip(groups, shards, strict=True)],
    )


def test_shards_colocate_duplicates_and_are_balanced_with_contiguous_slots(
    spark, corpus_dir
):
    input_rows = read_corpus_table(spark, corpus_dir, "documents").collect()
    texts = [(row.doc_id, (row.text or "").encode()) for row in input_rows]
    sharded_df = jobs.balanced_shards(spark, corpus_dir)
    expected = [
        (doc_id, len(text) + 16, zlib.crc32(text), "bytes", None)
        for doc_id, text in texts
    ]
    assert_rows(sharded_df.drop("shard", "slot"), expected)

    shard_slots = defaultdict(list)
    group_sizes = defaultdict(Counter)
    for row in sharded_df.collect():
        shard_slots[row.shard].append(row.slot)
        group_sizes[row.shard][row.text_crc32] += row.size
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in shard_slots.values()
    )
    assert sum(map(len, group_sizes.values())) == len({text for _, text in texts})
    min_load = min(group_sizes[shard].total() for shard in range(40))
    for sizes in filter(None, group_sizes.values()):
        assert sizes.total() - min(sizes.values()) <= min_load


def test_assigns_null_groups_and_sizes_and_writes_shards_in_slot_order(spark, tmp_path):
    rows = [(1, None, 5), (2, "b", None), (3, None, 5), (4, "c", 7), (4, "c", 7)]
    df = spark.createDataFrame(rows, "slot int, group string, size int")
    assigned_df = sharding.assign_shards(df, 2, col("group"), col("size"), col("slot"))
    sharding.write_shards(assigned_df, f"{tmp_path}/shards")
    stored_df = spark.read.parquet(f"{tmp_path}/shards").selectExpr(
        "shard", "slot", "row.slot AS n"
    )
    assert_rows(stored_df, [(0, 0, 4), (0, 1, 4), (1, 0, 1), (1, 1, 2), (1, 2, 3)])
    with pytest.raises(ValueError, match="number of shards"):
        sharding.schedule_groups(df, 0)
