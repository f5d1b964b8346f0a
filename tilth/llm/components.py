"""Connected components of an edge DataFrame.

Two steps alternate until every component is a star centred on its minimum node, as in the
large-star/small-star algorithm (Kiveris et al., 2014). Edges are merged within each partition, then
each child is relinked to its grandparent. Neither step needs all of a parent's children in one task.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, isnotnull, least, lit

from tilth.llm.batches import Batches
from tilth.workspace import checkpoint_rows


def _to_star_edges(edges: np.ndarray) -> np.ndarray:
    """Link each node to its component's minimum node. Row 0 holds children and row 1 parents."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    root = np.arange(len(nodes))
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root != root[root]).any():
            root = root[root]
        endpoints = root[endpoints]
    return np.stack([nodes, nodes[root]])[:, nodes != nodes[root]]


def _merge_edges(batches: Batches) -> Batches:
    """Merge edges sorted by child, carrying each batch's last child over to the next batch."""
    carryover = np.empty((2, 0), np.int64)
    for batch in filter(len, batches):
        edges = np.stack([batch["child"].to_numpy(), batch["parent"].to_numpy()])
        star_edges = _to_star_edges(np.hstack([carryover, edges]))
        is_last_child = star_edges[0] == edges[0, -1]
        carryover = star_edges[:, is_last_child]
        yield pa.record_batch(list(star_edges[:, ~is_last_child]), ["child", "parent"])
    yield pa.record_batch(list(carryover), ["child", "parent"])


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``component``, given edges as two integer columns.

    A component is identified by its minimum node, which has no output row of its own.
    """
    endpoints = [col(name).cast("bigint") for name in edges.columns]
    directed_edges = edges.select(
        greatest(*endpoints).alias("child"), least(*endpoints).alias("parent")
    )
    while True:
        sorted_edges = directed_edges.repartition("child").sortWithinPartitions("child")
        star_edges = checkpoint_rows(
            sorted_edges.mapInArrow(_merge_edges, "child bigint, parent bigint")
        )
        children = star_edges.select(
            col("child").alias("node"), col("parent").alias("above")
        )
        parents = star_edges.select(
            col("parent").alias("node"), lit(None).alias("above")
        )
        node_stats = (
            children.union(parents)
            .groupBy("node")
            .agg(F.min("above").alias("above"), count("*").alias("n_edges"))
        )
        # In a star, every node with a parent has degree one.
        unconverged = checkpoint_rows(
            node_stats.filter(isnotnull("above") & (col("n_edges") > 1))
        )
        if not unconverged.count():
            return star_edges.toDF("node", "component")
        with_grandparents = star_edges.join(
            unconverged, star_edges.parent == unconverged.node, "left"
        )
        directed_edges = with_grandparents.select(
            "child", coalesce("above", "parent").alias("parent")
        )
