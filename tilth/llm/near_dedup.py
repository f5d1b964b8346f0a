"""Cluster near-duplicate documents using MinHash LSH with exact Jaccard verification.

Documents with identical shingle sets are collapsed into one node. Within a bucket, each node is
compared only with the bucket's centre, so a bucket of n nodes forms a star of n - 1 candidate edges.

A star misses pairs that are similar to each other but not to the centre, so stars that still span
several connected components get an exact second pass. Nodes that share too few shingles with other
components to match any of them are pruned. The rest are assigned to tiles of bounded size, where
each node outside the largest component is compared with all the others. As a result, every similar
pair that shares a bucket ends up in the same cluster, with no cap on bucket size.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_remove,
    ceil,
    coalesce,
    col,
    count,
    explode,
    isnull,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from tilth.llm.batches import Batches, split_batches_by_size, lengths_to_offsets
from tilth.llm.components import connected_components
from tilth.llm.corpus import select_keyed_rows, select_keyed_texts
from tilth.llm.minhash import Similarity
from tilth.operators.joins import null_safe_join
from tilth.workspace import checkpoint_rows, eager_shuffle_cleanup

_SLICE_BYTES = 16 * 2**20
# A tile is a pair of blocks. A node's weight is its shingle count plus a fixed overhead, which
# also bounds the number of rows per block.
_BLOCK_WEIGHT, _NODE_WEIGHT = 250_000, 500


def _build_shingle_sets(
    batch: pa.RecordBatch, similarity: Similarity
) -> list[np.ndarray]:
    return [
        similarity.shingles(text.as_py()) for text in batch["text"].cast(pa.binary())
    ]


def _compute_sketches(documents: DataFrame, similarity: Similarity) -> DataFrame:
    """Compute each row's ``document`` key, ``n_shingles``, ``set_digest`` and LSH ``buckets``."""

    def sketch_batches(batches: Batches) -> Batches:
        for batch in split_batches_by_size(batches, "text", _SLICE_BYTES):
            shingle_sets = _build_shingle_sets(batch, similarity)
            sizes = np.array([len(shingles) for shingles in shingle_sets])
            buckets = similarity.buckets(
                similarity.signatures(list(filter(len, shingle_sets)))
            )
            offsets = lengths_to_offsets((sizes > 0) * similarity.n_bands)
            yield pa.record_batch(
                {
                    "document": batch["document"],
                    "n_shingles": sizes,
                    "set_digest": pa.array(
                        map(xxh3_128_digest, shingle_sets), pa.binary()
                    ),
                    "buckets": pa.ListArray.from_arrays(offsets, buckets.ravel()),
                }
            )

    texts = select_keyed_texts(documents)
    key_type = texts.schema["document"].dataType.simpleString()
    schema = f"document {key_type}, n_shingles bigint, set_digest binary, buckets array<bigint>"
    return texts.mapInArrow(sketch_batches, schema)


def _canonical_sort_key() -> Column:
    return struct(isnull("document.doc_id").alias("has_no_id"), "document")


def _deduplicate_shingle_sets(sketches: DataFrame) -> DataFrame:
    """Return a ``node`` id and the canonical document for each distinct non-empty shingle set."""
    canonical_sketch = min_by(
        struct("document", "n_shingles", "buckets"), _canonical_sort_key()
    )
    distinct_sets = (
        sketches.filter(col("n_shingles") > 0)
        .groupBy("set_digest")
        .agg(canonical_sketch.alias("first"))
    )
    return distinct_sets.select(
        "set_digest", "first.*", monotonically_increasing_id().alias("node")
    )


def _build_candidate_edges(nodes: DataFrame) -> DataFrame:
    """Build edges from each ``node`` to the ``centre`` (lowest node id) of each of its buckets.

    Buckets with the same centre form one star, so near-duplicates are not processed once per band.
    """
    members = nodes.select(explode("buckets").alias("bucket"), "node")
    bucket_stats = members.groupBy("bucket").agg(
        F.min("node").alias("centre"), count("*").alias("size")
    )
    edges = null_safe_join(
        members, bucket_stats.filter(col("size") > 1), ["bucket"], "inner"
    )
    return (
        edges.filter(col("node") != col("centre")).select("node", "centre").distinct()
    )


def _recompute_candidate_shingles(
    documents: DataFrame,
    nodes: DataFrame,
    candidate_edges: DataFrame,
    similarity: Similarity,
) -> DataFrame:
    """Recompute ``shingles`` from the document text for nodes that share a bucket."""

    def shingle_batches(batches: Batches) -> Batches:
        for batch in split_batches_by_size(batches, "text", _SLICE_BYTES):
            shingle_sets = _build_shingle_sets(batch, similarity)
            offsets = lengths_to_offsets([len(shingles) for shingles in shingle_sets])
            shingles = pa.ListArray.from_arrays(
                offsets, np.concatenate(shingle_sets).view(np.int64)
            )
            yield pa.record_batch({"node": batch["node"], "shingles": shingles})

    candidate_ids = candidate_edges.select(
        explode(array("node", "centre")).alias("node")
    ).distinct()
    candidate_nodes = nodes.select("node", "document").join(
        candidate_ids, "node", "semi"
    )
    texts = select_keyed_texts(documents).join(
        candidate_nodes.hint("shuffle_hash"), "document"
    )
    deduplicated = texts.select("node", "text").dropDuplicates(["node"])
    return deduplicated.mapInArrow(
        shingle_batches, "node bigint, shingles array<bigint>"
    )


def _verify_candidate_edges(
    candidate_edges: DataFrame, shingle_sets: DataFrame, similarity: Similarity
) -> DataFrame:
    """Keep the candidate edges whose exact Jaccard similarity meets the threshold."""
    pairs = candidate_edges.join(shingle_sets, "node").join(
        shingle_sets.toDF("centre", "centre_shingles"), "centre"
    )
    intersection = array_intersect("shingles", "centre_shingles")
    sizes = [
        size(column).cast("bigint")
        for column in (intersection, "shingles", "centre_shingles")
    ]
    return pairs.filter(similarity.holds(*sizes)).select("node", "centre")


def _with_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    joined = rows.join(components, "node", "left")
    return joined.withColumn("component", coalesce("component", "node"))


def _filter_cross_component_keys(rows: DataFrame, key: str) -> DataFrame:
    """Keep the rows whose key occurs in more than one component."""
    key_stats = rows.groupBy(key).agg(
        (F.min("component") != F.max("component")).alias("is_mixed")
    )
    return null_safe_join(rows, key_stats.filter("is_mixed"), [key], "semi")


def _filter_by_shingle_overlap(
    members: DataFrame, shingle_sets: DataFrame, similarity: Similarity
) -> DataFrame:
    """Keep the members that share enough shingles with other components, adding ``n_shingles``.

    A set can only match another if at least the threshold fraction of its shingles occur in it.
    This prunes buckets of otherwise unrelated documents that share a boilerplate passage.
    """
    nodes = members.select("node", "component").distinct().join(shingle_sets, "node")
    with_sizes = nodes.withColumn("n_shingles", size("shingles").cast("bigint"))
    shingles = with_sizes.withColumn("shingle", explode("shingles")).drop("shingles")
    overlap_counts = (
        _filter_cross_component_keys(shingles, "shingle")
        .groupBy("node", "n_shingles")
        .count()
    )
    candidate_nodes = overlap_counts.filter(
        100 * col("count") >= similarity.percent * col("n_shingles")
    )
    return members.join(candidate_nodes.drop("count"), "node")


def _assign_tiles(members: DataFrame) -> DataFrame:
    """Assign members to ``tiles`` so that every cross-component pair in a star shares a tile.

    Nodes outside a star's largest component go in the first (outer) blocks, and the largest
    component goes in the remaining (inner) blocks. A tile pairs an outer block with another block.
    """
    weight = least(col("n_shingles") + _NODE_WEIGHT, lit(_BLOCK_WEIGHT))
    component_weights = members.groupBy("centre", "component").agg(
        F.sum(weight).alias("weight")
    )
    star_weights = component_weights.groupBy("centre").agg(
        F.max(struct("weight", "component")).alias("largest"),
        F.sum("weight").alias("weight"),
    )
    block_counts = star_weights.select(
        "centre",
        col("largest.component").alias("largest"),
        ceil((col("weight") - col("largest.weight")) / _BLOCK_WEIGHT).alias("n_outer"),
        ceil(col("largest.weight") / _BLOCK_WEIGHT).alias("n_inner"),
    )
    n_outer = col("n_outer")
    n_inner = col("n_inner")
    node_hash = xxhash64("node")
    is_inner = col("component") == col("largest")
    block = when(is_inner, n_outer + pmod(node_hash, n_inner)).otherwise(
        pmod(node_hash, n_outer)
    )
    last_paired_block = when(is_inner, n_outer).otherwise(n_outer + n_inner) - 1
    paired_blocks = array_remove(sequence(lit(0), last_paired_block), block)
    tiles = transform(
        paired_blocks,
        lambda other_block: xxhash64("centre", sort_array(array(block, other_block))),
    )
    unresolved_members = null_safe_join(
        members, block_counts.filter(n_outer > 0), ["centre"], "inner"
    )
    return unresolved_members.select("node", "component", tiles.alias("tiles"))


def _find_edges_in_tile(tile: pa.Table, similarity: Similarity) -> pa.Table:
    """Link each component to the lowest reachable component id, regardless of row order."""
    shingle_sets = tile["shingles"].combine_chunks()
    initial_labels = tile["component"].to_numpy()
    offsets = lengths_to_offsets(shingle_sets.value_lengths())
    sizes = np.diff(offsets)
    shingle_ids = shingle_sets.flatten().dictionary_encode().indices.to_numpy()
    unique_labels, counts = np.unique(initial_labels, return_counts=True)
    labels = initial_labels.copy()
    for centre in np.flatnonzero(initial_labels != unique_labels[counts.argmax()]):
        in_centre = np.zeros(shingle_ids.max() + 1, bool)
        in_centre[shingle_ids[offsets[centre] : offsets[centre + 1]]] = True
        intersection_sizes = np.add.reduceat(
            in_centre.take(shingle_ids), offsets[:-1], dtype=np.int64
        )
        matched_labels = np.unique(
            labels[similarity.holds(intersection_sizes, sizes, sizes[centre])]
        )
        labels[np.isin(labels, matched_labels)] = matched_labels[0]
    edges = np.unique(
        np.stack([initial_labels, labels])[:, initial_labels != labels], axis=1
    )
    return pa.table({"component": edges[0], "other": edges[1]})


def _find_remaining_edges(
    members: DataFrame, shingle_sets: DataFrame, similarity: Similarity
) -> DataFrame:
    """Find the edges between components that the star comparisons missed."""
    unresolved_members = checkpoint_rows(
        _filter_cross_component_keys(members, "centre")
    )
    with_tiles = _assign_tiles(
        checkpoint_rows(
            _filter_by_shingle_overlap(unresolved_members, shingle_sets, similarity)
        )
    ).join(shingle_sets, "node")
    tiles = with_tiles.select(
        explode("tiles").alias("tile"), "component", "shingles"
    ).groupBy("tile")
    return tiles.applyInArrow(
        lambda tile: _find_edges_in_tile(tile, similarity),
        "component bigint, other bigint",
    )


def _cluster_nodes(
    documents: DataFrame, nodes: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return each node's ``set_digest`` and ``document`` with its final ``component``."""
    candidate_edges = checkpoint_rows(_build_candidate_edges(nodes))
    shingle_sets = checkpoint_rows(
        _recompute_candidate_shingles(documents, nodes, candidate_edges, similarity)
    )
    initial_components = connected_components(
        _verify_candidate_edges(candidate_edges, shingle_sets, similarity)
    )
    members = _with_component(candidate_edges, initial_components)
    merged_components = connected_components(
        _find_remaining_edges(members, shingle_sets, similarity)
    )
    labelled_nodes = _with_component(
        nodes.select("set_digest", "document", "node"), initial_components
    )
    contracted_nodes = labelled_nodes.drop("node").withColumnRenamed(
        "component", "node"
    )
    return checkpoint_rows(
        _with_component(contracted_nodes, merged_components).drop("node")
    )


def _sketch_and_cluster(
    documents: DataFrame, similarity: Similarity
) -> tuple[DataFrame, DataFrame]:
    with eager_shuffle_cleanup(documents.sparkSession):
        sketches = checkpoint_rows(_compute_sketches(documents, similarity))
        return sketches, _cluster_nodes(
            documents, checkpoint_rows(_deduplicate_shingle_sets(sketches)), similarity
        )


def _select_canonical_documents(clustered: DataFrame) -> DataFrame:
    return clustered.groupBy("component").agg(
        F.min(_canonical_sort_key())["document"].alias("keeper")
    )


def find_near_duplicate_clusters(
    documents: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (its cluster's lowest id).

    Clusters are connected components, so two members need not be directly similar. A text with no
    words forms its own cluster. ``component_id`` is null only if every member has a null id.
    """
    sketches, clustered = _sketch_and_cluster(documents, similarity)
    with_canonical = clustered.join(
        checkpoint_rows(_select_canonical_documents(clustered)), "component"
    )
    return sketches.join(
        with_canonical.select("set_digest", "keeper"), "set_digest", "left"
    ).select(
        "document.doc_id",
        "n_shingles",
        coalesce("keeper", "document")["doc_id"].alias("component_id"),
    )


def drop_near_duplicates(documents: DataFrame, similarity: Similarity) -> DataFrame:
    """Keep only the row with the lowest id in each cluster, also dropping exact copies of it."""
    sketches, clustered = _sketch_and_cluster(documents, similarity)
    empty_documents = sketches.filter(col("n_shingles") == 0).select("document")
    keys_to_keep = empty_documents.union(
        _select_canonical_documents(clustered).select("keeper")
    ).distinct()
    deduplicated = select_keyed_rows(documents).dropDuplicates(["document"])
    return deduplicated.join(keys_to_keep, "document", "semi").select("row.*")
