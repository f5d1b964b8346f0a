"""Tests for MinHash signatures, connected components and near-duplicate clusters (synthetic text)."""

import random
from itertools import combinations, count

import numpy as np
import pytest

from tests.comparing import assert_rows
from tests.llm.building import documents, replace_words, generate_text
from tilth.llm import near_dedup
from tilth.llm.batches import mix64
from tilth.llm.components import connected_components
from tilth.llm.minhash import Similarity
from tilth.session import default_settings

SMALL_TASKS_CONFIG = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
}


def compute_reference_components(nodes, edges) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        merged = components[left] | components[right]
        components |= dict.fromkeys(merged, merged)
    return {node: min(members) for node, members in components.items()}


def brute_force_clusters(texts: list[str], threshold_percent: int) -> dict[int, int]:
    word_lists = [text.split() for text in texts]
    shingles = [
        {tuple(words[i : i + 5]) for i in range(len(words) - 4)} for words in word_lists
    ]
    edges = [
        (i, j)
        for i, j in combinations(range(len(shingles)), 2)
        if 100 * len(shingles[i] & shingles[j])
        >= threshold_percent * len(shingles[i] | shingles[j])
    ]
    return compute_reference_components(range(len(shingles)), edges)


def test_signature_uses_min_hash_per_bin_or_first_non_empty_probe():
    similarity = Similarity()
    n_bins = similarity.n_bands * similarity.band_bins
    shingles = similarity.shingles(generate_text(0, 40).encode())
    minima = {int(value) * n_bins >> 64: value for value in shingles[::-1]}

    def get_bin_hash(bin_id):
        seeds = (
            np.array([bin_id + n_bins * attempt], np.uint64) for attempt in count(1)
        )
        probes = (int(mix64(seed)[0]) % n_bins for seed in seeds)
        return minima[
            bin_id if bin_id in minima else next(filter(minima.__contains__, probes))
        ]

    assert similarity.signatures([shingles])[0].tolist() == list(
        map(get_bin_hash, range(n_bins))
    )


@pytest.mark.parametrize("size", [5, 20, 200, 2000])
def test_signatures_estimate_jaccard_and_similar_sets_share_a_bucket(size):
    similarity = Similarity(percent=80)
    rng = np.random.default_rng(0)
    unions = rng.integers(0, 2**64, (1000, size), np.uint64)
    full_sigs = similarity.signatures(list(np.sort(unions)))
    subset_sigs = similarity.signatures(list(np.sort(unions[:, : size * 4 // 5])))
    assert (full_sigs == subset_sigs).mean() == pytest.approx(0.8, abs=0.01)
    assert (
        (similarity.buckets(full_sigs) == similarity.buckets(subset_sigs))
        .any(axis=1)
        .all()
    )


def test_finds_connected_components_in_path_star_and_random_graphs(spark):
    rng = random.Random(0)
    path = rng.sample(range(100), 100)
    edges = [
        *zip(path, path[1:]),
        *[(400, leaf) for leaf in range(300, 400)],
        (7, 7),
        (900, 900),
    ]
    edges += [(rng.randrange(500, 800), rng.randrange(500, 800)) for _ in range(200)]
    expected_roots = compute_reference_components(
        {node for edge in edges for node in edge}, edges
    )
    with default_settings(spark, SMALL_TASKS_CONFIG):
        actual_df = connected_components(spark.createDataFrame(edges, "a int, b int"))
    assert_rows(
        actual_df,
        [(node, root) for node, root in expected_roots.items() if node != root],
    )


def test_similarity_threshold_is_inclusive(spark):
    words_a = generate_text(0, 104).split()
    words_b = generate_text(1, 104).split()
    texts = [
        " ".join(words) for words in (words_a, words_a[:89], words_b, words_b[:88])
    ]
    clusters_df = near_dedup.find_near_duplicate_clusters(
        documents(spark, texts), Similarity(percent=85)
    )
    assert_rows(clusters_df, [(0, 100, 0), (1, 85, 0), (2, 100, 2), (3, 84, 3)])


class SingleBucketSimilarity(Similarity):
    """Assigns all texts to one LSH bucket, so its star of candidate pairs yields few matches."""

    n_bands = 1

    def buckets(self, signatures):
        return np.zeros((len(signatures), 1), np.int64)


@pytest.mark.parametrize("kind", [Similarity, SingleBucketSimilarity])
def test_clusters_match_brute_force_for_chains_and_skewed_buckets(
    spark, monkeypatch, kind
):
    rng = random.Random(0)
    passage = generate_text(0, 100)
    texts = [
        f"{passage} {generate_text(seed, rng.randint(5, 40))}" for seed in range(1, 40)
    ]
    for seed in range(100, 104):
        text = generate_text(seed, 120)
        for _ in range(15):
            texts.append(
                text := replace_words(text, *rng.sample(range(120), rng.randint(1, 3)))
            )
    rng.shuffle(texts)
    monkeypatch.setattr(near_dedup, "_BLOCK_WEIGHT", 6000)
    clusters_df = near_dedup.find_near_duplicate_clusters(
        documents(spark, texts), kind(percent=80)
    )
    assert_rows(
        clusters_df.select("doc_id", "component_id"),
        brute_force_clusters(texts, 80).items(),
    )


def test_dedup_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = generate_text(0, 200)
    rows = [
        (None, text),
        (3, replace_words(text, 9)),
        (3, replace_words(text, 9)),
        (4, text),
    ]
    rows += [(3, "same id"), (5, None), (6, None), (None, "no id")]
    df = spark.createDataFrame(rows, "doc_id bigint, text string").selectExpr(
        "*", "1 AS node"
    )
    deduplicated_df = near_dedup.drop_near_duplicates(df, Similarity())
    assert deduplicated_df.columns == df.columns
    assert_rows(deduplicated_df.drop("node"), [rows[1], *rows[4:]])
