"""Tests that near-duplicate groups and connected components match a brute-force reference."""

import string
from itertools import combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, spark_partition_id

from tablevet.llm import near_duplicates
from tablevet.llm.components import connected_components
from tablevet.llm.groups import with_group_aggregates
from tablevet.llm.minhash import MinHasher
from tablevet.llm.near_duplicates import find_near_duplicate_groups
from tests.llm.support import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    with_ids,
    generate_words,
    with_clashing_columns,
    split_words,
)
from tests.support import assert_rows

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def get_shingles(text):
    words = split_words((text or "").translate(ASCII_LOWERCASE_TABLE))
    return {
        tuple(words[pos : pos + 5]) for pos in range(max(len(words) - 4, bool(words)))
    }


def reference_connected_components(nodes, edges):
    labels = {node: node for node in nodes}
    while mismatched_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in mismatched_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def brute_force_near_duplicates(rows, threshold_pct):
    shingles = {doc_id: get_shingles(text) for doc_id, text in rows}
    edges = [
        (a, b)
        for (a, left), (b, right) in combinations(shingles.items(), 2)
        if left and 100 * len(left & right) >= threshold_pct * len(left | right)
    ]
    labels = reference_connected_components(shingles, edges)
    return [
        (doc_id, len(shingles[doc_id]), labels[doc_id], labels[doc_id] == doc_id)
        for doc_id, _ in rows
    ]


def apply_random_edits(words, seed, n_edits):
    rng, words = Random(seed), list(words)
    for pos in rng.sample(range(len(words)), n_edits):
        words[pos] = f"edit{seed}"
    return " ".join(words)


def test_threshold_boundary_transitive_matches_and_edge_cases(frame):
    base = generate_words(1, 24, 10**9)
    chain = generate_words(2, 400, 10**9)
    texts = [
        " ".join(base),
        " ".join(base[:21]).upper(),  # Shares 17 of the 20 base shingles: exactly 85%
        " ".join(base[4:]),  # Shares 16 of 20: below the threshold
        *[" ".join(chain[pos : pos + 200]) for pos in (60, 0, 40, 10, 50, 20, 30)],
        "É a b",
        "é a b",
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    rows = with_ids(texts, -3)
    rows += rows[:2]
    docs = with_clashing_columns(
        frame(DOCS_SCHEMA, [*rows, (None, texts[0])]), "kept", "n_shingles"
    )
    expected = brute_force_near_duplicates(rows, 85)
    assert [row[2] for row in expected[:12]] == [-3, -3, -1, *[0] * 7, 7, 8]
    assert_rows(
        find_near_duplicate_groups(docs, MinHasher(85)),
        [*expected, (None, 20, None, True)],
    )


def test_splitting_cluster_into_tiles_preserves_all_matches(frame):
    base = generate_words(3, 150)
    texts = [apply_random_edits(base, seed, 1 + seed % 5) for seed in range(120)]
    texts += [
        apply_random_edits(text.split(), 500 + i, 1)
        for i, text in enumerate(texts[::7])
    ]
    Random(0).shuffle(texts)
    expected = brute_force_near_duplicates(with_ids(texts), 85)
    assert 20 < sum(row[3] for row in expected) < 110
    result_df = find_near_duplicate_groups(
        frame(DOCS_SCHEMA, with_ids(texts)), MinHasher(85), block_load=8000
    )
    assert_rows(result_df, expected)


@pytest.fixture
def tiles(monkeypatch):
    """Record the number of documents in each compared tile."""
    tile_sizes = []
    original_links_within = near_duplicates._links_within

    def spy_links_within(tiled_df, *args):
        sizes = (
            tiled_df.select("anchor", explode("tiles")).groupBy("anchor", "col").count()
        )
        tile_sizes.extend(row["count"] for row in sizes.collect())
        return original_links_within(tiled_df, *args)

    monkeypatch.setattr(near_duplicates, "_links_within", spy_links_within)
    return tile_sizes


def test_large_cluster_scales_linearly_with_bounded_tile_size(frame, tiles):
    base = " ".join(generate_words(4, 100))
    rows = with_ids([f"{base} end{i}" for i in range(1500)] + [base] * 1500)
    result_df = find_near_duplicate_groups(frame(DOCS_SCHEMA, rows), block_load=20_000)
    assert_rows(result_df.groupBy("component_id").count(), [(0, 3000)])
    assert max(tiles) < 100 and sum(tiles) < 4 * 1500


def test_templated_documents_avoid_all_pairs_comparison(frame, tiles):
    template = generate_words(5, 104, 10**9)
    rows = with_ids(
        " ".join(template + generate_words(100 + i, 11, 10**9)) for i in range(1500)
    )
    result_df = find_near_duplicate_groups(
        frame(DOCS_SCHEMA, rows), MinHasher(85), block_load=4000
    )
    assert result_df.where("kept").count() == 1500
    assert sum(tiles) < 10 * 1500


@pytest.mark.parametrize("shortest", [8, 9])
def test_shingle_overlap_bound_preserves_all_matches(frame, shortest):
    # Two documents sharing 100 shingles match if they have at most 17 unshared shingles in total.
    template = generate_words(6, 104, 10**9)
    lengths = [*[9, 10, 12, 17, 18, 25] * 40, shortest]
    texts = [
        " ".join(template + generate_words(100 + i, n, 10**9))
        for i, n in enumerate(lengths)
    ]
    texts += [f"{text} again" for text in texts[:60:7]]
    expected = brute_force_near_duplicates(with_ids(texts), 85)
    assert sum(not row[3] for row in expected) == 9 + 40 * (shortest == 8)
    result_df = find_near_duplicate_groups(
        frame(DOCS_SCHEMA, with_ids(texts)), MinHasher(85), block_load=1000
    )
    assert_rows(result_df, expected)


def test_empty_input_returns_no_groups(frame):
    assert_rows(find_near_duplicate_groups(frame(DOCS_SCHEMA, [])), [])


def test_signatures_estimate_similarity_and_find_pairs_at_threshold():
    hasher = MinHasher(80)
    rng = np.random.default_rng(1)
    match_counts = []
    for _ in range(300):
        shingles = rng.integers(0, 1 << 64, 100, np.uint64)
        matches = hasher.signature(shingles[:90]) == hasher.signature(shingles[10:])
        assert (
            matches[: hasher.bands * hasher.band_rows]
            .reshape(hasher.bands, -1)
            .all(axis=1)
            .any()
        )
        match_counts.append(matches.sum())
    assert min(match_counts) >= hasher.least_agreement
    assert np.mean(match_counts) / 256 == pytest.approx(0.8, abs=0.01)
    assert np.std(match_counts) == pytest.approx((256 * 0.8 * 0.2) ** 0.5, rel=0.2)


def test_connected_components_handles_paths_stars_and_cycles(frame):
    path_nodes = Random(5).sample(range(60), 60)
    edges = [
        *zip(path_nodes, path_nodes[1:], strict=False),
        *[(5000, leaf) for leaf in range(100, 700)],
    ]
    edges += [(900, 901), (901, 900), (900, 901), (950, 950)]
    labels = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    result_df = connected_components(frame("a BIGINT, b BIGINT", [*edges, (None, 3)]))
    assert_rows(
        result_df, [(node, label) for node, label in labels.items() if node != label]
    )


def test_group_aggregates_spread_hot_key_across_partitions(spark, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = spark.range(9000).selectExpr("IF(id < 6000, -1, id div 3) AS key", "id")
    aggregated_df = with_group_aggregates(
        df, 9000, "key", "id", first=F.min("id"), n=count("*")
    )
    rows = aggregated_df.withColumn("task", spark_partition_id()).collect()
    assert all(
        (r.first, r.n) == ((0, 6000) if r.key < 0 else (3 * r.key, 3)) for r in rows
    )
    assert np.bincount([row.task for row in rows]).max() < 1500
