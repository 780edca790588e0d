"""Tests that shards are balanced, co-locate duplicates and have contiguous slot numbers."""

import zlib
from collections import defaultdict
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tablevet.llm import jobs
from tablevet.llm.sharding import assign_shards, pack_bins
from tests.llm.support import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    with_ids,
    with_clashing_columns,
    split_words,
)
from tests.support import assert_rows


def varied_texts(count):
    """Generate texts of varying word count and word length to decouple bytes, tokens and rows."""
    rng = Random(0)
    return [
        f"{i} " + ("x" * rng.choice([1, 4, 20]) + " ") * int(rng.lognormvariate(3, 1))
        for i in range(count)
    ]


def get_shard_totals(rows):
    """Assert that slots are contiguous and return each shard's byte, token and row counts."""
    shards = defaultdict(list)
    for row in rows:
        shards[row.shard].append(row)
    for shard_rows in shards.values():
        assert sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
    return np.array(
        [np.sum([(r.size, r.n_tokens, 1) for r in s], axis=0) for s in shards.values()]
    )


def test_assigns_item_to_bin_with_best_matching_capacity():
    capacity = np.array([[5.0, 1.0], [4.0, 4.0], [0.5, 9.0]])
    assert pack_bins(np.array([[1.0, 0.0]]), capacity).tolist() == [0]
    assert pack_bins(np.array([[1.0, 2.0]]), capacity).tolist() == [1]
    assert pack_bins(np.array([[9.0, 9.0]]), capacity).tolist() == [0]
    assert pack_bins(np.ones((3, 2)), np.ones((3, 2))).tolist() == [0, 1, 2]


@pytest.mark.parametrize("lane_groups", [1000, 50_000])
def test_balances_bytes_tokens_and_rows_regardless_of_partitioning(frame, lane_groups):
    docs = frame(DOCS_SCHEMA, with_ids(varied_texts(5000)))
    rows = assign_shards(docs, 5, lane_groups=lane_groups).collect()
    totals = get_shard_totals(rows)
    assert len(totals) == 5
    assert (np.ptp(totals, axis=0) / totals.mean(axis=0) < [0.002, 0.03, 0.03]).all()
    assert_rows(assign_shards(docs.repartition(3), 5, lane_groups=lane_groups), rows)


def test_balances_bytes_with_many_null_texts(frame):
    rows = assign_shards(
        frame(DOCS_SCHEMA, with_ids([None] * 1000 + varied_texts(2000))), 4
    ).collect()
    assert len({row.shard for row in rows if row.doc_id < 1000}) == 1
    sizes = get_shard_totals(rows)[:, 0]
    assert np.ptp(sizes) / sizes.mean() < 0.005


def test_oversized_duplicate_group_gets_dedicated_shard(frame):
    texts = ["copy " * 200] * 1000 + varied_texts(2000)
    totals = get_shard_totals(
        assign_shards(frame(DOCS_SCHEMA, with_ids(texts)), 4).collect()
    )
    *others, largest = sorted(totals[:, 0])
    assert largest == 1000 * 1001 and np.ptp(others) / np.mean(others) < 0.005


def test_handles_edge_case_rows(frame):
    rows = [*with_ids(EDGE_CASE_TEXTS * 2), (3, "one"), (None, "one")]
    sharded_df = assign_shards(
        with_clashing_columns(frame(DOCS_SCHEMA, rows), "slot", "n_rows"), 16
    )
    encoded = [(doc_id, text, (text or "").encode()) for doc_id, text in rows]
    expected = [
        (doc_id, len(raw) + 1, len(split_words(text)), zlib.crc32(raw))
        for doc_id, text, raw in encoded
    ]
    assert_rows(sharded_df.drop("shard", "slot"), expected)
    assert len(get_shard_totals(sharded_df.collect())) <= 16
    assert (
        sharded_df.select("text_crc32", "shard").distinct().count()
        == len(EDGE_CASE_TEXTS) - 1
    )


def test_handles_null_token_counts_and_empty_input(frame):
    docs = frame(DOCS_SCHEMA, with_ids("ab"))
    assert_rows(assign_shards(docs, 2, tokens=lit(None)).select("shard"), [(0,), (1,)])
    assert_rows(assign_shards(docs.limit(0), 2), [])


def test_shard_plan_job_on_sample_data(spark, data_root):
    totals = get_shard_totals(
        jobs.shard_plan(spark, str(data_root / "sf0.01")).collect()
    )
    assert len(totals) == 16 and totals[:, 2].sum() == 1000
    assert (totals.max(axis=0) / totals.mean(axis=0) < [1.01, 1.05, 1.15]).all()
