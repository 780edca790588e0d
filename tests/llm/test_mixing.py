"""Tests that data mixing meets its target shares in expectation and samples accordingly."""

from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col

from tablevet.llm import jobs, recipe
from tablevet.llm.mixing import Margin, classify_by_pattern, mix_to_targets
from tests.llm.support import (
    assert_clashing_columns_intact,
    assert_no_python_udfs,
    with_clashing_columns,
)
from tests.support import assert_rows

DOCS_SCHEMA = "doc_id BIGINT, source STRING, lang STRING, topic STRING, n_tokens BIGINT"


def sum_tokens_by(rows, column, weight="probability"):
    totals = Counter()
    for row in rows:
        totals[row[column]] += row.n_tokens * (row[weight] if weight else 1)
    return totals


def test_three_margins_match_reference_raking(frame):
    rng = Random(0)
    docs = []
    token_counts = np.zeros((3, 2, 2))
    for doc_id in range(12_000):
        source = rng.choices(range(3), [6, 3, 2])[0]
        cell = source, int(rng.random() < 0.25 + 0.2 * source), int(rng.random() < 0.4)
        docs.append((doc_id, *map(str, cell), rng.randint(1, 99)))
        token_counts[cell] += docs[-1][-1]
    shares = {"source": [0.3, 0.4, 0.3], "lang": [0.6, 0.4], "topic": [0.5, 0.5]}
    fitted = token_counts.copy()
    budget = 0.25 * token_counts.sum()
    for _ in range(100):
        for axis, target_shares in enumerate(shares.values()):
            marginals = fitted.sum(axis=tuple({0, 1, 2} - {axis}), keepdims=True)
            fitted *= budget * np.reshape(target_shares, marginals.shape) / marginals

    margins = [
        Margin("source", {"0": 3, "1": 4, "2": 3}),
        Margin("lang", {"0": 0.6, "1": 0.4}),
        Margin("topic", temperature=0),
    ]
    mixed_df = mix_to_targets(frame(DOCS_SCHEMA, docs), margins, 0.25)
    assert_no_python_udfs(mixed_df)
    rows = mixed_df.collect()
    for row in rows[:200]:
        cell = int(row.source), int(row.lang), int(row.topic)
        assert row.probability == pytest.approx(
            fitted[cell] / token_counts[cell], abs=1e-3
        )
    for column, target_shares in shares.items():
        targets = {
            str(value): share * budget for value, share in enumerate(target_shares)
        }
        assert sum_tokens_by(rows, column) == pytest.approx(targets, rel=1e-3)
        assert sum_tokens_by(rows, column, "sampled") == pytest.approx(targets, rel=0.1)


def test_exhausted_source_is_fully_sampled_and_shortfall_is_redistributed(frame):
    sizes = {"tiny": 10, "middle": 390, "large": 500, "unwanted": 100}
    docs = frame(
        DOCS_SCHEMA,
        [(i, name, "en", "", n) for i, (name, n) in enumerate(sizes.items())],
    )
    shares = {"tiny": 1, "middle": 1, "large": 2, "absent": 1}
    rows = mix_to_targets(
        docs, [Margin("source", shares), Margin("lang")], 0.4
    ).collect()
    expected = {"tiny": 10, "middle": 130, "large": 260, "unwanted": 0}
    assert sum_tokens_by(rows, "source") == pytest.approx(expected, rel=1e-3)


def test_last_margin_takes_precedence_on_conflict(frame):
    docs = frame(DOCS_SCHEMA, [(1, "a", "en", "", 100), (2, "b", "de", "", 100)])
    margins = [Margin("source", {"a": 1, "b": 1}), Margin("lang", {"en": 3, "de": 1})]
    assert_rows(
        mix_to_targets(docs, margins, 0.2).select("probability"), [(0.3,), (0.1,)]
    )


def test_handles_nulls_duplicate_ids_and_non_positive_token_counts(frame):
    rows = [
        (doc_id, None, None, None, 10)
        for doc_id in [*range(100), *range(100), None, None]
    ]
    rows += [
        (-1, "a", "en", "", 0),
        (-2, "a", "de", "", None),
        (-3, None, None, None, -5),
    ]
    docs = with_clashing_columns(
        frame(DOCS_SCHEMA, rows), "probability", "sampled", "tokens", "rows"
    )
    mixed = mix_to_targets(
        docs, [Margin("source", {None: 1}), Margin("lang")], 0.5
    ).collect()
    assert_clashing_columns_intact(mixed)
    assert [row.probability for row in mixed] == [0.5] * 202 + [0] * 3
    draws = [row.sampled for row in mixed]
    assert (
        draws[:100] == draws[100:200]
        and 30 < sum(draws[:100]) < 70
        and not any(draws[-3:])
    )


def test_empty_input_returns_no_rows(frame):
    assert_rows(mix_to_targets(frame(DOCS_SCHEMA, []), recipe.MIX_MARGINS, 0.5), [])


def test_first_matching_pattern_determines_topic(frame):
    texts = frame("text STRING", [("b a",), ("b",), ("c",), (None,)])
    topics = texts.select(
        classify_by_pattern(col("text"), {"one": "a", "two": "b"}, "rest")
    )
    assert [row[0] for row in topics.collect()] == ["one", "two", "rest", "rest"]


def test_source_mix_job_on_sample_data(spark, data_root):
    rows = jobs.source_mix(spark, str(data_root / "sf0.01")).collect()
    budget = recipe.MIX_FRACTION * sum(row.n_tokens for row in rows)
    for margin in recipe.MIX_MARGINS:
        shares = {
            v: n**margin.temperature
            for v, n in sum_tokens_by(rows, margin.column, None).items()
        }
        targets = {
            value: budget * share / sum(shares.values())
            for value, share in shares.items()
        }
        assert len(targets) > 1 and sum_tokens_by(rows, margin.column) == pytest.approx(
            targets, rel=0.01
        )
