"""Tests that quality metrics match a reference and cutoffs require statistical significance."""

import math
from collections import Counter
from random import Random

import pytest

from tablevet.llm import jobs
from tablevet.llm.quality import RULES, calibrate_cutoffs, evaluate_quality
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_intact,
    assert_no_python_udfs,
    generate_words,
    with_clashing_columns,
    split_words,
)
from tests.support import assert_rows, read_table_rows

DOCS_SCHEMA = "doc_id BIGINT, text STRING, lang STRING"
LABELS_SCHEMA = "doc_id BIGINT, quality INT"
CUTOFFS_SCHEMA = "stratum STRING, level INT, n_good BIGINT"
BASE_METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_base_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    windows = [tuple(words[pos : pos + 8]) for pos in range(len(words) - 7)]
    counts = Counter(windows)
    n_repeated = len(
        {
            pos + n
            for pos, win in enumerate(windows)
            if counts[win] > 1
            for n in range(8)
        }
    )
    return (
        len(words),
        sum(map(len, words)),
        sum(char in "#*$%&|<>" for char in text or ""),
        len(lines) - len(set(lines)),
        n_repeated,
        len(words) < 20 or 100 * n_repeated > 30 * len(words),
    )


def make_text_with_symbols(seed, n_symbols):
    return " ".join(
        word + "#" * (pos < n_symbols)
        for pos, word in enumerate(generate_words(seed, 100))
    )


def calibrate_strata(frame, strata, **options):
    """Calibrate cutoffs for strata given as lists of (symbols per 100 words, quality label)."""
    cases = [(name, *case) for name, cases in strata.items() for case in cases]
    docs = [
        (i, make_text_with_symbols(i, n_symbols), name)
        for i, (name, n_symbols, _) in enumerate(cases)
    ]
    labels = [(i, quality) for i, (_, _, quality) in enumerate(cases)]
    cutoffs = calibrate_cutoffs(
        frame(DOCS_SCHEMA, docs), frame(LABELS_SCHEMA, labels), **options
    )
    return {row.stratum: row for row in cutoffs.collect()}


def test_base_metrics_match_reference_on_edge_cases(frame):
    passage, rng = generate_words(1, 15), Random(0)
    texts = [
        " ".join(generate_words(2, 19)),
        " ".join(generate_words(2, 20)),
        " ".join(passage + generate_words(3, 70) + passage),
        " ".join(passage + generate_words(3, 69) + passage),
        "a a a a a a a a",
        "a a a a a a a a a",
        "x\n \n \nx\r\nx\n x\n\nx",
        *EDGE_CASE_TEXTS,
        *["".join(rng.choices(["a ", "b\n", "a ", "<é"], k=80)) for _ in range(60)],
    ]
    rows = [(doc_id, text, None) for doc_id, text in enumerate(texts)]
    rows += [rows[1], (None, texts[1], "en")]
    docs = with_clashing_columns(frame(DOCS_SCHEMA, rows), "quality")
    results = evaluate_quality(docs, frame(CUTOFFS_SCHEMA, [])).collect()
    assert_clashing_columns_intact(results)
    assert [row.quality.kept for row in results[:4]] == [False, True, True, False]
    assert [
        (row.doc_id, *[row.quality[name] for name in BASE_METRIC_COLUMNS])
        for row in results
    ] == [(doc_id, *reference_base_metrics(text)) for doc_id, text, _ in rows]


def test_applies_cutoff_level_per_stratum(frame):
    cases = [("en", 2), ("en", 3), (None, 3), ("de", 100), ("de", 101), ("new", 300)]
    docs = [(0, " ".join(generate_words(0, 100)) + "#" * n, lang) for lang, n in cases]
    cutoffs = frame(CUTOFFS_SCHEMA, [("en", 20, 1), (None, 20, 1), ("de", 1, 1)])
    result_df = evaluate_quality(frame(DOCS_SCHEMA, docs), cutoffs)
    assert [row.quality.kept for row in result_df.collect()] == [
        True,
        False,
        False,
        True,
        False,
        True,
    ]
    assert_no_python_udfs(result_df)


def test_stratum_requires_enough_labels_after_bonferroni_correction(frame):
    # With no false rejections, 0.95 ** n must be at most 0.05 / 4, which requires n >= 86.
    low_quality = [(50, 0)] * 10
    results = calibrate_strata(
        frame,
        {
            "enough": [(0, 1)] * 86 + low_quality,
            "too few": [(0, 1)] * 85 + [(0, None)] * 5 + low_quality,
            "no junk": [(0, 1)] * 100,
            None: [(20, 1)] * 100 + low_quality,
        },
    )
    assert (results["too few"].level, results["no junk"].level) == (0, 0)
    assert results["enough"].p_value == pytest.approx(0.95**86)
    assert results["enough"].bad_rejected == results[None].bad_rejected == 10
    assert results["enough"].level > results[None].level
    assert 0.2 <= results[None].cutoffs["symbols_per_word"] < 0.5


def test_exact_binomial_bound_limits_cutoff_level(frame):
    good = [0] * 270 + list(range(2, 62, 2))
    bad = list(range(2, 62)) * 3
    result = calibrate_strata(
        frame, {"en": [(n, 1) for n in good] + [(n, 0) for n in bad]}
    )["en"]

    def p_value(level):
        n_rejected = sum(n / 100 > RULES[0].cutoffs[level - 1] for n in good)
        return sum(
            math.comb(300, k) * 0.05**k * 0.95 ** (300 - k)
            for k in range(n_rejected + 1)
        )

    assert result.good_rejected > 0 and result.p_value == pytest.approx(
        p_value(result.level)
    )
    assert p_value(result.level) <= 0.05 < p_value(result.level + 1)


def test_false_rejection_rate_is_bounded_across_all_strata(frame):
    # Good and bad documents both have 0 to 39 symbols (uniform); bad ones are twice as frequent.
    rng = Random(1)
    strata = {
        str(i): [(rng.randrange(40), int(n < 60)) for n in range(180)]
        for i in range(15)
    }
    results = calibrate_strata(frame, strata, max_false_rejection=0.3).values()
    cutoffs = [row.cutoffs["symbols_per_word"] for row in results if row.level]
    false_rejection_rates = [
        sum(n / 100 > cutoff for n in range(40)) / 40 for cutoff in cutoffs
    ]
    assert 0 < max(false_rejection_rates) <= 0.3


def test_calibration_counts_duplicates_once(frame):
    docs = [(i, make_text_with_symbols(0, 50 * (i < 5)), "en") for i in range(300)]
    labels = frame(
        LABELS_SCHEMA, [(i, int(i >= 5)) for i in range(300)] * 2 + [(None, 1)]
    )
    cutoffs = calibrate_cutoffs(
        with_clashing_columns(frame(DOCS_SCHEMA, docs), "good"), labels
    )
    assert_rows(
        cutoffs.select("stratum", "level", "n_good", "n_bad"), [("en", 0, 1, 1)]
    )


def test_empty_input_returns_no_rows(frame):
    docs = frame(DOCS_SCHEMA, [])
    assert_rows(
        evaluate_quality(docs, calibrate_cutoffs(docs, frame(LABELS_SCHEMA, []))), []
    )


def test_quality_verdicts_job_on_sample_data(spark, data_root):
    folder = data_root / "sf0.1"
    results = {
        row.doc_id: row for row in jobs.quality_verdicts(spark, str(folder)).collect()
    }
    for doc in read_table_rows(folder, "documents"):
        assert tuple(
            results[doc["doc_id"]][name] for name in BASE_METRIC_COLUMNS
        ) == reference_base_metrics(doc["text"])
    labelled = [
        (row["quality"], results[row["doc_id"]])
        for row in read_table_rows(folder, "labels")
    ]
    confusion_matrix = Counter(
        (quality, row.kept) for quality, row in labelled if not row.base_failed
    )
    assert confusion_matrix[1, False] < 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] < 0.1 * confusion_matrix[0, False]
