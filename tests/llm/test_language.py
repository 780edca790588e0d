"""Tests for language identification: held-out accuracy and low-confidence rejection."""

import zlib
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tablevet.llm import jobs
from tablevet.llm.language import identify_languages, subwords, train_language_model
from tablevet.operators.frames import create_small_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_intact,
    with_clashing_columns,
)
from tests.support import assert_rows, read_table_rows

DOCS_SCHEMA = "doc_id BIGINT, text STRING, lang STRING"

# Synthetic languages. The first two share most of their syllables.
SYLLABLES = {
    "north": "ka ri to ne su mi sk ov".split(),
    "south": "ka ri to ne su mi ll ez".split(),
    "east": "山 川 田 木 の は".split(),
}


def generate_sentence(rng, language, num_words):
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=2)) for _ in range(num_words)
    )


def is_held_out(doc):
    return zlib.crc32(str(doc["doc_id"]).encode()) % 3 == 1


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(0)
    languages = ["north"] * 3000 + ["south"] * 300 + ["east"] * 20
    rows = [
        (i, generate_sentence(rng, lang, 40), lang) for i, lang in enumerate(languages)
    ]
    rows += [(None, None, "west"), (None, "123", "west"), (None, "kari", None)]
    return train_language_model(
        create_small_df(spark, rows, DOCS_SCHEMA), max_examples=500
    )


def test_subwords_respect_word_boundaries_and_ignore_case():
    texts = ["ab", "AB, 12", "ab ab", "a", "é", "́ 1́", None]
    buckets, offsets = subwords(pa.array(texts))
    assert np.diff(offsets).tolist() == [8, 8, 16, 4, 8, 0, 0]
    assert buckets[:32].tolist() == buckets[:8].tolist() * 4


def test_learns_rare_language_from_capped_training_sample(model):
    rng, labels = Random(1), list(SYLLABLES) * 50
    predictions, scores, rejected = model.predict(
        pa.array([generate_sentence(rng, lang, 30) for lang in labels])
    )
    assert model.languages == ("east", "north", "south")
    assert (
        predictions.tolist() == labels
        and scores.mean() > 0.95
        and rejected.mean() < 0.05
    )


def test_calibrates_single_word_scores_and_rejects_low_confidence(model):
    rng, labels = Random(2), ["north", "south"] * 1000
    predictions, scores, rejected = model.predict(
        pa.array([generate_sentence(rng, lang, 1) for lang in labels])
    )
    correct = predictions == np.array(labels, object)
    assert scores.mean() == pytest.approx(correct.mean(), abs=0.1)
    assert (
        correct.mean() < 0.85
        and rejected.mean() < 0.9
        and correct[~rejected].mean() > 0.95
    )


def test_rejects_unknown_script(model):
    assert model.predict(pa.array(["совсем другой язык и другие буквы"]))[
        2
    ].tolist() == [True]


def test_handles_edge_case_rows(frame, model):
    rows = [(i, text, None) for i, text in enumerate(EDGE_CASE_TEXTS)] + [
        (None, "one", "east")
    ]
    docs_df = with_clashing_columns(frame(DOCS_SCHEMA, rows), "score", "lang_pred")
    actual = identify_languages(docs_df, model).collect()
    assert_clashing_columns_intact(actual)
    for (_, text, _), row in zip(rows, actual, strict=True):
        if any(map(str.isalpha, text or "")):
            assert row.lang_pred in model.languages and 0 < row.score <= 1
        else:
            assert (row.lang_pred, row.score, row.rejected) == ("und", 0, True)
    assert actual[3][-3:] == actual[-1][-3:]


def test_handles_single_language_and_empty_training_sets(frame):
    single_language_df = frame(DOCS_SCHEMA, [(1, "kari", "north")])
    empty_df = frame(DOCS_SCHEMA, [])
    for train_df, expected in [
        (single_language_df, ("north", 1.0)),
        (empty_df, ("und", 0.0)),
    ]:
        model = train_language_model(train_df, steps=10)
        assert_rows(
            identify_languages(single_language_df, model).select("lang_pred", "score"),
            [expected],
        )
        assert_rows(identify_languages(empty_df, model), [])


def test_job_is_accurate_on_held_out_documents_without_label_leakage(
    spark, data_root, tmp_path
):
    docs = read_table_rows(data_root / "sf0.01", "documents")
    rows_by_id = {
        row.doc_id: row
        for row in jobs.languages(spark, str(data_root / "sf0.01")).collect()
    }
    assert [rows_by_id[doc["doc_id"]].held_out for doc in docs] == list(
        map(is_held_out, docs)
    )
    correct = [
        rows_by_id[doc["doc_id"]].lang_pred == doc["lang"]
        for doc in docs
        if is_held_out(doc)
    ]
    assert np.mean(correct) > 0.97

    relabelled = [
        doc | {"lang": "xx"} if is_held_out(doc) else doc for doc in docs[::-1]
    ]
    pq.write_table(pa.Table.from_pylist(relabelled), tmp_path / "documents.parquet")
    rerun_rows = jobs.languages(spark, str(tmp_path)).collect()
    assert {r.doc_id: r.lang_pred for r in rerun_rows} == {
        doc_id: r.lang_pred for doc_id, r in rows_by_id.items()
    }
    assert [row.score for row in rerun_rows] == pytest.approx(
        [rows_by_id[r.doc_id].score for r in rerun_rows]
    )
