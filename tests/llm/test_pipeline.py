"""Tests that each stage consumes the previous stage's output and preserves clean documents."""

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from tablevet.llm import recipe
from tablevet.llm.byte_pairs import decode_tokens
from tablevet.sources.workspace import materialise_parquet
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_intact,
    generate_words,
    with_clashing_columns,
)

DOCS_SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"


def write_labels(folder, labels):
    columns = {"doc_id": pa.array(labels, pa.int64()), "quality": list(labels.values())}
    table = pa.table(columns, pa.schema({"doc_id": pa.int64(), "quality": pa.int32()}))
    pq.write_table(table, folder / "labels.parquet")


def test_pipeline_handles_injected_defects_and_edge_cases(spark, frame, tmp_path):
    # The password is a dummy value for this test.
    clean = {i: " ".join(generate_words(i, 120)) for i in range(200)}
    with_secrets = {
        i: " ".join(generate_words(i, 120)) + " password=made-up-value"
        for i in range(200, 210)
    }
    low_quality = {i: "### ".join(generate_words(i, 120)) for i in range(300, 320)}
    duplicates = {400: clean[0], 401: clean[1] + " and more", 402: with_secrets[200]}
    texts = (
        clean
        | with_secrets
        | low_quality
        | duplicates
        | dict(enumerate(EDGE_CASE_TEXTS, 500))
    )
    sources = ["large"] * 8 + ["small", None]
    rows = [
        (doc_id, text, "en", sources[doc_id % 10], len(text or ""))
        for doc_id, text in texts.items()
    ]
    rows += [rows[5], (None, " ".join(generate_words(999, 50)), None, None, None)]
    write_labels(
        tmp_path, dict.fromkeys(range(100), 1) | dict.fromkeys(range(300, 310), 0)
    )

    docs = input_df = materialise_parquet(
        with_clashing_columns(frame(DOCS_SCHEMA, rows), "quality", "sampled")
    )
    outputs = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_df.dtypes
        docs = materialise_parquet(stage(spark, docs, str(tmp_path)))
        outputs.append(docs.collect())
        assert_clashing_columns_intact(outputs[-1])
    filtered, deduplicated, masked, mixed, _ = outputs

    assert {row.doc_id for row in filtered} == {
        *clean,
        *with_secrets,
        *duplicates,
        None,
    }
    assert sorted(row.doc_id for row in deduplicated) == [*clean, *with_secrets]
    expected = clean | {
        doc_id: text.replace("made-up-value", "[SECRET]")
        for doc_id, text in with_secrets.items()
    }
    assert {row.doc_id: row.text for row in masked} == expected
    assert all(row.n_chars == len(row.text) for row in masked)
    assert set(mixed) < set(masked) and 80 < len(mixed) < 130
    assert sum(row.source == "large" for row in mixed) < 0.7 * len(mixed)
    decoded = decode_tokens(docs, recipe.load_default_vocabulary()).collect()
    assert {r.doc_id: r.decoded.decode() for r in decoded} == {
        r.doc_id: r.text for r in mixed
    }


def test_empty_corpus_returns_no_rows(spark, frame, tmp_path):
    frame(DOCS_SCHEMA, []).write.parquet(str(tmp_path / "documents.parquet"))
    write_labels(tmp_path, {})
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert (
        result_df.columns[-2:] == ["n_tokens", "token_ids"] and result_df.count() == 0
    )
