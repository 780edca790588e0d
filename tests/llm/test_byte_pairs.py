"""Tests that BPE token IDs match tiktoken and decode back to the original text."""

import base64
import hashlib
import os
import unicodedata
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tablevet.llm import jobs, recipe
from tablevet.llm.byte_pairs import (
    SPLIT_PATTERN,
    Vocabulary,
    decode_tokens,
    encode_texts,
)
from tests.llm.support import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_clashing_columns_intact,
    with_ids,
    with_clashing_columns,
)
from tests.support import assert_rows, read_table_rows

SINGLE_BYTES = {bytes([byte]): byte for byte in range(256)}


def make_reference_encoder(ranks):
    encoding = tiktoken.Encoding(
        "", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


def encoded(vocabulary, texts):
    ids, offsets = vocabulary.encode(pa.array(texts, pa.string()))
    return [
        ids[start:end].tolist()
        for start, end in zip(offsets, offsets[1:], strict=False)
    ]


@pytest.fixture(scope="module")
def vocabulary():
    return recipe.load_default_vocabulary()


@pytest.fixture(scope="module")
def expected():
    lines = (
        (Path(os.environ["TOKENIZER_DIR"]) / recipe.VOCABULARY_FILE)
        .read_bytes()
        .splitlines()
    )
    return make_reference_encoder(
        {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    )


@settings(deadline=None, max_examples=200)
@given(st.lists(st.text("ab 'stl1.!\n\t\r\x1c\x85 　é日🙂", max_size=40), max_size=6))
def test_matches_tiktoken_on_mixed_whitespace_letters_and_punctuation(
    vocabulary, expected, texts
):
    assert encoded(vocabulary, texts) == list(map(expected, texts))


def test_matches_tiktoken_on_assigned_unicode_characters(vocabulary, expected):
    characters = map(chr, range(0xF0001))
    texts = [
        f"{c}'s  {c}" for c in characters if unicodedata.category(c) not in ("Cn", "Cs")
    ]
    actual = encoded(vocabulary, texts)
    assert [
        text for text, ids in zip(texts, actual, strict=True) if ids != expected(text)
    ] == []


def test_matches_tiktoken_at_piece_length_boundaries(vocabulary, expected):
    rng = Random(0)
    lengths = [*range(1, 70), 127, 128, 129, 511, 512, 513, 5000]
    texts = [
        "".join(rng.choices(alphabet, k=n))
        for n in lengths
        for alphabet in ("a", "aeinst")
    ]
    texts += [" " * 700 + "x", "<|endoftext|>"]
    assert encoded(vocabulary, texts) == list(map(expected, texts))


@settings(deadline=None, max_examples=60)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True),
    st.text("ab", max_size=30),
)
def test_matches_tiktoken_with_arbitrary_merge_ranks(tokens, text):
    ranks = SINGLE_BYTES | {token.encode(): 256 + i for i, token in enumerate(tokens)}
    texts = [text, text * 40, *tokens]
    assert encoded(Vocabulary(ranks), texts) == list(
        map(make_reference_encoder(ranks), texts)
    )


@pytest.mark.parametrize("packed", [False, True])
def test_round_trips_edge_case_rows(frame, vocabulary, expected, packed):
    rows = [*with_ids(EDGE_CASE_TEXTS), (3, "one"), (None, "no id")]
    docs_df = with_clashing_columns(frame(DOCS_SCHEMA, rows), "token_ids", "decoded")
    actual = decode_tokens(
        encode_texts(docs_df, vocabulary, packed=packed), vocabulary
    ).collect()
    assert_clashing_columns_intact(actual)
    assert [(row.doc_id, row.n_tokens, row.decoded) for row in actual] == [
        (doc_id, len(expected(text or "")), (text or "").encode())
        for doc_id, text in rows
    ]


def test_null_token_ids_decode_to_empty_bytes(frame):
    tokens_df = frame("token_ids ARRAY<INT>", [(None,), ([],), ([97, None, 195],)])
    assert_rows(
        decode_tokens(tokens_df, Vocabulary(SINGLE_BYTES)),
        [(b"",), (b"",), (b"a\xc3",)],
    )


def test_empty_input_returns_no_rows(frame, vocabulary):
    assert_rows(
        decode_tokens(encode_texts(frame(DOCS_SCHEMA, []), vocabulary), vocabulary), []
    )


def test_round_trip_job_matches_tiktoken_on_sample_data(spark, data_root, expected):
    expected_rows = []
    for doc in read_table_rows(data_root / "sf0.01", "documents"):
        ids = np.array(expected(doc["text"]), "<u4")
        digests = [
            hashlib.sha256(data).hexdigest() for data in (ids, doc["text"].encode())
        ]
        expected_rows.append((doc["doc_id"], len(ids), *digests))
    assert_rows(jobs.token_round_trip(spark, str(data_root / "sf0.01")), expected_rows)
