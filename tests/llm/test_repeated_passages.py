"""Tests that passage deduplication matches a reference that indexes every word window."""

from dataclasses import replace
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tablevet.llm import repeated_passages
from tablevet.llm.repeated_passages import (
    _PartitionPlan,
    _plan_partitions,
    remove_repeated_passages,
)
from tests.llm.support import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    with_ids,
    generate_words,
    with_clashing_columns,
    split_words,
)
from tests.support import assert_rows


def removed_positions(rows, width):
    windows = [
        (tuple(words[pos : pos + width]), doc_id, pos)
        for doc_id, words in ((doc_id, split_words(text)) for doc_id, text in rows)
        for pos in range(len(words) - width + 1)
    ]
    min_doc_ids = {
        window: doc_id for window, doc_id, _ in sorted(windows, key=lambda w: -w[1])
    }
    repeated = [
        (doc_id, pos) for window, doc_id, pos in windows if min_doc_ids[window] < doc_id
    ]
    return {
        (doc_id, pos + offset) for doc_id, pos in repeated for offset in range(width)
    }


def reference_deduplicate_passages(rows):
    removed, result = removed_positions(rows, 13), []
    for doc_id, text in rows:
        words = split_words(text)
        retained = [
            word for pos, word in enumerate(words) if (doc_id, pos) not in removed
        ]
        result.append(
            (doc_id, len(words), len(words) - len(retained), " ".join(retained))
        )
    return result


def simulate_removed_positions(plan, rows):
    """Simulate the map and reduce tasks with one batch per row and return the removed positions."""
    buckets = {}
    for doc_id, text in rows:
        batch = pa.record_batch({"doc_id": [doc_id], "text": [text]})
        (payloads,) = plan.parcels([batch])
        for bucket, positions, words in zip(*payloads, strict=True):
            payload = pa.record_batch(
                {"places": [positions], "words": pa.array([words], pa.binary())}
            )
            buckets.setdefault(bucket, []).append(payload)
    return {
        (doc_id, (span >> 32) + offset)
        for payloads in buckets.values()
        for doc_ids, spans in plan.cuts(iter(payloads))
        for doc_id, span in zip(doc_ids.tolist(), spans.tolist(), strict=True)
        for offset in range(span % (1 << 32))
    }


def test_window_boundaries_and_edge_cases(frame):
    shared = generate_words(1, 40)
    texts = [
        " ".join(shared),
        " ".join(["twelve", *shared[:12], "stay"]),
        "\n".join(["thirteen", *shared[5:18], "go"]),
        " ".join(shared).upper(),
        " ".join(generate_words(2, 20) * 3),
        " ".join(shared[:7]),
        " ".join(shared[7:14]),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    rows = with_ids(texts, -2)
    rows += rows[:3]
    expected = reference_deduplicate_passages(rows)
    assert [row[2] for row in expected[:7]] == [0, 0, 13, 0, 0, 0, 0]
    docs = with_clashing_columns(
        frame(DOCS_SCHEMA, [*rows, (None, texts[0])]), "n_words"
    )
    assert_rows(remove_repeated_passages(docs), [*expected, (None, 40, 0, texts[0])])


@pytest.mark.parametrize("bucket_windows", [300, 400_000])
def test_matches_reference_with_hot_minimisers(frame, bucket_windows):
    passage = generate_words(3, 60)
    line = generate_words(4, 12)
    rng = Random(0)
    texts = [
        " ".join(
            [
                *rng.choice([passage, line, []]),
                *generate_words(i, rng.randrange(40), 30),
            ]
        )
        for i in range(600)
    ]
    rows = list(zip(rng.sample(range(10**12), 600), texts, strict=True))
    docs = frame(DOCS_SCHEMA, rows).repartition(7)
    assert (
        len(
            _plan_partitions(docs, _PartitionPlan(13, 3, bucket_windows)).hot_minimisers
        )
        >= 2
    )
    assert_rows(
        remove_repeated_passages(docs, bucket_windows=bucket_windows),
        reference_deduplicate_passages(rows),
    )


def test_empty_input_returns_no_rows(frame):
    assert_rows(remove_repeated_passages(frame(DOCS_SCHEMA, [])), [])


@settings(deadline=None)
@given(
    st.lists(st.text("ab \n", max_size=60), max_size=8), st.randoms(), st.integers(2, 5)
)
def test_reading_buckets_in_small_chunks_matches_reference(texts, random, width):
    rows = list(zip(random.sample(range(99), len(texts)), texts, strict=True))
    plan = _PartitionPlan(width, 1, bucket_windows=2, buckets=3)
    assert simulate_removed_positions(plan, rows) == removed_positions(rows, width)


def test_task_emits_payloads_in_bounded_batches(monkeypatch):
    monkeypatch.setattr(repeated_passages, "_DISPATCH_BYTES", 50_000)
    texts = [" ".join(generate_words(i, 1000)) for i in range(10)]
    input_batches = [
        pa.record_batch({"doc_id": [i], "text": [text]}) for i, text in enumerate(texts)
    ]
    output_batches = list(_PartitionPlan(13, 3, 1000, 2).parcels(input_batches))
    payloads = [
        pa.record_batch({"places": positions, "words": words})
        for _, positions, words in output_batches
    ]
    n_windows = sum(
        (positions[2] - 12).sum()
        for positions, _ in repeated_passages._deserialize_payloads(payloads)
    )
    assert len(output_batches) == 4 and n_windows == 10 * 988


def test_compression_dictionary_shrinks_small_payloads_without_changing_result(frame):
    texts = [
        " ".join(f"{word}suffix" for word in generate_words(i % 90, 600, 300))
        for i in range(100)
    ]
    rows = with_ids(texts)
    plan = replace(
        _plan_partitions(frame(DOCS_SCHEMA, rows), _PartitionPlan(13, 3, 1000)),
        buckets=1000,
    )

    def get_payload_size(plan):
        *_, (_, _, words) = plan.parcels(
            [pa.record_batch({"doc_id": [0], "text": texts[:1]})]
        )
        return sum(map(len, words))

    assert get_payload_size(plan) < 0.9 * get_payload_size(
        replace(plan, phrasebook=b"")
    )
    assert (
        simulate_removed_positions(plan, rows[::5])
        == removed_positions(rows[::5], 13)
        != set()
    )


def test_hash_collisions_do_not_change_the_result(monkeypatch):
    original_hashes = repeated_passages.window_hashes
    monkeypatch.setattr(
        repeated_passages, "window_hashes", lambda *args: original_hashes(*args) >> 62
    )
    rows = with_ids(" ".join(generate_words(seed, 50, 4)) for seed in range(8))
    assert simulate_removed_positions(
        _PartitionPlan(5, 2, 1000, 2), rows
    ) == removed_positions(rows, 5)
