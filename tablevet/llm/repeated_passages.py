"""Deduplicate passages across documents using super-k-mer partitioning.

The *minimiser* of a word window is the minimum hash of its short n-grams. Identical windows share
a minimiser, as do most adjacent windows. A run of such windows, a *super-k-mer*, is therefore
shuffled to the minimiser's bucket as a single string that stores each word once instead of once
per window. Each bucket sorts its windows and compares them word by word.

Skew is mitigated in three ways, none of which changes the result. Identical super-k-mers within an
input slice are deduplicated map-side. Windows with a hot minimiser are partitioned by their own
hash instead. Buckets are processed in chunks, carrying over only potential first occurrences.

The more buckets a corpus needs, the smaller the payload a task sends to each. Payloads are
therefore compressed with a shared dictionary (``phrasebook``) of the corpus's common words.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set

from tablevet.functions.sql import to_aliased_columns
from tablevet.llm.arrays import (
    GOLDEN_RATIO_64,
    strings_to_buffers,
    lengths_to_offsets,
    find_runs,
    buffers_to_strings,
)
from tablevet.llm.batches import (
    Columns,
    select_id_and_text,
    map_groups,
    map_slices,
    stream_slices,
)
from tablevet.llm.groups import hash_uniform
from tablevet.llm.words import Words, window_hashes
from tablevet.sources.workspace import materialise_parquet

_MINIMIZER_LOAD_SCHEMA = "minimiser BIGINT, windows BIGINT, example BINARY"
_PAYLOAD_SCHEMA = "bucket BIGINT, places BINARY, words BINARY"

# Bytes a task buffers before flushing, so that payloads compress well even with many buckets.
_DISPATCH_BYTES = 48 << 20

# Partition planning samples every Nth window across the corpus.
_PLANNING_STRIDE = 251

# A hot minimiser must account for more than 1/N of all windows, which bounds the hot key list.
_MAX_HOT_KEY_PARTS = 1_000_000

# The compression dictionary is trained on about 1 MB of windows sampled across the corpus,
# regardless of corpus size. It affects only the compression ratio.
_COMPRESSION_DICT_BYTES = 128 << 10
_EXAMPLES_PER_SLICE = 128
_EXAMPLE_BYTES = 128
_MAX_EXAMPLES = 8192


def remove_repeated_passages(
    docs: DataFrame,
    window_words: int = 13,
    id_column: str = "doc_id",
    text_column: str = "text",
    minimiser_words: int = 3,
    bucket_windows: int = 400_000,
) -> DataFrame:
    """Remove every word covered by a window that also occurs in a document with a smaller id.

    Duplicates are detected on the original input by exact word comparison. Passages repeated only
    within one document are kept. A null text has no words. Rows that share an id count as one
    document: each produces an output row, with the same positions removed. Rows with a null id
    neither lose words nor cause removals elsewhere. Other columns are ignored, and an empty input
    returns an empty result.

    Args:
        minimiser_words: minimiser length. Shorter ones reduce shuffle size but increase skew.
        bucket_windows: approximate number of windows a task sorts at once.

    Returns:
        One row per input row with ``doc_id``, ``n_words``, ``n_removed`` and ``text``, the
        remaining words joined by single spaces.
    """
    if not 1 <= minimiser_words < window_words:
        raise ValueError("a minimiser has at least one word, and fewer than a window")
    texts_df = select_id_and_text(docs, id_column, text_column)
    keyed_df = texts_df.where("doc_id IS NOT NULL")
    plan = _plan_partitions(
        keyed_df, _PartitionPlan(window_words, minimiser_words, bucket_windows)
    )

    # Map-side deduplication depends on a slice's rows, so task retries must yield the same slices.
    sorted_df = keyed_df.sortWithinPartitions("doc_id")
    payloads_df = stream_slices(sorted_df, "text", plan.parcels, _PAYLOAD_SCHEMA)
    spans_df = map_groups(payloads_df, "bucket", plan.cuts, "doc_id BIGINT, cut BIGINT")
    doc_spans_df = spans_df.groupBy("doc_id").agg(collect_set("cut").alias("cuts"))
    schema = "doc_id BIGINT, n_words BIGINT, n_removed BIGINT, text STRING"
    return map_slices(
        texts_df.join(doc_spans_df, "doc_id", "left"), "text", _remove_spans, schema
    )


@dataclass(frozen=True)
class _PartitionPlan:
    """Assignment of windows to buckets, with the map and reduce sides of the shuffle.

    ``places`` arrays locate super-k-mers in three rows: document id, word offset and word count.
    """

    window_words: int
    minimiser_words: int
    bucket_windows: int
    buckets: int = 1
    hot_minimisers: np.ndarray = field(default_factory=lambda: np.empty(0, np.uint64))
    phrasebook: bytes = b""

    def minimiser_loads(self, batch: pa.RecordBatch) -> Columns:
        """Estimate the window count per minimiser, with a sample window for some minimisers."""
        words = Words.split(batch["text"])
        starts = words.window_starts(self.window_words)[::_PLANNING_STRIDE]
        windows = words.stretches(starts, np.full(len(starts), self.window_words))
        sampled_minimisers = self._minimisers(windows.hashes())[:: self.window_words]
        minimisers, first_indices, counts = np.unique(
            sampled_minimisers, return_index=True, return_counts=True
        )
        example_indices = pa.array(
            first_indices, mask=np.arange(len(first_indices)) >= _EXAMPLES_PER_SLICE
        )
        examples = pc.binary_slice(
            windows.joined().take(example_indices), 0, _EXAMPLE_BYTES
        )
        return [minimisers.view(np.int64), counts * _PLANNING_STRIDE, examples]

    def parcels(self, batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        """Yield compressed bucket payloads. Those with null ``words`` hold map-side duplicates."""
        buffer, buffered_bytes = [], 0
        for batch in batches:
            buckets, places, strings = self._super_kmers(batch)
            codes = strings.dictionary_encode().indices.to_numpy()
            min_doc_ids = np.full(len(codes), np.iinfo(np.int64).max)
            np.minimum.at(min_doc_ids, codes, places[0])
            is_duplicate = places[0] > min_doc_ids[codes]
            if is_duplicate.any():
                arbitrary_bucket = places[0, is_duplicate][0] % self.buckets
                yield [
                    [arbitrary_bucket],
                    [zstandard.compress(_to_byte_planes(places[:, is_duplicate]))],
                    [None],
                ]

            buffer.append(
                (
                    buckets[~is_duplicate],
                    places[:, ~is_duplicate],
                    strings.filter(~is_duplicate),
                )
            )
            buffered_bytes += strings.nbytes + places.nbytes
            if buffered_bytes >= _DISPATCH_BYTES:
                yield _serialize_payloads(*zip(*buffer, strict=True), self.phrasebook)
                buffer, buffered_bytes = [], 0
        if buffer:
            yield _serialize_payloads(*zip(*buffer, strict=True), self.phrasebook)

    def cuts(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        """Yield the removal spans found in one bucket."""
        buffer = []
        remaining_capacity = 2 * self.bucket_windows
        for places, data in _deserialize_payloads(batches, self.phrasebook):
            if data is None:
                yield _encode_removal_spans(*places)
                continue
            buffer.append((places, data))
            remaining_capacity -= (places[2] - self.window_words + 1).sum()
            if remaining_capacity < 0:
                chunk = _BucketChunk(buffer, self.window_words)
                yield chunk.cuts()
                buffer = [chunk.unbeaten()]
                remaining_capacity = max(
                    self.bucket_windows, np.count_nonzero(~chunk.beaten)
                )
        if buffer:
            yield _BucketChunk(buffer, self.window_words).cuts()

    def _minimisers(self, hashes: np.ndarray) -> np.ndarray:
        min_hashes = window_hashes(hashes, self.minimiser_words)
        covered = 1
        while step := min(
            covered, self.window_words - self.minimiser_words + 1 - covered
        ):
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            covered = covered + step
        return min_hashes

    def _super_kmers(
        self, batch: pa.RecordBatch
    ) -> tuple[np.ndarray, np.ndarray, pa.Array]:
        """Return the bucket, location and text of each super-k-mer in the batch."""
        words = Words.split(batch["text"])
        hashes = words.hashes()
        starts = words.window_starts(self.window_words)
        partition_keys = self._minimisers(hashes)[starts]
        if len(self.hot_minimisers):
            hot_indices = np.searchsorted(self.hot_minimisers, partition_keys)
            is_hot = (
                self.hot_minimisers.take(hot_indices, mode="clip") == partition_keys
            )
            partition_keys[is_hot] = window_hashes(hashes, self.window_words)[
                starts[is_hot]
            ]
        run_starts, run_lengths = find_runs(
            (partition_keys[1:] != partition_keys[:-1]) | (np.diff(starts) != 1),
            len(starts),
        )
        buckets = (
            (partition_keys[run_starts] * GOLDEN_RATIO_64 >> 16) % self.buckets
        ).view(np.int64)

        offsets = starts[run_starts]
        lengths = run_lengths + self.window_words - 1
        rows = np.searchsorted(words.firsts, offsets, "right") - 1
        places = np.stack(
            [batch["doc_id"].to_numpy()[rows], offsets - words.firsts[rows], lengths]
        )
        return buckets, places, words.stretches(offsets, lengths).joined()


class _BucketChunk:
    """A chunk of a bucket's super-k-mers. ``beaten`` flags windows seen in an earlier document."""

    def __init__(
        self, payloads: list[tuple[np.ndarray, np.ndarray]], width: int
    ) -> None:
        self.width = width
        self.places = np.concatenate([places for places, _ in payloads], axis=1)
        data = np.concatenate([data for _, data in payloads])
        self.words = Words.unpack(data, lengths_to_offsets(self.places[2]))
        self.starts = self.words.window_starts(width)
        self.owners = np.repeat(
            np.arange(self.places.shape[1]), self.places[2] - width + 1
        )

        codes = self.words.spaced.dictionary_encode().indices.to_numpy()
        candidates, run_starts, run_lengths = _group_equal_windows(
            codes, self.starts, width
        )
        doc_ids = self.places[0, self.owners[candidates]]
        self.beaten = np.zeros(len(self.starts), bool)
        self.beaten[candidates] = doc_ids > np.repeat(
            np.minimum.reduceat(doc_ids, run_starts), run_lengths
        )

    def cuts(self) -> Columns:
        starts = self.starts[self.beaten]
        kmer_indices = self.owners[self.beaten]
        run_starts, run_lengths = find_runs(np.diff(starts) != 1, len(starts))
        doc_ids, kmer_offsets, _ = self.places[:, kmer_indices[run_starts]]
        relative_offsets = (
            starts[run_starts] - self.words.firsts[kmer_indices[run_starts]]
        )
        return _encode_removal_spans(
            doc_ids, kmer_offsets + relative_offsets, run_lengths + self.width - 1
        )

    def unbeaten(self) -> tuple[np.ndarray, np.ndarray]:
        """Return a payload of the super-k-mers containing a window's first occurrence so far."""
        kmer_indices = np.unique(self.owners[~self.beaten])
        places, unique_indices = np.unique(
            self.places[:, kmer_indices], return_index=True, axis=1
        )
        words = self.words.stretches(
            self.words.firsts[kmer_indices[unique_indices]], places[2]
        )
        return places, strings_to_buffers(words.spaced)[0]


def _group_equal_windows(
    codes: np.ndarray, starts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sorted duplicate candidates, and the start and length of each run of equal windows.

    Sorting by hash only groups candidates. Words are compared directly to handle hash collisions.
    """
    salts = np.random.default_rng(0).integers(0, 1 << 64, codes.max() + 1, np.uint64)
    hashes = window_hashes(salts[codes], width)[starts]
    order = np.argsort(hashes)
    same_hash = np.diff(hashes[order]) == 0
    order = order[np.append(same_hash, False) | np.append(False, same_hash)]

    window_codes = sliding_window_view(codes, width)[starts[order]]
    is_boundary = (window_codes[1:] != window_codes[:-1]).any(axis=1)
    if (is_boundary & (np.diff(hashes[order]) == 0)).any():
        lex_order = np.lexsort(window_codes.T)
        order = order[lex_order]
        window_codes = window_codes[lex_order]
        is_boundary = (window_codes[1:] != window_codes[:-1]).any(axis=1)
    return order, *find_runs(is_boundary, len(order))


def _plan_partitions(texts_df: DataFrame, plan: _PartitionPlan) -> _PartitionPlan:
    """Return the plan with the corpus's bucket count, hot minimisers and compression dictionary."""
    by_minimiser = map_slices(
        texts_df, "text", plan.minimiser_loads, _MINIMIZER_LOAD_SCHEMA
    ).groupBy("minimiser")
    stats_df = materialise_parquet(
        by_minimiser.agg(
            *to_aliased_columns(windows="sum(windows)", example="min(example)")
        )
    )
    total_windows = stats_df.select(F.sum("windows")).first()[0] or 0
    shuffle_partitions = int(
        texts_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    n_buckets = max(
        math.ceil(total_windows / plan.bucket_windows), 2 * shuffle_partitions
    )
    hot_keys = stats_df.where(
        col("windows") > total_windows / min(2 * n_buckets, _MAX_HOT_KEY_PARTS)
    ).toArrow()
    minimisers = np.sort(hot_keys["minimiser"].to_numpy().view(np.uint64))
    return replace(
        plan,
        buckets=n_buckets,
        hot_minimisers=minimisers,
        phrasebook=_train_compression_dict(stats_df),
    )


def _train_compression_dict(stats_df: DataFrame) -> bytes:
    """Train a Zstandard dictionary, or return empty bytes if the corpus has too few windows."""
    examples_df = stats_df.where("example IS NOT NULL")
    sampled_df = examples_df.where(
        hash_uniform(0, "minimiser") * examples_df.count() < _MAX_EXAMPLES
    )
    examples = sorted(sampled_df.select("example").toArrow()["example"].to_pylist())
    try:
        return zstandard.train_dictionary(
            _COMPRESSION_DICT_BYTES, examples, k=64, d=6
        ).as_bytes()
    except zstandard.ZstdError:
        return b""


def _serialize_payloads(
    buckets: Sequence[np.ndarray],
    places: Sequence[np.ndarray],
    strings: Sequence[pa.Array],
    phrasebook: bytes,
) -> Columns:
    """Serialize buffered super-k-mers into one compressed payload per destination bucket."""
    order = np.argsort(np.concatenate(buckets), kind="stable")
    buckets, places = (
        np.concatenate(buckets)[order],
        np.concatenate(places, axis=1)[:, order],
    )
    data, offsets = strings_to_buffers(pa.concat_arrays(strings).take(order))
    run_starts, run_lengths = find_runs(buckets[1:] != buckets[:-1], len(buckets))
    spans = list(zip(run_starts, run_starts + run_lengths, strict=True))
    location_compressor = zstandard.ZstdCompressor(2)
    word_compressor = zstandard.ZstdCompressor(
        2, _load_compression_dict(phrasebook), write_dict_id=False
    )
    return [
        buckets[run_starts],
        [
            location_compressor.compress(_to_byte_planes(places[:, start:end]))
            for start, end in spans
        ],
        [
            word_compressor.compress(data[offsets[start] : offsets[end]])
            for start, end in spans
        ],
    ]


def _deserialize_payloads(
    batches: Iterator[pa.RecordBatch], phrasebook: bytes = b""
) -> Iterator[tuple[np.ndarray, np.ndarray | None]]:
    location_decompressor = zstandard.ZstdDecompressor()
    decompress_words = zstandard.ZstdDecompressor(
        _load_compression_dict(phrasebook)
    ).decompress
    for batch in batches:
        for places, words in zip(batch["places"], batch["words"], strict=True):
            planes = np.frombuffer(
                location_decompressor.decompress(places.as_buffer()), np.uint8
            )
            yield (
                planes.reshape(3 * 8, -1).T.copy().view(np.int64).T,
                (
                    np.frombuffer(decompress_words(words.as_buffer()), np.uint8)
                    if words.is_valid
                    else None
                ),
            )


def _load_compression_dict(phrasebook: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(phrasebook) if phrasebook else None


def _to_byte_planes(places: np.ndarray) -> bytes:
    """Transpose locations into byte planes, so that unused bytes form long, compressible runs."""
    return places.T.copy().view(np.uint8).T.tobytes()


def _encode_removal_spans(
    documents: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> Columns:
    """Pack each span into an int64: word offset in the high 32 bits, word count in the low 32."""
    return [documents, starts << 32 | lengths]


def _remove_spans(batch: pa.RecordBatch) -> Columns:
    words = Words.split(batch["text"])
    rows = np.repeat(
        np.arange(len(batch)), batch["cuts"].value_lengths().fill_null(0).to_numpy()
    )
    starts, lengths = np.divmod(batch["cuts"].flatten().to_numpy(), 1 << 32)

    def count_boundaries(positions: np.ndarray) -> np.ndarray:
        clamped = np.minimum(words.firsts[rows] + positions, words.firsts[rows + 1])
        return np.bincount(clamped, minlength=len(words.spaced) + 1)

    keep_mask = (
        np.cumsum(count_boundaries(starts) - count_boundaries(starts + lengths))[:-1]
        == 0
    )
    kept_offsets = lengths_to_offsets(keep_mask)[words.firsts]
    data, byte_offsets = strings_to_buffers(words.spaced.filter(keep_mask))
    text_offsets = byte_offsets[kept_offsets]
    has_words = np.diff(kept_offsets) > 0
    trimmed = np.delete(data, text_offsets[1:][has_words] - 1)
    text = buffers_to_strings(
        trimmed, text_offsets - lengths_to_offsets(has_words)
    ).view(pa.large_string())
    return [batch["doc_id"], words.counts, words.counts - np.diff(kept_offsets), text]
