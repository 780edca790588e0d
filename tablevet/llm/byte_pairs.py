"""Byte-level BPE encoding and decoding with a given vocabulary of ranks.

The pieces in a batch of texts are deduplicated and bucketed by length into padded matrices. Each
pass over a matrix merges the leftmost lowest-rank pair in every row, drops finished rows and
shrinks the matrix by one column.
"""

import base64
import heapq
from collections.abc import Callable, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from tablevet.llm.arrays import (
    GOLDEN_RATIO_64,
    strings_to_buffers,
    lengths_to_offsets,
    concat_ranges,
    buffers_to_strings,
)
from tablevet.llm.batches import Columns, derive_columns, decode_strings

# Pre-tokenization pattern for GPT-2-style rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Sentinel used as row padding and as the rank of an unmergeable pair.
_NO_TOKEN = np.iinfo(np.int32).max

# Merging a row is quadratic in its length. The rare longer pieces use an equivalent heap merge.
_MATRIX_WIDTHS = np.array([4, 6, 8, 10, 12, 16, 24, 32, 64, 128, 256, 512])


class Vocabulary:
    """A BPE vocabulary and its pre-tokenization pattern. A token's rank is also its id.

    The pattern must end a piece wherever a space follows a visible ASCII character, as standard
    patterns do. Texts are split there first, so the pattern runs only once per distinct word.
    Letters and digits are defined by the ``regex`` package, so a library with older Unicode data
    may split recently added characters differently.
    """

    def __init__(
        self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            map(tokens_by_rank.get, range(max(tokens_by_rank) + 1)), pa.large_binary()
        )
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._pairs = _PairRankTable(ranks)
        self._pattern = regex.compile(pattern)

    @classmethod
    def read(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> "Vocabulary":
        """Load a local ``.tiktoken`` file with one base64 token and its rank per line."""
        lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts into a flat array of token ids and per-text offsets."""
        data, offsets = strings_to_buffers(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = (
            (data[1:] == ord(" ")) & (data[:-1] >= ord("!")) & (data[:-1] <= ord("~"))
        )
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        ids, token_offsets = _encode_deduplicated(
            self._encode_words, buffers_to_strings(data, word_offsets)
        )
        return ids, token_offsets[np.searchsorted(word_offsets, offsets)]

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode each sequence of token ids to bytes."""
        data, byte_offsets = strings_to_buffers(self._tokens.take(ids))
        return buffers_to_strings(data, byte_offsets[offsets])

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        pieces, piece_offsets = [], [0]
        for word in decode_strings(words):
            pieces += self._pattern.findall(word)
            piece_offsets.append(len(pieces))
        ids, token_offsets = _encode_deduplicated(
            self._encode_pieces, pa.array(pieces, pa.large_binary())
        )
        return ids, token_offsets[piece_offsets]

    def _encode_pieces(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = strings_to_buffers(pieces)
        starts, lengths = offsets[:-1], np.diff(offsets)
        unmerged = self._byte_ids[data]
        # A piece never has more tokens than bytes, so its tokens fit in its original byte range.
        merged = np.full(len(data), _NO_TOKEN, np.int32)
        merged[starts] = (
            pc.index_in(pieces, self._tokens).fill_null(_NO_TOKEN).to_numpy()
        )
        buckets = np.where(
            merged[starts] == _NO_TOKEN, np.searchsorted(_MATRIX_WIDTHS, lengths), -1
        )

        for bucket, width in enumerate(_MATRIX_WIDTHS):
            rows = np.flatnonzero(buckets == bucket)
            positions = concat_ranges(starts[rows], lengths[rows])
            valid_mask = np.arange(width + 1) < lengths[rows, None]
            matrix = np.full(valid_mask.shape, _NO_TOKEN, np.int32)
            matrix[valid_mask] = unmerged[positions]
            merged[positions] = _merge_rows(matrix, self._pairs)[valid_mask]
        for row in np.flatnonzero(buckets == len(_MATRIX_WIDTHS)):
            positions = slice(offsets[row], offsets[row + 1])
            merged[positions] = _merge_long_row(unmerged[positions], self._pairs)

        is_token = merged != _NO_TOKEN
        return merged[is_token], lengths_to_offsets(is_token)[offsets]


def encode_texts(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text_column: str = "text",
    packed: bool = False,
) -> DataFrame:
    """Replace the text column with ``n_tokens`` and ``token_ids``, without truncation.

    There are no special tokens, and null or empty text yields no tokens. Rows are encoded
    independently, including duplicates. Other columns are passed through unless their name
    collides with a new column.

    Args:
        packed: return the ids as binary (little-endian uint32) instead of as an array.
    """

    def encode(texts: pa.Array) -> Columns:
        ids, offsets = vocabulary.encode(texts)
        if packed:
            return [
                np.diff(offsets),
                buffers_to_strings(ids.astype("<u4"), 4 * offsets),
            ]
        return [np.diff(offsets), pa.ListArray.from_arrays(offsets, ids)]

    schema = f"n_tokens BIGINT, token_ids {'BINARY' if packed else 'ARRAY<INT>'}"
    return derive_columns(docs, text_column, encode, schema)


def decode_tokens(
    encoded_df: DataFrame, vocabulary: Vocabulary, ids_column: str = "token_ids"
) -> DataFrame:
    """Replace the token ids column, packed or not, with a binary ``decoded`` column.

    The output is binary because a partial sequence may end mid-character. Null sequences and null
    ids decode to empty bytes, and an out-of-range id raises an error.
    """

    def decode(sequences: pa.Array) -> Columns:
        if pa.types.is_list(sequences.type):
            offsets = lengths_to_offsets(
                sequences.value_lengths().fill_null(0).to_numpy()
            )
            return [vocabulary.decode(sequences.flatten(), offsets)]
        data, offsets = strings_to_buffers(sequences)
        return [vocabulary.decode(data.view("<u4"), offsets // 4)]

    return derive_columns(encoded_df, ids_column, decode, "decoded BINARY")


class _PairRankTable:
    """A linear-probing hash table that maps a token pair to the rank of the merged token."""

    _FREE = np.iinfo(np.uint64).max

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        pairs = [
            (ranks[token[:split]], ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        left, right, merged = np.array(pairs, np.int32).reshape(-1, 3).T
        bits = (3 * len(pairs) + 1).bit_length()
        self._shift = 64 - bits
        self._last = (1 << bits) - 1
        self._keys = np.full(1 << bits, self._FREE, np.uint64)
        self._ranks = np.full(1 << bits, _NO_TOKEN, np.int32)

        keys, slots = self._hashed(left, right)
        while len(keys):
            is_free = self._keys[slots] == self._FREE
            self._keys[slots[is_free]] = keys[is_free]
            inserted = self._keys[slots] == keys
            self._ranks[slots[inserted]] = merged[inserted]
            keys = keys[~inserted]
            merged = merged[~inserted]
            slots = (slots[~inserted] + 1) & self._last

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys, slots = self._hashed(left, right)
        pending = np.arange(len(keys))
        while len(pending):
            stored_keys = self._keys[slots[pending]]
            pending = pending[
                (stored_keys != keys[pending]) & (stored_keys != self._FREE)
            ]
            slots[pending] = (slots[pending] + 1) & self._last
        return self._ranks[slots]

    def rank(self, left: int, right: int) -> int:
        key = left << 32 | right
        slot = (key * int(GOLDEN_RATIO_64) >> self._shift) & self._last
        while self._keys.item(slot) not in (key, self._FREE):
            slot = (slot + 1) & self._last
        return self._ranks.item(slot)

    def _hashed(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        keys = left.astype(np.uint64) << 32 | right.astype(np.uint64)
        return keys, (keys * GOLDEN_RATIO_64 >> self._shift).view(np.int64)


def _encode_deduplicated(
    encode: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]], strings: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids and offsets of all strings, encoding each distinct string only once."""
    dict_array = strings.dictionary_encode()
    ids, offsets = encode(dict_array.dictionary)
    indices = dict_array.indices.to_numpy()
    counts = np.diff(offsets)[indices]
    return ids[concat_ranges(offsets[indices], counts)], lengths_to_offsets(counts)


def _merge_rows(ids: np.ndarray, pairs: _PairRankTable) -> np.ndarray:
    """Apply BPE merges to each row until none remain. The last column must be all padding."""
    result = np.full(ids.shape, _NO_TOKEN, np.int32)
    active_rows = np.arange(len(ids))
    ranks = result.copy()
    has_next = ids[:, 1:] != _NO_TOKEN
    ranks[:, :-1][has_next] = pairs.ranks(ids[:, :-1][has_next], ids[:, 1:][has_next])
    while len(active_rows):
        width, pos = ids.shape[1], ranks.argmin(axis=1)
        merged_ids = ranks[np.arange(len(pos)), pos]
        can_merge = merged_ids != _NO_TOKEN
        result[active_rows[~can_merge], :width] = ids[~can_merge]

        keep_mask = can_merge[:, None] & (np.arange(width) != pos[:, None] + 1)
        ids = ids[keep_mask].reshape(-1, width - 1)
        ranks = ranks[keep_mask].reshape(-1, width - 1)
        active_rows = active_rows[can_merge]
        pos = pos[can_merge]
        merged_ids = merged_ids[can_merge]
        rows = np.arange(len(pos))
        ids[rows, pos] = merged_ids
        ranks[rows, pos] = pairs.ranks(merged_ids, ids[rows, pos + 1])
        ranks[rows, pos - 1] = pairs.ranks(ids[rows, pos - 1], merged_ids)
    return result


def _merge_long_row(row: np.ndarray, pairs: _PairRankTable) -> list[int]:
    """Apply BPE merges in O(n log n) using a heap. Tokens keep their positions; gaps are padded."""
    ids = [*row.tolist(), _NO_TOKEN]
    prev_pos = list(range(-1, len(row)))
    next_pos = list(range(1, len(row) + 2))
    ranks = [*pairs.ranks(row[:-1], row[1:]).tolist(), _NO_TOKEN, _NO_TOKEN]
    heap = sorted(
        rank << 32 | pos for pos, rank in enumerate(ranks) if rank != _NO_TOKEN
    )
    while heap:
        merged_id, pos = divmod(heapq.heappop(heap), 1 << 32)
        if ranks[pos] != merged_id:
            continue
        removed_pos = next_pos[pos]
        ids[pos], ids[removed_pos], ranks[removed_pos] = merged_id, _NO_TOKEN, _NO_TOKEN
        next_pos[pos], prev_pos[next_pos[removed_pos]] = next_pos[removed_pos], pos
        for left, right in ((prev_pos[pos], pos), (pos, next_pos[pos])):
            ranks[left] = pairs.rank(ids[left], ids[right])
            if ranks[left] != _NO_TOKEN:
                heapq.heappush(heap, ranks[left] << 32 | left)
    return ids[:-1]
