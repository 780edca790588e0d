"""Split text into words on ASCII whitespace (space, tab, LF, vertical tab, form feed and CR)."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_count

from tablevet.llm.arrays import (
    GOLDEN_RATIO_64,
    strings_to_buffers,
    lengths_to_offsets,
    concat_ranges,
    buffers_to_strings,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SPACE_BYTE = 0x20


def word_count(text: Column) -> Column:
    """Return the number of words in a text, or 0 for null."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("long")


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, stored as a flat array with offsets.

    Attributes:
        spaced: all words in order, each followed by one space.
        firsts: word offsets. Text i spans ``firsts[i]`` to ``firsts[i + 1]``, end exclusive.
    """

    spaced: pa.Array
    firsts: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> "Words":
        """Split each text into words. A null text has no words."""
        data, offsets = strings_to_buffers(texts)
        data = np.insert(data, offsets[1:], SPACE_BYTE)
        in_word = (data != SPACE_BYTE) & ((data < 0x09) | (data > 0x0D))
        ends = np.flatnonzero(in_word[:-1] & ~in_word[1:]) + 1
        data[ends], in_word[ends] = SPACE_BYTE, True
        word_offsets = np.searchsorted(ends, offsets + np.arange(len(offsets)))
        return cls.unpack(data[in_word], word_offsets)

    @classmethod
    def unpack(cls, data: np.ndarray, word_offsets: np.ndarray) -> "Words":
        """Parse a byte buffer in which each word is already followed by exactly one space."""
        byte_offsets = np.concatenate([[0], np.flatnonzero(data == SPACE_BYTE) + 1])
        return cls(buffers_to_strings(data, byte_offsets), word_offsets)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.firsts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, deterministic across tasks."""
        encoded = self.spaced.dictionary_encode()
        vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
        )
        return hashes[encoded.indices.to_numpy()]

    def stretches(self, starts: np.ndarray, lengths: np.ndarray) -> "Words":
        """Extract the word spans with the given starts and lengths, each as a separate text."""
        return Words(
            self.spaced.take(concat_ranges(starts, lengths)),
            lengths_to_offsets(lengths),
        )

    def joined(self) -> pa.Array:
        """Return each text as bytes, with one space after every word."""
        data, byte_offsets = strings_to_buffers(self.spaced)
        return buffers_to_strings(data, byte_offsets[self.firsts])

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every ``width``-word window that lies within one text."""
        return concat_ranges(self.firsts[:-1], np.maximum(self.counts - width + 1, 0))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return a polynomial hash of each sliding window of ``width`` hashes, indexed by its start."""
    n_windows = max(len(hashes) - width + 1, 0)
    combined = hashes[:n_windows].copy()
    for offset in range(1, width):
        combined *= GOLDEN_RATIO_64
        combined += hashes[offset : offset + n_windows]
    return combined
