"""Shingling, MinHash signatures and similarity clustering of a bounded number of shingle sets."""

import math
from collections.abc import Iterator, Sequence
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tablevet.llm.arrays import lengths_to_offsets
from tablevet.llm.words import Words, window_hashes

_SHINGLE_BATCH_SIZE = 256


class MinHasher:
    """MinHash signatures and LSH band parameters for a given Jaccard similarity threshold.

    Args:
        percent: minimum Jaccard similarity for two sets to match, as a percentage.
        shingle_words: number of words per shingle.
        n_hashes: number of hash values per signature.
        miss_rate: maximum false negative rate for a pair exactly at the threshold, applied
            separately to LSH banding and to the signature filter. Bands use as many rows as this
            allows.
    """

    def __init__(
        self,
        percent: int = 80,
        shingle_words: int = 5,
        n_hashes: int = 256,
        miss_rate: float = 1e-5,
        seed: int = 0,
    ) -> None:
        if not 0 < percent <= 100 or shingle_words < 1:
            raise ValueError(
                "percent lies in (0, 100], and a shingle has at least one word"
            )
        self.percent = percent
        self.shingle_words = shingle_words
        self.n_hashes = n_hashes
        self.band_rows = _max_rows_per_band(percent / 100, n_hashes, miss_rate)
        self.bands = n_hashes // self.band_rows
        self.least_agreement = _min_matching_hashes(percent / 100, n_hashes, miss_rate)
        rng = np.random.default_rng(seed)
        self._factors, self._terms = rng.integers(0, 1 << 64, (2, n_hashes), np.uint64)

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted 64-bit hashes of each text's distinct shingles."""
        words = Words.split(pc.ascii_lower(texts))
        hashes, width = words.hashes(), self.shingle_words
        shingles = window_hashes(hashes, width)
        sets = []
        for start, end in pairwise(words.firsts.tolist()):
            if end - start < width:
                sets.append(window_hashes(hashes[start:end], max(end - start, 1)))
            else:
                sorted_hashes = np.sort(shingles[start : end - width + 1])
                sets.append(
                    sorted_hashes[
                        np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])
                    ]
                )
        return sets

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return the low 16 bits of the minimum under each multiply-add-shift universal hash."""
        keys = (shingles >> np.uint64(32))[:, None]
        min_hashes = np.full(self.n_hashes, np.iinfo(np.uint64).max, np.uint64)
        for start in range(0, len(keys), _SHINGLE_BATCH_SIZE):
            hashed = keys[start : start + _SHINGLE_BATCH_SIZE] * self._factors
            hashed += self._terms
            np.minimum(min_hashes, hashed.min(axis=0), out=min_hashes)
        return (min_hashes >> np.uint64(32)).astype("<u2")

    def spanning_links(
        self, sets: Sequence[np.ndarray], signatures: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield ``(index, root index)`` edges for the connected components of similar sets.

        Sets must be non-empty, and each component's root is its lowest index. The traversal only
        compares against unvisited sets, so sets that are already connected are never compared, and
        n near-duplicates take n comparisons.
        """
        sizes = np.array([len(shingles) for shingles in sets])
        unique_shingles, codes = np.unique(np.concatenate(sets), return_inverse=True)
        encoded_sets = np.split(codes, lengths_to_offsets(sizes)[1:-1])
        in_current_set = np.zeros(len(unique_shingles), bool)

        def meets_jaccard_threshold(node: int, others: np.ndarray) -> np.ndarray:
            in_current_set[encoded_sets[node]] = True
            hits = in_current_set[
                np.concatenate([encoded_sets[other] for other in others])
            ]
            in_current_set[encoded_sets[node]] = False
            overlap = np.add.reduceat(
                hits, lengths_to_offsets(sizes[others])[:-1], dtype=np.int64
            )
            return 100 * overlap >= self.percent * (
                sizes[node] + sizes[others] - overlap
            )

        unvisited = np.arange(len(sets))
        while len(unvisited) > 1:
            root, unvisited = unvisited[0], unvisited[1:]
            frontier = [root]
            while frontier and len(unvisited):
                node = frontier.pop()
                n_matches = (signatures[unvisited] == signatures[node]).sum(
                    axis=1, dtype=np.int32
                )
                linked = n_matches >= self.least_agreement
                if linked.any():
                    linked[linked.nonzero()] = meets_jaccard_threshold(
                        node, unvisited[linked]
                    )
                    frontier.extend(unvisited[linked])
                    yield from ((neighbour, root) for neighbour in unvisited[linked])
                    unvisited = unvisited[~linked]


def _max_rows_per_band(similarity: float, n_hashes: int, miss_rate: float) -> int:
    for rows in range(n_hashes, 0, -1):
        if (1 - similarity**rows) ** (n_hashes // rows) <= miss_rate:
            return rows
    raise ValueError(f"{n_hashes} hashes are too few for a miss rate of {miss_rate}")


def _min_matching_hashes(similarity: float, n_hashes: int, miss_rate: float) -> int:
    """Return the required number of matching hashes: the binomial quantile at ``miss_rate``."""
    if similarity == 1:
        return n_hashes
    log_p = math.log(similarity)
    log_q = math.log1p(-similarity)
    pmf = (
        math.exp(math.log(math.comb(n_hashes, k)) + k * log_p + (n_hashes - k) * log_q)
        for k in range(n_hashes)
    )
    return sum(cdf <= miss_rate for cdf in accumulate(pmf))
