"""Convert texts to sets of hashed word shingles and define their Jaccard similarity threshold."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from learnflow.llm.words import encode_utf8, is_run_start, split_words
from learnflow.session import pickle_module_by_value

pickle_module_by_value(__name__)

# 2^64 divided by the golden ratio, the standard multiplier for bit mixing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Similarity(NamedTuple):
    """Near-duplicate criteria: texts match if their Jaccard similarity is at least ``percent``."""

    shingle_words: int = 5
    percent: int = 80

    @property
    def radius(self) -> float:
        """The maximum Jaccard distance between matching sets."""
        return 1 - self.percent / 100

    def links(
        self, intersection_sizes: np.ndarray, union_sizes: np.ndarray
    ) -> np.ndarray:
        """Check the similarity threshold, using integer arithmetic to avoid rounding errors."""
        return 100 * intersection_sizes >= self.percent * union_sizes

    def slack(self, set_sizes: np.ndarray) -> np.ndarray:
        """Return the maximum number of each set's shingles that a matching set can be missing."""
        return set_sizes * (100 - self.percent) // 100


def compute_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit shingle hashes of each text after ASCII lowercasing.

    A text shorter than ``shingle_words`` becomes a single shingle. A text with no words has none.
    """
    words = split_words(pc.ascii_lower(texts))
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, encode_utf8(words.vocabulary)), np.uint64
    )
    starts = np.append(0, np.cumsum(words.counts + shingle_words))
    padded = np.zeros(starts[-1] + shingle_words, np.uint64)
    padded[np.arange(len(words.ids)) + words.texts * shingle_words] = word_hashes[
        words.ids
    ]
    hashes = np.zeros(starts[-1], np.uint64)
    for offset in range(shingle_words):
        hashes += padded[offset : offset + len(hashes)]
        hashes ^= hashes >> np.uint64(32)
        hashes *= _HASH_MULTIPLIER
    counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    sorted_hashes = (
        np.sort(hashes[start : start + count]) for start, count in zip(starts, counts)
    )
    return [shingles[is_run_start(shingles)] for shingles in sorted_hashes]


def compute_set_digests(shingle_sets: list[np.ndarray]) -> np.ndarray:
    """Return a 128-bit digest of each set as a row of two 64-bit integers."""
    return np.frombuffer(
        b"".join(map(xxhash.xxh3_128_digest, shingle_sets)), np.int64
    ).reshape(-1, 2)
