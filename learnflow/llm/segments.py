"""Split text into overlapping segments so that identical windows always map to the same shard.

The *anchor* of a window is its minimizer: the fixed-length substring with the smallest hash
(Roberts et al., 2004). Identical windows have the same anchor at the same offset. Consecutive
windows usually share an anchor, in which case they are merged into one segment.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import xxhash

from learnflow.llm.words import run_boundaries
from learnflow.session import pickle_module_by_value

pickle_module_by_value(__name__)

SEGMENT_COLUMNS = ["start", "length", "lead", "anchor", "digest"]

_WINDOWS_PER_BATCH = 2**16
# Any odd number works as the rolling hash base; this one is 2^32 divided by the golden ratio.
_HASH_BASE = 0x9E3779B1


class Segmenter:
    """Splits texts into segments using a fixed window size and anchor length."""

    def __init__(self, window_bytes: int, anchor_bytes: int) -> None:
        self._window = window_bytes
        self._anchor = anchor_bytes
        size = _WINDOWS_PER_BATCH + window_bytes
        self._places = np.arange(size, dtype=np.uint64)
        self._powers, self._inverse_powers = (
            np.cumprod(np.full(size, base, np.uint32), dtype=np.uint32)
            for base in (_HASH_BASE, pow(_HASH_BASE, -1, 2**32))
        )

    def segments(self, text: bytes) -> Iterator[tuple[int, ...]]:
        """Yield a ``SEGMENT_COLUMNS`` tuple per segment; ``lead`` is the anchor's offset in it."""
        for offset in range(0, len(text) - self._window + 1, _WINDOWS_PER_BATCH):
            chunk = text[offset : offset + _WINDOWS_PER_BATCH + self._window - 1]
            positions = self._anchor_of_each_window(np.frombuffer(chunk, np.uint8))
            bounds = run_boundaries(positions)
            starts = bounds[:-1].tolist()
            ends = (bounds[1:] + self._window - 1).tolist()
            for start, end, anchor_pos in zip(
                starts, ends, positions[bounds[:-1]].tolist(), strict=True
            ):
                anchor_hash = xxhash.xxh3_64_intdigest(
                    chunk[anchor_pos : anchor_pos + self._anchor]
                )
                digest = xxhash.xxh3_64_intdigest(chunk[start:end], 1)
                yield offset + start, end - start, anchor_pos - start, anchor_hash, digest

    def _anchor_of_each_window(self, data: np.ndarray) -> np.ndarray:
        n_positions = len(data) - self._anchor + 1
        sums = np.zeros(len(data) + 1, np.uint32)
        np.cumsum(data * self._powers[: len(data)], out=sums[1:])
        hashes = (sums[self._anchor :] - sums[:n_positions]) * self._inverse_powers[
            :n_positions
        ]
        minima = hashes.astype(np.uint64) << np.uint64(32) | self._places[:n_positions]
        span = 1
        n_candidates = self._window - self._anchor + 1
        while step := min(span, n_candidates - span):
            minima = np.minimum(minima[:-step], minima[step:])
            span += step
        return minima.astype(np.uint32)
