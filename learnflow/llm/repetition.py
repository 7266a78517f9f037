"""Quality filters that use a suffix array to detect and reject repetitive texts.

A word-level suffix array is built for each text. Adjacent suffixes with a long common prefix form
an LCP interval, which represents a repeated substring and all its occurrences. The maximal repeats
give the longest repeat, and the union of their spans gives the covered fraction. No shuffle is
required.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from learnflow.llm.documents import WHITE_SPACE, null_to_empty
from learnflow.llm.words import (
    Words,
    encode_utf8,
    is_run_start,
    iter_text_slices,
    split_words,
)
from learnflow.session import pickle_module_by_value

pickle_module_by_value(__name__)

_SYMBOLS = b"#*$%&|<>"
# Whitespace and UTF-8 continuation bytes.
_NON_WORD_BYTES = WHITE_SPACE.encode() + bytes(range(0x80, 0xC0))
_METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, covered_fraction double, longest_repeat long"
)


class RepetitionLimits(NamedTuple):
    """Thresholds for the repetition filter. All lengths are in words."""

    min_words: int = 50
    phrase_words: int = 3
    max_phrase_percent: int = 50
    passage_words: int = 10
    max_covered_fraction: float = 0.4
    max_longest_repeat: int = 200


def drop_repetitive(
    docs: DataFrame, limits: RepetitionLimits = RepetitionLimits()
) -> DataFrame:
    """Filter to rows whose ``text`` passes the quality rules, evaluating each row independently."""
    return docs.filter(compute_quality_metrics("text", limits)["kept"])


def compute_quality_metrics(
    text: str, limits: RepetitionLimits = RepetitionLimits()
) -> Column:
    """Return a struct of quality metrics and pass/fail flags for a text column.

    Null text is treated as empty and fails the rules. The struct contains:

    - ``n_words``, ``word_chars``, ``n_symbols``: word, non-whitespace character and symbol counts.
    - ``n_dup_lines``: the number of non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words in repeats of at least ``phrase_words``, first occurrences included.
    - ``base_failed``: the text is too short, or its share of ``n_repeat_words`` is too high.
    - ``covered_fraction``: the fraction of words in repeats of at least ``passage_words``.
    - ``longest_repeat``: length in words, or 0 if no phrase is repeated. Occurrences may overlap.
    - ``kept``: the base rules pass and the previous two metrics are within their limits.
    """

    @arrow_udf(_METRICS_SCHEMA)
    def repetition(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for text_slice in iter_text_slices(texts):
                yield _compute_batch_metrics(texts[text_slice], limits)

    return repetition(null_to_empty(text))


def build_suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and each suffix's longest common prefix (LCP) with its predecessor.

    The last symbol must be unique. Uses prefix doubling: each pass doubles the prefix length and
    sorts only the suffixes that are still tied (Larsson and Sadakane, 2007). In prose, few ties
    remain after the second pass.
    """
    size = len(symbols)
    suffixes = np.arange(size)
    slots = np.arange(size)
    rank = np.zeros(size, np.int32)
    keys, prefix_len, passes = symbols, 1, []
    while len(slots):
        sort_order = np.argsort(keys)
        suffixes[slots] = tied = suffixes[slots][sort_order]
        is_group_start = is_run_start(keys[sort_order])
        rank = rank.copy()
        rank[tied] = np.maximum.accumulate(np.where(is_group_start, slots, 0))
        passes.append((prefix_len, rank, slots[~is_group_start].astype(np.int32)))
        is_tied = ~(is_group_start & np.append(is_group_start[1:], True))
        slots, tied = slots[is_tied], tied[is_tied]
        keys = rank[tied].astype(np.int64) * size + rank[tied + prefix_len]
        prefix_len *= 2

    lcp = np.zeros(size, np.int64)
    for prefix_len, rank, slots in reversed(passes):
        matched = lcp[slots]
        lcp[slots] += prefix_len * (
            rank[suffixes[slots - 1] + matched] == rank[suffixes[slots] + matched]
        )
    return suffixes, lcp


class _RepeatSpans(NamedTuple):
    """Repeat spans and their text indices. Both starts and ends are in ascending order."""

    texts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def at_least(self, min_length: int) -> _RepeatSpans:
        is_long = self.ends - self.starts >= min_length
        return _RepeatSpans(*(column[is_long] for column in self))

    def covered(self, n_texts: int) -> np.ndarray:
        newly_covered = self.ends - np.maximum(
            self.starts, np.append(0, self.ends)[:-1]
        )
        return np.bincount(self.texts, newly_covered, n_texts).astype(np.int64)

    def longest(self, n_texts: int) -> np.ndarray:
        lengths = np.zeros(n_texts, np.int64)
        np.maximum.at(lengths, self.texts, self.ends - self.starts)
        return lengths


def _find_maximal_repeats(words: Words) -> _RepeatSpans:
    """Find the occurrences of repeats that cannot be extended to the left or right."""
    # Give each text its own symbol range and end sentinel so one suffix array covers the batch.
    alphabet_size = len(words.vocabulary) + 1
    text_indices = np.repeat(np.arange(len(words.counts)), words.counts + 1)
    terminated_ids = np.insert(words.ids, np.cumsum(words.counts), alphabet_size - 1)
    suffixes, lcp = build_suffix_array(text_indices * alphabet_size + terminated_ids)
    repeat_lengths = np.maximum(lcp, np.append(lcp[1:], 0))
    ends = np.empty_like(suffixes)
    ends[suffixes] = suffixes + repeat_lengths
    starts = np.flatnonzero(is_run_start(ends))
    return _RepeatSpans(text_indices[starts], starts, ends[starts])


def _compute_batch_metrics(texts: pa.Array, limits: RepetitionLimits) -> pa.StructArray:
    words = split_words(texts)
    repeats = _find_maximal_repeats(words)
    phrases, passages = map(
        repeats.at_least, (limits.phrase_words, limits.passage_words)
    )
    n_repeat_words = phrases.covered(len(texts))
    longest = phrases.longest(len(texts))
    coverage = passages.covered(len(texts)) / np.maximum(words.counts, 1)
    is_short = words.counts < limits.min_words
    base_failed = is_short | (
        100 * n_repeat_words > limits.max_phrase_percent * words.counts
    )
    within_limits = (coverage <= limits.max_covered_fraction) & (
        longest <= limits.max_longest_repeat
    )
    word_chars, n_symbols, n_dup_lines = zip(
        *map(_compute_text_counts, encode_utf8(texts)), strict=True
    )
    metrics = {
        "n_words": words.counts,
        "word_chars": word_chars,
        "n_symbols": n_symbols,
        "n_dup_lines": n_dup_lines,
        "n_repeat_words": n_repeat_words,
        "base_failed": base_failed,
        "kept": ~base_failed & within_limits,
        "covered_fraction": coverage,
        "longest_repeat": longest,
    }
    return pa.record_batch(metrics).to_struct_array()


def _compute_text_counts(text: bytes) -> tuple[int, int, int]:
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    n_symbols = len(text) - len(text.translate(None, _SYMBOLS))
    return (
        len(text.translate(None, _NON_WORD_BYTES)),
        n_symbols,
        len(lines) - len(set(lines)),
    )
