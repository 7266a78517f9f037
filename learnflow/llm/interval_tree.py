"""Find maximal repeats among segments that share an anchor, using an enhanced suffix array.

Sorted suffixes that share a prefix form a longest common prefix (LCP) interval, and the intervals
nest into a tree. A single stack-based scan traverses it bottom-up (Abouelhoda, Kurtz and Ohlebusch,
2004). Each interval's string is right-maximal; it is a maximal repeat if it is also left-diverse,
meaning that the bytes preceding its suffixes differ.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

from learnflow.session import pickle_module_by_value

pickle_module_by_value(__name__)

# (segment index, byte offset within the segment)
Position = tuple[int, int]

_LEFT_DIVERSE = -1


class Segment(NamedTuple):
    """A byte string with its anchor offset (``lead``) and corpus frequency (``copies``)."""

    data: bytes
    lead: int
    copies: int


class Repeat(NamedTuple):
    """A repeated byte string and the positions where it occurs."""

    data: bytes
    places: list[Position]


def find_maximal_repeats(
    segments: Sequence[Segment], min_bytes: int, nested: bool
) -> Iterator[Repeat]:
    """Yield maximal repeats of at least ``min_bytes`` whose occurrences align on the anchor.

    If ``nested`` is false, each position is reported only for the longest repeat starting there.
    This covers the same bytes and stays linear in the number of suffixes at any tree depth.
    """
    suffixes = sorted(
        (segments[index].data[offset:], index, offset)
        for index, offset in _find_left_branches(segments)
        if len(segments[index].data) - offset >= min_bytes
    )
    positions = [(index, offset) for _, index, offset in suffixes]
    lcp = [_common_prefix_length(a[0], b[0]) for a, b in pairwise(suffixes)] + [0]
    stack = [_LcpInterval(0, 0, _LEFT_DIVERSE, [])]
    for rank, (suffix, index, offset) in enumerate(suffixes):
        preceding_byte = segments[index].data[offset - 1] if offset else _LEFT_DIVERSE
        interval = _LcpInterval(len(suffix), rank, preceding_byte, [positions[rank]])
        # Duplicate segments have identical suffixes, so they form their own interval.
        is_repeat = segments[index].copies > 1 and len(suffix) > max(
            stack[-1].depth, lcp[rank]
        )
        while True:
            if (
                is_repeat
                and interval.before == _LEFT_DIVERSE
                and interval.depth >= min_bytes
            ):
                if occurrences := (
                    positions[interval.first : rank + 1]
                    if nested
                    else interval.unlisted
                ):
                    yield Repeat(suffix[: interval.depth], occurrences)
                interval.unlisted = []
            if stack[-1].depth < lcp[rank]:
                interval.depth = lcp[rank]
                stack.append(interval)
                break
            stack[-1].absorb(interval)
            if stack[-1].depth == lcp[rank]:
                break
            interval, is_repeat = stack.pop(), True


class _LcpInterval:
    """Suffixes from rank ``first`` with a common ``depth``-byte prefix, and their preceding byte."""

    def __init__(
        self, depth: int, first: int, preceding_byte: int, unreported: list[Position]
    ) -> None:
        self.depth = depth
        self.first = first
        self.before = preceding_byte
        self.unlisted = unreported

    def absorb(self, child: _LcpInterval) -> None:
        if child.before != self.before:
            self.before = _LEFT_DIVERSE
        self.unlisted += child.unlisted


def _find_left_branches(segments: Sequence[Segment]) -> set[Position]:
    """Find the positions where a maximal repeat can start; only these suffixes need sorting.

    These are where a segment, read backwards from the anchor, diverges from another segment.
    """
    reversed_prefixes = sorted(
        (segment.data[: segment.lead][::-1], index)
        for index, segment in enumerate(segments)
    )
    indices = [index for _, index in reversed_prefixes]
    lcp = [_common_prefix_length(a[0], b[0]) for a, b in pairwise(reversed_prefixes)]
    positions = {
        (index, 0) for index, segment in enumerate(segments) if segment.copies > 1
    }
    for direction in (1, -1):
        depths: list[int] = []
        for index, depth in zip(
            indices[::direction][1:], lcp[::direction], strict=True
        ):
            while depths and depths[-1] >= depth:
                depths.pop()
            depths.append(depth)
            positions.update(
                (index, segments[index].lead - match_length) for match_length in depths
            )
    return positions


def _common_prefix_length(a: bytes, b: bytes) -> int:
    size = min(len(a), len(b))
    difference = int.from_bytes(a[:size]) ^ int.from_bytes(b[:size])
    return size - (difference.bit_length() + 7) // 8
