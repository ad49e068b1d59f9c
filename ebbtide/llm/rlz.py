"""Relative Lempel-Ziv parsing of a word sequence (Kuruppu, Puglisi and Zobel, 2010)."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, compress, count, pairwise
from operator import ne

Span = tuple[int, int]


class ReferenceIndex:
    """Suffix array index over short blocks of words. Matches never cross block boundaries."""

    def __init__(self, blocks: Iterable[Sequence[bytes]]):
        blocks = list(blocks)
        self._suffixes = sorted(
            [block[start:] for block in blocks for start in range(len(block))]
        )
        self._pairs = set(chain.from_iterable(map(pairwise, blocks)))
        self._longest = max(map(len, blocks), default=0)

    def match_length(self, words: Sequence[bytes]) -> int:
        """Return the length of the longest prefix of ``words`` that occurs in the reference."""
        insert_idx = bisect_left(self._suffixes, words)
        max_length = 0
        for suffix in self._suffixes[max(insert_idx - 1, 0) : insert_idx + 1]:
            mismatches = compress(count(), map(ne, suffix, words))
            max_length = max(max_length, next(mismatches, min(len(suffix), len(words))))
        return max_length

    def factors(self, words: Sequence[bytes]) -> Iterator[Span]:
        """Yield the longest matches greedily from left to right. Single words remain literals."""
        end = 0
        for start in compress(count(), map(self._pairs.__contains__, pairwise(words))):
            if start >= end:
                end = start + self.match_length(words[start : start + self._longest])
                yield start, end

    def repeated_spans(self, words: Sequence[bytes], window: int) -> Iterator[Span]:
        """Yield spans whose union covers exactly the matches of at least ``window`` words.

        Long factors qualify directly. Any other match starts inside a factor and extends past its
        end, so windows crossing that boundary are checked unless two long factors meet there.
        """
        if window == 1:
            literals = pairwise(range(len(words) + 1))
            yield from (
                span for span in literals if self.match_length(words[slice(*span)])
            )
        factors = list(self.factors(words))
        long_factor_starts = {start for start, end in factors if end - start >= window}
        for start, end in factors:
            if start in long_factor_starts:
                yield start, end
            may_cross_boundary = tuple(words[end - 1 : end + 1]) in self._pairs
            if may_cross_boundary and not (
                start in long_factor_starts and end in long_factor_starts
            ):
                for window_start in range(max(start + 1, end - window + 1), end):
                    if (
                        self.match_length(words[window_start : window_start + window])
                        == window
                    ):
                        yield window_start, window_start + window


def merge_spans(spans: Iterable[Span]) -> list[Span]:
    """Merge overlapping or adjacent spans and return them in sorted order."""
    merged: list[Span] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], end))
        else:
            merged.append((start, end))
    return merged
