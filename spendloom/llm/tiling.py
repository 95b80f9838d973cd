"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993), for one pair of texts."""

import heapq
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import accumulate, groupby
from typing import NamedTuple

_PRIME, _BASE = 2**61 - 1, 1_000_003


class Tile(NamedTuple):
    """A contiguous token span shared by a benchmark item and a document."""

    item_start: int
    doc_start: int
    length: int


class _TokenSequence:
    """A token sequence in which tiled tokens are marked by ``None``."""

    def __init__(self, tokens: Sequence[int | None]):
        self.free = [*tokens, None]
        self._prefixes = list(
            accumulate(
                tokens,
                lambda acc, token: (acc * _BASE + (token or 0)) % _PRIME,
                initial=0,
            )
        )

    def windows(self, length: int) -> Iterator[tuple[int, int]]:
        """Yield the Karp-Rabin hash and start index of every unmarked window."""
        shift, n_unmarked = pow(_BASE, length, _PRIME), 0
        for end, token in enumerate(self.free, 1):
            n_unmarked = 0 if token is None else n_unmarked + 1
            if n_unmarked >= length:
                start = end - length
                yield (
                    self._prefixes[end] - self._prefixes[start] * shift
                ) % _PRIME, start


def greedy_string_tiling(
    item: Sequence[int], document: Sequence[int | None], min_match: int
) -> list[Tile]:
    """Repeatedly mark the longest common span of unmarked tokens, down to ``min_match`` tokens.

    Ties are broken by earliest position in the item, then in the document. ``None`` never matches.
    """
    item_seq = _TokenSequence(item)
    doc_seq = _TokenSequence(document)
    tiles = []
    search_length = max(len(item), min_match)
    while True:
        matches = _find_maximal_matches(item_seq, doc_seq, search_length)
        while matches:
            neg_length, i, j = heapq.heappop(matches)
            length = -neg_length
            unmarked = [
                None not in (item_seq.free[i + n], doc_seq.free[j + n])
                for n in range(length)
            ]
            if all(unmarked):
                tiles.append(Tile(i, j, length))
                item_seq.free[i : i + length] = doc_seq.free[j : j + length] = [
                    None
                ] * length
                continue
            for is_unmarked, offsets in groupby(range(length), unmarked.__getitem__):
                first, *rest = offsets
                if is_unmarked and len(rest) + 1 >= search_length:
                    heapq.heappush(matches, (-len(rest) - 1, i + first, j + first))
        if search_length == min_match:
            return tiles
        search_length = max(search_length // 2, min_match)


def _find_maximal_matches(
    item_seq: _TokenSequence, doc_seq: _TokenSequence, min_length: int
) -> list[tuple[int, int, int]]:
    """Return a heap, longest first, of the unmarked matches of at least ``min_length`` tokens."""

    def tokens_match(i: int, j: int) -> bool:
        return item_seq.free[i] is not None and item_seq.free[i] == doc_seq.free[j]

    starts_by_hash = defaultdict(list)
    for window_hash, i in item_seq.windows(min_length):
        starts_by_hash[window_hash].append(i)
    matches = []
    for window_hash, j in doc_seq.windows(min_length) if starts_by_hash else ():
        for i in starts_by_hash.get(window_hash, ()):
            if not tokens_match(i - 1, j - 1):
                length = 0
                while tokens_match(i + length, j + length):
                    length += 1
                if length >= min_length:
                    heapq.heappush(matches, (-length, i, j))
    return matches
