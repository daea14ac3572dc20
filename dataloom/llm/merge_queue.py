"""Merging the parts of many words by a table of merge ranks, as byte-pair encodings do."""

from __future__ import annotations

from collections.abc import Sequence
from typing import TypeVar

import numpy as np

Word = TypeVar("Word", str, bytes)

# A word of the bitmap holds two to this power ranks.
WORD_BITS = 8
LOW_BITS = (1 << WORD_BITS) - 1


class MergeQueue:
    """Finds the parts that remain when neighbouring parts merge by rank until no more can.

    ``ranks`` gives the merge rank of a whole part, an integer from 0. In every word the pair of the smallest
    rank merges first, the leftmost of equals.

    Pairs wait in a queue by merge rank. A bucket holds the positions of each rank. A bitmap of two levels marks
    the ranks in use: a bit of ``top`` stands for a word of 256 ranks in ``words``, so the next rank takes two
    find-first-sets, whatever the length of the text. A position stays in its bucket when its pair changes; such
    stale entries are skipped when they come up.

    Words do not touch, so one queue serves any number of them at once. A bucket then holds the pairs of one rank
    in all words, and the search for the next rank is shared by all of them.
    """

    def __init__(self, ranks: dict[Word, int]):
        self.ranks = ranks
        self.words = [0] * ((max(ranks.values(), default=0) >> WORD_BITS) + 1)

    def merge(self, pieces: Sequence[Word]) -> list[tuple[Word, ...]]:
        """The final parts of every piece; an empty one has none. Memory grows with the length of all pieces."""
        if not pieces:
            return []
        rank_of, words = self.ranks.get, self.words
        data = pieces[0][:0].join(pieces)
        n = len(data)
        first = bytearray(n + 1)  # where a piece begins, or all end
        at = 0
        for piece in pieces:
            first[at] = 1
            at += len(piece)
        first[n] = 1
        end = list(range(1, n + 1))  # where the part that begins here ends
        before = list(range(-1, n))  # where the part before the one that begins here begins
        pairs, buckets = self._first_pairs(data, first)
        top = 0
        for rank in buckets:
            words[rank >> WORD_BITS] |= 1 << (rank & LOW_BITS)
            top |= 1 << (rank >> WORD_BITS)
        while top:
            at = (top & -top).bit_length() - 1
            word = words[at]
            rank = (at << WORD_BITS) + (word & -word).bit_length() - 1
            bucket = buckets[rank]
            bucket.sort(reverse=True)
            lowest = rank
            while bucket and lowest == rank:
                i = bucket.pop()
                while pairs[i] == rank:  # else stale
                    middle = end[i]
                    stop = end[i] = end[middle]
                    pairs[middle] = -1
                    if first[stop]:
                        pairs[i] = -1
                    else:
                        before[stop] = i
                        pairs[i] = new = rank_of(data[i:end[stop]], -1)
                        if new >= 0 and new != rank:
                            if new in buckets:
                                buckets[new].append(i)
                            else:
                                buckets[new] = [i]
                                words[new >> WORD_BITS] |= 1 << (new & LOW_BITS)
                                top |= 1 << (new >> WORD_BITS)
                                if new < lowest:
                                    lowest = new
                    if not first[i]:
                        left = before[i]
                        pairs[left] = new = rank_of(data[left:stop], -1)
                        if new == rank:
                            i = left  # now the leftmost of this rank
                        elif new >= 0:
                            if new in buckets:
                                buckets[new].append(left)
                            else:
                                buckets[new] = [left]
                                words[new >> WORD_BITS] |= 1 << (new & LOW_BITS)
                                top |= 1 << (new >> WORD_BITS)
                                if new < lowest:
                                    lowest = new
                    if lowest < rank:
                        bucket.append(i)  # comes up again, stale or not
                        break
            if not bucket:
                del buckets[rank]
                at = rank >> WORD_BITS
                words[at] &= ~(1 << (rank & LOW_BITS))
                if not words[at]:
                    top &= ~(1 << at)
        found, i = [], 0
        for piece in pieces:
            stop, parts = i + len(piece), []
            while i < stop:
                parts.append(data[i:end[i]])
                i = end[i]
            found.append(tuple(parts))
        return found

    def _first_pairs(self, data: Word, first: bytearray) -> tuple[list[int], dict[int, list[int]]]:
        """The rank of every pair of neighbouring signs, -1 if they don't merge, and the positions of each rank."""
        signs = np.frombuffer(data, np.uint8) if isinstance(data, bytes) else np.frombuffer(data.encode("utf-32-le"), np.uint32)
        if len(signs) < 2:
            return [-1] * len(signs), {}
        kinds, at, kind = np.unique(signs[:-1].astype(np.uint64) << np.uint64(32) | signs[1:], return_index=True, return_inverse=True)
        ranks = np.array([self.ranks.get(data[i:i + 2], -1) for i in at.tolist()])[kind]
        ranks[np.frombuffer(first, np.uint8)[1:-1] == 1] = -1
        order = np.argsort(ranks, kind="stable")
        used, starts = np.unique(ranks[order], return_index=True)
        places, starts = order.tolist(), [*starts.tolist(), len(order)]
        buckets = {rank: places[a:b] for rank, a, b in zip(used.tolist(), starts, starts[1:]) if rank >= 0}
        return [*ranks.tolist(), -1], buckets
