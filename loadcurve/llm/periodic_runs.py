"""Stretches of words that repeat with a fixed period, and texts without the repeats.

A run is a stretch with smallest period q, at least twice as long as q, that no
neighbouring word extends. All runs of a text are found on a harmonic grid: a run of
period q holds a multiple of q that is followed, q words on, by the same word. So
for every period only each q-th word is looked at, and how far the text agrees with
itself from there, forward and backward, gives the run.

How far two places agree is read from a structure that sorts few suffixes: those at places
whose remainder lies in a difference cover. Any two places reach such a pair after
the same few words, which are compared directly; from there on the agreement is the
least one between neighbours in the sorted order, a range minimum over a sparse table.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from loadcurve.llm.text import with_text_columns

# A difference cover: every remainder modulo 31 is the difference of two of these.
MODULUS = 31
COVER = np.array([1, 5, 11, 24, 25, 27])
# Pairs of places looked at together.
PAIRS = 1 << 20
# Bytes of a text that are cut into words at once.
PIECE_BYTES = 1 << 20

FIELDS = (
    T.StructType()
    .add("n_words", "long")
    .add("starts", T.ArrayType(T.LongType()))
    .add("lengths", T.ArrayType(T.LongType()))
    .add("periods", T.ArrayType(T.LongType()))
    .add("collapsed", "string")
)


def _shifts() -> np.ndarray:
    """By the remainders of two places: the fewest words after which both stand in the cover."""
    inside = np.isin(np.arange(2 * MODULUS) % MODULUS, COVER)
    return np.array([[int(np.argmax(inside[a : a + MODULUS] & inside[b : b + MODULUS])) for b in range(MODULUS)] for a in range(MODULUS)])


_SHIFT = _shifts()
_SLOT = np.searchsorted(COVER, np.arange(MODULUS))


def _refined(rank: np.ndarray, key: np.ndarray, tied: np.ndarray) -> np.ndarray:
    """Split the classes of the ``tied`` entries by ``key`` in place; returns the entries that still share a class.

    A rank is the number of entries in smaller classes.
    """
    order = np.lexsort((key, rank[tied]))
    tied, key = tied[order], key[order]
    new_class = np.ones(len(tied), bool)
    new_class[1:] = rank[tied[1:]] != rank[tied[:-1]]
    new_rank = new_class.copy()
    new_rank[1:] |= key[1:] != key[:-1]
    at = np.arange(len(tied))
    first_of_class = np.maximum.accumulate(np.where(new_class, at, 0))
    first_of_rank = np.maximum.accumulate(np.where(new_rank, at, 0))
    rank[tied] += first_of_rank - first_of_class
    alone = new_rank & np.append(new_rank[1:], True)
    return tied[~alone]


class Agreement:
    """How many words agree from two places on, for any places of a sequence whose ends are marked by unique numbers."""

    def __init__(self, words: np.ndarray):
        blocks = len(words) // MODULUS + 2
        self.words = np.concatenate((words, np.full((blocks + 1) * MODULUS - len(words), -1)))
        places = (np.arange(blocks)[:, None] * MODULUS + COVER).ravel()
        count, rank, tied = len(places), np.zeros(len(places), np.int64), np.arange(len(places))
        for step in range(MODULUS):
            if not len(tied):
                break
            tied = _refined(rank, self.words[places[tied] + step], tied)
        # From here on a suffix is continued by the one a whole number of blocks later, whose rank is known.
        levels, reach = [rank.copy()], len(COVER)
        while len(tied) and reach < count:
            following = np.where(tied + reach < count, levels[-1][np.minimum(tied + reach, count - 1)], -1)
            tied = _refined(rank, following, tied)
            levels.append(rank.copy())
            reach *= 2
        self.place_in_order = np.empty(count, np.int64)
        order = np.argsort(rank, kind="stable")
        self.place_in_order[order] = np.arange(count)
        self.table = self._minima(self._neighbours(order, places, levels))

    def _neighbours(self, order: np.ndarray, places: np.ndarray, levels: list[np.ndarray]) -> np.ndarray:
        """Words in which each sorted suffix agrees with the one before it."""
        one, two, count = order[:-1].copy(), order[1:].copy(), len(order)
        agreed = np.zeros(count - 1, np.int64)
        for level in range(len(levels) - 1, -1, -1):
            inside = np.flatnonzero(np.maximum(one, two) < count)
            same = inside[levels[level][one[inside]] == levels[level][two[inside]]]
            agreed[same] += MODULUS << level
            one[same] += len(COVER) << level
            two[same] += len(COVER) << level
        left = np.flatnonzero(np.maximum(one, two) < count)
        a, b = places[one[left]], places[two[left]]
        for step in range(MODULUS):
            same = self.words[a + step] == self.words[b + step]
            left, a, b = left[same], a[same], b[same]
            agreed[left] += 1
        return np.concatenate(([0], agreed))

    @staticmethod
    def _minima(values: np.ndarray) -> list[np.ndarray]:
        table, width = [values.astype(np.int32)], 1
        while 2 * width <= len(values):
            table.append(np.minimum(table[-1][:-width], table[-1][width:]))
            width *= 2
        return table

    def from_places(self, one: np.ndarray, two: np.ndarray) -> np.ndarray:
        """For each two different places, the number of equal words from there on."""
        shift = _SHIFT[one % MODULUS, two % MODULUS]
        agreed, open_ones = shift.copy(), np.arange(len(one))
        for step in range(MODULUS):
            open_ones = open_ones[shift[open_ones] > step]
            same = self.words[one[open_ones] + step] == self.words[two[open_ones] + step]
            agreed[open_ones[~same]] = step
            shift[open_ones[~same]] = -1
            open_ones = open_ones[same]
        reached = np.flatnonzero(shift >= 0)
        a, b = (self._sorted_place(x[reached] + shift[reached]) for x in (one, two))
        low, high = np.minimum(a, b) + 1, np.maximum(a, b) + 1
        level = np.frexp(high - low)[1] - 1
        for k in np.unique(level):
            at = level == k
            agreed[reached[at]] += np.minimum(self.table[k][low[at]], self.table[k][high[at] - (1 << k)])
        return agreed

    def _sorted_place(self, place: np.ndarray) -> np.ndarray:
        return self.place_in_order[place // MODULUS * len(COVER) + _SLOT[place % MODULUS]]


def _grid(first: np.ndarray, n_words: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and periods to look at, in parts of bounded size: every multiple of each period in each text."""
    for start, size in zip(first.tolist(), n_words.tolist(), strict=True):
        periods = np.arange(1, size // 2 + 1)
        counts = (size - 1) // periods
        ends = np.cumsum(counts)
        at = 0
        while at < len(periods):
            stop = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + PAIRS, "right")))
            period = np.repeat(periods[at:stop], counts[at:stop])
            k = np.arange(len(period)) - np.repeat(ends[at:stop] - counts[at:stop] - (ends[at - 1] if at else 0), counts[at:stop])
            yield start + k * period, period
            at = stop


def _together(parts: Iterator[tuple[np.ndarray, np.ndarray]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The same pairs in fewer, larger parts."""
    held, size = [], 0
    for part in parts:
        held.append(part)
        size += len(part[0])
        if size >= PAIRS:
            yield tuple(np.concatenate(x) for x in zip(*held, strict=True))
            held, size = [], 0
    if held:
        yield tuple(np.concatenate(x) for x in zip(*held, strict=True))


def runs(texts: list[np.ndarray], least: int) -> np.ndarray:
    """Rows (text, start, length, period) of all runs of at least ``least`` words, in this order.

    Each text is an array of word numbers from 0.
    """
    sizes = np.array([len(t) for t in texts], np.int64)
    chosen = np.flatnonzero(sizes >= max(2, least))
    if not len(chosen):
        return np.empty((0, 4), np.int64)
    # One sequence with a number of its own after every text, so that nothing agrees across a text's end.
    top = max(int(texts[i].max()) for i in chosen) + 1
    joined = np.concatenate([x for k, i in enumerate(chosen) for x in (texts[i], [top + k])])
    first = np.cumsum(sizes[chosen] + 1) - sizes[chosen] - 1
    last = len(joined) - 1
    forward = backward = None
    found = [np.empty((0, 3), np.int64)]
    for place, period in _together(_grid(first, sizes[chosen])):
        same = joined[place] == joined[place + period]
        place, period = place[same], period[same]
        if not len(place):
            continue
        if forward is None:
            forward, backward = Agreement(joined), Agreement(joined[::-1])
        end = place + period + forward.from_places(place, place + period)
        start = place + 1 - backward.from_places(last - place, last - place - period)
        long = end - start >= np.maximum(least, 2 * period)
        found.append(np.unique(np.stack((start[long], end[long], period[long]), 1), axis=0))
    start, end, period = np.unique(np.concatenate(found), axis=0).T
    # A stretch is also found with the multiples of its period; the smallest comes first.
    new = np.ones(len(start), bool)
    new[1:] = (start[1:] != start[:-1]) | (end[1:] != end[:-1])
    start, end, period = start[new], end[new], period[new]
    text = np.searchsorted(first, start, "right") - 1
    out = np.stack((chosen[text], start - first[text], end - start, period), 1)
    return out[np.lexsort((out[:, 3], out[:, 1], out[:, 0]))]


class _Numbers(dict):
    """Numbers words in order of appearance."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def _pieces(text: bytes) -> Iterator[list[bytes]]:
    """The words of a text, a bounded part of it at a time."""
    at = 0
    while at < len(text):
        end = at + PIECE_BYTES
        # No word is cut: the piece goes on to the next white space.
        while end < len(text) and text[end] not in b" \t\n\v\f\r":
            end += 1
        yield text[at:end].split()
        at = end


def with_runs(docs: DataFrame, keep: list[str], least: int = 12, text_col: str = "text") -> DataFrame:
    """``keep``, ``n_words``, the runs as ``starts``, ``lengths``, ``periods``, and the ``collapsed`` text of every row.

    Words are runs of characters other than the six ASCII white-space ones, numbered from 0. A run
    has at least ``least`` words and twice its period. ``collapsed`` joins
    the words by one space and leaves out those that any run holds after its first period, so
    that a repeated phrase stays once. Runs are in order of start, then period. Null reads as an
    empty text, which has no words or runs; repeated rows are judged each on its own.
    """

    def make(texts: list[bytes]) -> dict[str, list]:
        numbers = _Numbers()
        words = [
            np.concatenate([np.zeros(0, np.int64), *(np.fromiter(map(numbers.__getitem__, p), np.int64, len(p)) for p in _pieces(t))])
            for t in texts
        ]
        found = runs(words, least)
        bounds = np.searchsorted(found[:, 0], np.arange(len(texts) + 1))
        collapsed = []
        for i, text in enumerate(texts):
            mine = found[bounds[i] : bounds[i + 1]]
            change = np.zeros(len(words[i]) + 1, np.int64)
            np.add.at(change, mine[:, 1] + mine[:, 3], 1)
            np.add.at(change, mine[:, 1] + mine[:, 2], -1)
            kept = iter((np.cumsum(change[:-1]) == 0).tolist()) if len(mine) else None
            parts = (p if kept is None else [w for w, k in zip(p, islice(kept, len(p)), strict=True) if k] for p in _pieces(text))
            collapsed.append(b" ".join([b" ".join(p) for p in parts if p]).decode("utf-8", "replace"))
        columns = {n: [found[a:b, k] for a, b in zip(bounds, bounds[1:], strict=False)] for n, k in (("starts", 1), ("lengths", 2), ("periods", 3))}
        return {"n_words": [len(w) for w in words], "collapsed": collapsed} | columns

    return with_text_columns(docs, [text_col], FIELDS, make, keep)
