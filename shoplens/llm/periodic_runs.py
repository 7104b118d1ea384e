"""Periodic runs: stretches of a text in which the same words come again and again.

1. Re-Pair turns the words of each text into a grammar: the most frequent pairs of neighbours
   become one symbol each, round by round, until no pair is frequent.
2. Every run lies across the boundary between the two halves of some symbol, or between two of
   the symbols that remain. So each symbol's boundary is searched once, at its first place.
3. What was found is carried over to all other places of the symbol, and pieces of the same run
   are merged.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from shoplens.llm import text as tx

MIN_WORDS = 6
# A run has its words at least this many times. The search relies on no fewer than four.
MIN_REPEATS = 4
# A run has each of its pairs at least this often, so rarer pairs need no symbol.
MIN_USES = 3


class Spans:
    """Compares spans of a word sequence by their hashes."""

    def __init__(self, words: np.ndarray):
        self.up, self.down = tx.powers(len(words))
        self.total = np.zeros(len(words) + 1, np.uint64)
        np.cumsum(words * self.up[: len(words)], out=self.total[1:])

    def hashes(self, starts: np.ndarray, size: np.ndarray | int) -> np.ndarray:
        return (self.total[starts + size] - self.total[starts]) * self.down[starts]

    def alike(self, a: np.ndarray, b: np.ndarray, most: np.ndarray, back: bool = False) -> np.ndarray:
        """For how many words, up to `most`, the text goes on alike from a and b (or before them)."""
        low, high = np.zeros(len(a), np.int64), most.astype(np.int64)
        while (low < high).any():
            half = (low + high + 1) // 2
            x, y = (a - half, b - half) if back else (a, b)
            same = self.hashes(x, half) == self.hashes(y, half)
            low, high = np.where(same, half, low), np.where(same, high, half - 1)
        return low


def _grammar(symbols: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Replace frequent pairs until none is left.

    `symbols` differ between texts. Returns a row (symbol, start, middle, end) for every place
    of every new symbol, and the places where the remaining symbols start.
    """
    at = np.arange(len(symbols) + 1)
    last = np.zeros(len(symbols) + 1, bool)  # no pair begins at the last symbol of a text
    last[first[1:] - 1] = True
    last = last[:-1]
    open_pairs, rows = ~last, []
    while True:
        pairs = tx.mix(symbols[:-1] * np.uint64(31) + symbols[1:])
        asked = np.flatnonzero(open_pairs[:-1])
        _, which, uses = np.unique(pairs[asked], return_inverse=True, return_counts=True)
        often = uses[which] >= MIN_USES
        asked, uses = asked[often], uses[which][often]
        if not len(asked):
            return np.concatenate([np.zeros((4, 0), np.uint64), *rows], axis=1), at[:-1]
        # A pair is replaced where it is more frequent than the pairs that overlap it.
        rank = np.zeros(len(symbols) + 1, np.uint64)
        rank[asked + 1] = (uses.astype(np.uint64) << np.uint64(40)) | (pairs[asked] >> np.uint64(24))
        chosen = asked[(rank[asked + 1] >= rank[asked]) & (rank[asked + 1] >= rank[np.minimum(asked + 2, len(symbols))])]
        # Equal neighbours overlap (a a a): every other one is taken.
        fresh = np.concatenate([[True], np.diff(chosen) != 1])
        begins = chosen[np.maximum.accumulate(np.where(fresh, np.arange(len(chosen)), 0))]
        chosen = chosen[(chosen - begins) % 2 == 0]
        rows.append(np.stack([pairs[chosen], *(at[chosen + k].astype(np.uint64) for k in range(3))]))
        symbols[chosen] = pairs[chosen]
        last[chosen] = last[chosen + 1]
        open_pairs = np.zeros(len(symbols), bool)
        open_pairs[asked] = open_pairs[chosen] = True
        open_pairs[np.maximum(chosen, 1) - 1] = True
        keep = np.ones(len(symbols) + 1, bool)
        keep[chosen + 1] = False
        at = at[keep]
        symbols, last, open_pairs = symbols[keep[:-1]], last[keep[:-1]], open_pairs[keep[:-1]] & ~last[keep[:-1]]


def _returns(words: np.ndarray, spans: Spans, ends: np.ndarray, size: int, going: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How far on the next `size` words from each place come again, if by size / 2 to size; else 0.

    Only places in `going` count. Also returns those whose words come often enough for a longer run.
    """
    going = going[going + size <= ends[going]]
    hashes = spans.hashes(going, size)
    order = np.argsort(hashes, kind="stable")
    sorted_hashes, places = hashes[order], going[order]
    same = sorted_hashes[1:] == sorted_hashes[:-1]
    step = np.diff(places)
    near = same & (2 * step > size) & (step <= size)
    found = np.zeros(len(words), np.int64)
    found[places[:-1][near]] = step[near]
    heads = np.concatenate([[True], ~same])[: len(places)]
    group = np.cumsum(heads) - 1
    often = np.bincount(group, minlength=1)[group] >= MIN_USES if len(places) else np.zeros(0, bool)
    return found, np.sort(places[often])


def _crossing(words: np.ndarray, text_end: np.ndarray, start: np.ndarray, middle: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs within each start..end that lie across its middle: (index, first word, end, period)."""
    spans, going, size = Spans(words), np.arange(len(words)), 1
    rows = np.arange(len(start))
    out = []
    while True:
        rows = rows[end[rows] - start[rows] >= max(MIN_WORDS, MIN_REPEATS * (size // 2 + 1))]
        if not len(rows) or not len(going):
            break
        period, going = _returns(words, spans, text_end, size, going)
        if period.any():
            # One of these places lies in the part of a run where its next words return.
            for k in range(5):
                place = middle[rows] - k * max(size // 2, 1)
                inside = place >= start[rows]
                own, place = rows[inside], place[inside]
                place = np.minimum(place, len(words) - 1)
                step = period[place]
                fits = (step > 0) & (place + step + size <= end[own])
                own, place, step = own[fits], place[fits], step[fits]
                left = place - spans.alike(place, place + step, place - start[own], back=True)
                ahead = place + size
                right = ahead + step + spans.alike(ahead, ahead + step, end[own] - ahead - step)
                runs = (right - left >= np.maximum(MIN_WORDS, MIN_REPEATS * step)) & (left < middle[own]) & (right > middle[own])
                out.append(np.stack([own, left, right, step])[:, runs])
        size *= 2
    return tuple(np.unique(np.concatenate([np.zeros((4, 0), np.int64), *out], axis=1), axis=1))


def find_runs(words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All runs of a batch of texts, in order of place and period: (start, end, period).

    `words` are 64-bit hashes; those of text i are `first[i]:first[i + 1]`.
    """
    if not len(words):
        return (np.zeros(0, np.int64),) * 3
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    words = tx.mix(words + text.astype(np.uint64))  # texts have no words in common
    text_start, text_end = first[text], first[text + 1]
    places, rest = _grammar(words.copy(), first[np.concatenate([[True], np.diff(first) > 0])])
    symbol, (start, middle, end) = places[0], places[1:].astype(np.int64)
    by_symbol = np.argsort(symbol, kind="stable")
    _, head, uses = np.unique(symbol[by_symbol], return_index=True, return_counts=True)
    once = by_symbol[head]
    inner = rest[text_start[rest] < rest]  # boundaries between remaining symbols
    own, left, right, period = _crossing(
        words, text_end, np.concatenate([start[once], text_start[inner]]), np.concatenate([middle[once], inner]),
        np.concatenate([end[once], text_end[inner]]),
    )
    # Carry the runs of a symbol over to all its places.
    repeated = own < len(once)
    kind = own[repeated]
    shift = tx.gather_spans(start[by_symbol], head[kind], uses[kind]) - np.repeat(start[once][kind], uses[kind])
    spread = lambda x: np.repeat(x[repeated], uses[kind])
    left = np.concatenate([left[~repeated], spread(left) + shift])
    right = np.concatenate([right[~repeated], spread(right) + shift])
    period = np.concatenate([period[~repeated], spread(period)])
    # Pieces of one run share its period and at least that many words.
    order = np.lexsort((left, period))
    left, right, period = left[order], right[order], period[order]
    reach = np.maximum.accumulate(right + period * (len(words) + 1)) - period * (len(words) + 1)
    fresh = np.ones(len(left), bool)
    fresh[1:] = (period[1:] != period[:-1]) | (left[1:] + period[1:] > reach[:-1])
    heads = np.flatnonzero(fresh)
    left, period = left[heads], period[heads]
    right = reach[np.append(heads[1:], len(reach)) - 1] if len(heads) else right
    order = np.lexsort((period, left))
    return left[order], right[order], period[order]


RUNS = "runs array<struct<start:long,length:long,period:long>>, collapsed string"


def _collapsed(texts: pa.Array) -> pa.Array:
    counts, columns, kept_texts = [np.zeros(1, np.int64)], [np.zeros((3, 0), np.int64)], []
    for part in tx.chunks(texts):
        data, offsets = tx.utf8(part)
        found = tx.words(data, offsets, tx.SAME)
        start, end, period = find_runs(found.hashes, found.first)
        text = np.searchsorted(found.first, start, "right") - 1
        counts.append(np.bincount(text, minlength=len(part)))
        columns.append(np.stack([start - found.first[text], end - start, period]))
        change = np.zeros(len(found.hashes) + 1, np.int64)
        np.add.at(change, start + period, 1)
        np.add.at(change, end, -1)
        keep, raw, repeats = np.cumsum(change) == 0, data.tobytes(), counts[-1] > 0
        for i, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
            own = raw[a:b].split()
            kept_texts.append(b" ".join(compress(own, keep[found.first[i] : found.first[i + 1]]) if repeats[i] else own))
    runs = pa.StructArray.from_arrays([pa.array(c) for c in np.concatenate(columns, axis=1)], ["start", "length", "period"])
    lists = pa.ListArray.from_arrays(np.cumsum(np.concatenate(counts)).astype(np.int32), runs)
    return pa.StructArray.from_arrays([lists, pa.array(kept_texts, pa.binary()).cast(pa.string())], ["runs", "collapsed"])


def collapse_runs(text: Column) -> Column:
    """A struct of `runs` and `collapsed` for each whole text.

    A run is a stretch of at least six words with the smallest period p, at least 4 p long, that
    cannot be extended. `runs` has its first word's number (from 0), length and period, by start
    and period. `collapsed` has the words that no run repeats, each run's first p among them,
    joined by single spaces. A null or empty text has no runs and an empty result.
    """
    return F.arrow_udf(_collapsed, RUNS)(text)
