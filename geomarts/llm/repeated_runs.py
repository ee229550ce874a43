"""Periodic runs of words, found through a grammar of the texts.

A run is a stretch of consecutive words in which words `period` apart are identical,
for the smallest such period, at least four periods and at least six words long, and
not to be extended on either side. Such runs are what loops, copied lines and
generated filler look like.

Texts are compressed by recompression, many texts at a time with unique marks between
them. Each round turns every block of equal symbols into one symbol, then every pair
whose first symbol falls into one half of the alphabet and whose second falls into the
other. Both choices depend on the symbols alone, so equal stretches are compressed
alike but for their ends. How far two places agree is thus found by climbing the
rounds while both sides look the same, and coming down at the first difference.

A run of period p holds a multiple of 3p and the place p after it. So for every p only
the places on that grid are tried, n/3 * (1 + 1/2 + 1/3 + ...) in all.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass
from itertools import compress, count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from geomarts.llm.words import text_function

#: Periods and words of a run, at least.
LEAST_PERIODS, LEAST_WORDS = 4, 6
#: Words compressed together, or a single text; bounds the memory a task needs.
BLOCK_WORDS = 150_000


@dataclass
class Round:
    """Symbols of a round, the group each falls into, and the first and last symbol of each group."""

    symbols: np.ndarray
    group: np.ndarray
    first: np.ndarray
    last: np.ndarray


def grammar(symbols: np.ndarray) -> list[Round]:
    """Block and pair compression in turn, until one symbol is left."""
    rounds, free, turn = [], int(symbols.max(initial=0)) + 1, 0
    while len(symbols) > 1:
        if turn % 2:  # by a pseudo-random bit of each symbol that changes with the round
            half = (symbols * (0x9E3779B97F4A7C15 * (2 * turn + 1) % 2**63) >> 40 & 1).astype(bool)
            joined = half[:-1] & ~half[1:]
        else:
            joined = symbols[1:] == symbols[:-1]
        turn += 1
        if not joined.any():
            continue
        starts = np.concatenate([[True], ~joined])
        first = np.flatnonzero(starts)
        last = np.concatenate([first[1:], [len(symbols)]]) - 1
        rounds.append(Round(symbols, np.cumsum(starts) - 1, first, last))
        size = last - first + 1
        many = np.flatnonzero(size > 1)
        second = symbols[last[many]] if turn % 2 == 0 else size[many]
        kinds, names = np.unique(symbols[first[many]] << 32 | second, return_inverse=True)
        symbols = symbols[first]
        symbols[many] = free + names
        free += len(kinds)
    return rounds


def agreement(rounds: list[Round], left: np.ndarray, right: np.ndarray, step: int) -> np.ndarray:
    """How many words agree from each left and right place on, forwards (step 1) or backwards (step -1).

    Both sides meet a mark before the ends of the whole sequence.
    """
    a, b = left.copy(), right.copy()
    height = np.zeros(len(a), int)
    live, top = np.arange(len(a)), 0
    for level, r in enumerate(rounds):
        live = live[r.symbols[a[live]] == r.symbols[b[live]]]
        if not len(live):
            break
        near, far = (r.first, r.last) if step > 0 else (r.last, r.first)
        x, y = a[live], b[live]
        rest_x, rest_y = (np.abs(far[r.group[z]] - z) + 1 for z in (x, y))
        inside = (near[r.group[x]] != x) | (near[r.group[y]] != y)
        move = step * np.where(inside, np.minimum(rest_x, rest_y), 0)
        a[live], b[live] = x, y = x + move, y + move
        up = (~inside | (rest_x == rest_y)) & (r.symbols[x] == r.symbols[y])
        live, top = live[up], level + 1
        a[live], b[live], height[live] = r.group[x[up]], r.group[y[up]], top
    for level in range(top, 0, -1):
        r, live = rounds[level - 1], np.flatnonzero(height >= level)
        near = r.first if step > 0 else r.last
        x, y = a[live], b[live]
        size_x, size_y = (r.last[z] - r.first[z] + 1 for z in (x, y))
        x, y = near[x], near[y]
        # Of equal first symbols, the shorter block agrees; of two pairs, only the first symbol.
        move = step * np.where(r.symbols[x] == r.symbols[y], np.minimum(size_x, size_y) - (size_x == size_y), 0)
        a[live], b[live] = x + move, y + move
    return np.abs(a - left)


def find_runs(texts: list[np.ndarray]) -> tuple[np.ndarray, ...]:
    """Text number, start, length and period of every run of the given texts, sorted; words are numbers from 0."""
    block = np.cumsum([len(words) for words in texts], dtype=int) // BLOCK_WORDS
    ends = [*np.flatnonzero(np.diff(block)) + 1, len(texts)]
    found = [(low, runs_of_block(texts[low:high])) for low, high in zip([0, *ends], ends)]
    return tuple(np.concatenate(x) for x in zip(*((text + low, *rest) for low, (text, *rest) in found)))


def runs_of_block(texts: list[np.ndarray]) -> tuple[np.ndarray, ...]:
    """The same, with all texts in memory at once."""
    sizes = np.array([len(words) for words in texts], int)
    words = 1 + max((int(t.max()) for t in texts if len(t)), default=0)
    marks = np.cumsum(np.concatenate([[0], sizes + 1]))  # a mark before each text and after the last
    whole = np.empty(marks[-1] + 1, np.int64)
    whole[marks] = words + np.arange(len(marks))
    for mark, text in zip(marks, texts):
        whole[mark + 1 : mark + 1 + len(text)] = text
    places, periods = [], []
    for p in range(1, int(sizes.max(initial=0)) // LEAST_PERIODS + 1):
        found = np.flatnonzero(whole[: len(whole) - p : 3 * p] == whole[p :: 3 * p]) * (3 * p)
        if len(found):
            places.append(found)
            periods.append(np.full(len(found), p))
    if not places:
        return (np.zeros(0, int),) * 4
    place, period = np.concatenate(places), np.concatenate(periods)
    rounds = grammar(whole)
    start = place - agreement(rounds, place - 1, place + period - 1, -1)
    length = place + period + agreement(rounds, place, place + period, 1) - start
    keep = length >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)
    start, length, period = start[keep], length[keep], period[keep]
    order = np.lexsort((period, length, start))
    start, length, period = start[order], length[order], period[order]
    # Of the periods of one stretch, the smallest counts.
    keep = np.concatenate([[True], (start[1:] != start[:-1]) | (length[1:] != length[:-1])])[: len(start)]
    start, length, period = start[keep], length[keep], period[keep]
    text = np.searchsorted(marks, start, "right") - 1
    start = start - marks[text] - 1
    order = np.lexsort((period, start, text))
    return text[order], start[order], length[order], period[order]


def repeated_runs(text: Column) -> Column:
    """The runs of each text and the text without their repeats.

    A struct of `runs` (start, length, period; words numbered from 0, sorted by start,
    then period) and `kept`: the words joined by single spaces, of every run only the
    first period. Words are cut at ASCII white space and compared as they are. A null or
    empty text has no runs and an empty rest. Memory grows with the longest text.
    """
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def apply(texts: list[str | None]) -> pa.Array:
        words = [t.encode("utf-8", "replace").split() if t else [] for t in texts]
        number = defaultdict(count().__next__).__getitem__
        at, start, length, period = find_runs([np.fromiter(map(number, own), np.int64, len(own)) for own in words])
        ends = np.searchsorted(at, np.arange(len(texts) + 1))
        kept = []
        for own, low, high in zip(words, ends, ends[1:]):
            if low < high:
                change = np.zeros(len(own) + 1, int)
                np.add.at(change, start[low:high] + period[low:high], 1)
                np.add.at(change, start[low:high] + length[low:high], -1)
                own = compress(own, np.cumsum(change) == 0)
            kept.append(b" ".join(own))
        runs = pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in (start, length, period)], fields=list(run))
        found = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), runs)
        return pa.StructArray.from_arrays([found, pa.array(kept, pa.binary()).cast(pa.string())], ["runs", "kept"])

    return text_function(lambda: apply, "struct<runs: array<struct<start: bigint, length: bigint, period: bigint>>, kept: string>")(text)
