"""A run-length grammar of a sequence, and common extensions read off it.

Recompression shortens the sequence round by round: first every block of one
repeated symbol, then every pair of a left and a right symbol becomes one new
symbol.  Equal stretches get equal symbols but at their ends, so two places are
compared with few steps, from the long symbols down to the short ones.
"""

from __future__ import annotations

import numpy as np
import pandas as pd

# Each round shortens a text by a third or so; places are compared rightly after any number of rounds.
ROUNDS = 64


def _named(first: np.ndarray, second: np.ndarray, free: int) -> tuple[np.ndarray, int]:
    """One symbol from ``free`` on for each distinct pair, and the next free symbol."""
    codes, distinct = pd.factorize(first << 32 | second)
    return codes + free, free + len(distinct)


def _right(symbols: np.ndarray, number: int) -> np.ndarray:
    """Which symbols are right ones in this round: about half, chosen anew each time."""
    mixed = (symbols.astype(np.uint64) + np.uint64(number * 0x632BE5AB)) * np.uint64(0x9E3779B97F4A7C15)
    return (mixed >> np.uint64(40) & np.uint64(1)).astype(bool)


class Grammar:
    """The grammar of ``symbols``; negative symbols are unique marks that never join others.

    The first and the last symbol must be marks.
    """

    def __init__(self, symbols: np.ndarray):
        at, now, free = np.arange(len(symbols)), symbols.astype(np.int64), int(symbols.max(initial=0)) + 1
        self.top = np.zeros(len(symbols), np.int64)  # last round in which a symbol begins here
        rounds = []
        while not rounds or len(rounds) < ROUNDS and ((now[1:] >= 0) & (now[:-1] >= 0)).any():
            self.top[at] = len(rounds)
            starts = np.flatnonzero(np.r_[True, now[1:] != now[:-1]])
            sizes = np.diff(np.r_[starts, len(now)])
            edges = np.r_[at[starts], len(symbols)]
            block = np.repeat(np.arange(len(starts)), sizes)
            # What follows each place and where its block ends; what precedes it and where that block begins.
            rounds.append((at, now, edges[block + 1], np.r_[-1, now[:-1]], np.r_[0, edges[block[:-1]]]))
            at, now = at[starts], now[starts]
            many = sizes > 1
            now[many], free = _named(now[many], sizes[many], free)
            right = _right(now, len(rounds))
            joins = np.flatnonzero(~right[:-1] & right[1:] & (now[:-1] >= 0) & (now[1:] >= 0))
            now[joins], free = _named(now[joins], now[joins + 1], free)
            keep = np.ones(len(now), bool)
            keep[joins + 1] = False
            at, now = at[keep], now[keep]
        self.first = np.cumsum(self.top + 1) - self.top - 1
        self.next, self.end, self.last, self.begin = (np.empty(self.first[-1] + self.top[-1] + 1, np.int32) for _ in range(4))
        for number, (at, *values) in enumerate(rounds):
            for table, value in zip((self.next, self.end, self.last, self.begin), values):
                table[self.first[at] + number] = value

    def _extend(self, a: np.ndarray, b: np.ndarray, symbol: np.ndarray, edge: np.ndarray, way: int) -> np.ndarray:
        moved, cap, open_ = np.zeros(len(a), np.int64), np.full(len(a), self.top.max()), np.arange(len(a))
        while len(open_):
            x, y = a[open_] + way * moved[open_], b[open_] + way * moved[open_]
            level = np.minimum(np.minimum(self.top[x], self.top[y]), cap[open_])
            i, j = self.first[x] + level, self.first[y] + level
            same = symbol[i] == symbol[j]
            moved[open_] += np.where(same, np.minimum(way * (edge[i] - x), way * (edge[j] - y)), 0)
            cap[open_] = np.where(same, cap[open_], level - 1)
            open_ = open_[cap[open_] >= 0]
        return moved

    def common_after(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many symbols from ``a`` on equal those from ``b`` on, for each pair of different places."""
        return self._extend(a, b, self.next, self.end, 1)

    def common_before(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many symbols before ``a`` equal those before ``b``."""
        return self._extend(a, b, self.last, self.begin, -1)


def periodic_stretches(symbols: np.ndarray, longest: int, shortest: int, times: int = 3) -> np.ndarray:
    """``start, length, period`` of every maximal stretch of ``times`` periods or more and ``shortest`` symbols or more.

    ``symbols`` is as for ``Grammar`` and has at most ``longest`` symbols
    between two marks.  A stretch of ``times`` periods p holds several places that are multiples
    of p, so only these are compared with the place p further on; the
    grammar then tells how far the period reaches.  Sorted by start, then period.
    """
    firsts, lasts, periods = [], [], []
    for p in range(1, longest // times + 1):
        grid = symbols[::p]
        equal = grid[1:] == grid[:-1]
        twice = np.flatnonzero(equal[1:] & equal[:-1])
        if len(twice):
            gaps = np.flatnonzero(np.diff(twice) > 1)
            firsts.append(twice[np.r_[0, gaps + 1]] * p)
            lasts.append(twice[np.r_[gaps, len(twice) - 1]] * p)
            periods.append(np.full(len(gaps) + 1, p))
    found = [np.empty((0, 3), np.int64)]
    if firsts:
        grammar, at, last, period = Grammar(symbols), *map(np.concatenate, (firsts, lasts, periods))
        while len(at):
            after = grammar.common_after(at, at + period)
            before = grammar.common_before(at, at + period)
            length = before + after + period
            good = length >= np.maximum(times * period, shortest)
            found.append(np.stack([at - before, length, period], 1)[good])
            at = (at + after) // period * period + period  # past the first difference
            at, last, period = (x[at <= last] for x in (at, last, period))
    runs = np.concatenate(found)
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    # Multiples of a period give the same stretch again; the smallest comes first.
    runs = runs[np.r_[True, (runs[1:, :2] != runs[:-1, :2]).any(1)][:len(runs)]]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]
