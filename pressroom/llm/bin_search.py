"""Packing lengths into few bins: best fit first, then exchanges between underfull bins."""

from __future__ import annotations

import numpy as np


def fewest_bins(lengths: np.ndarray, capacity: int) -> int:
    """A lower bound of the bins needed.

    For each length ``s`` up to half a bin: pieces above half a bin never share one,
    and what those of at most ``capacity - s`` leave free takes pieces of ``s`` and more.
    """
    count = np.bincount(lengths, minlength=capacity + 1)
    filled = count * np.arange(capacity + 1)
    half = capacity // 2
    large, large_filled = count[half + 1:].sum(), np.cumsum(filled[half + 1:])
    s = np.arange(half + 1)
    # Large pieces that leave room for a piece of s, and what the others of s and more need beyond that room.
    shared = np.concatenate([[0], np.cumsum(count[half + 1:])])[np.maximum(capacity - s - half, 0)]
    shared_filled = np.concatenate([[0], large_filled])[np.maximum(capacity - s - half, 0)]
    small = np.cumsum(filled[half::-1])[::-1]
    more = -(-(small - (shared * capacity - shared_filled)) // capacity)
    return int(large + max(0, more.max()))


def best_fit(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """The bin of each piece: longest first, each into the fullest bin that has room."""
    open_bins: list[list[int]] = [[] for _ in range(capacity + 1)]
    room, bins = 0, 0  # bit f of room: some bin has f free
    placed = np.empty(len(lengths), np.int64)
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        fitting = room >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            target = open_bins[free].pop()
            if not open_bins[free]:
                room ^= 1 << free
        else:
            free, target, bins = capacity, bins, bins + 1
        placed[i] = target
        if free > length:
            open_bins[free - length].append(target)
            room |= 1 << (free - length)
    return placed


def _offers(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct sums of one or two of these pieces in rising order, each with its pieces (the same one twice: a single)."""
    one, other = np.triu_indices(len(lengths))
    sums = np.where(one == other, lengths[one], lengths[one] + lengths[other])
    sums, first = np.unique(sums, return_index=True)
    return sums, one[first], other[first]


def improve(lengths: np.ndarray, placed: np.ndarray, capacity: int) -> np.ndarray:
    """``placed`` with bins emptied by exchanges between underfull bins.

    The emptiest bin gives one or two pieces to a fuller one, for a shorter
    piece or for none, wherever that fills the other most.  Each exchange
    increases the sum of squared fills, so the search ends: when the bins are
    as few as can be, or when no bin can give any more.
    """
    placed = placed.copy()
    fill = np.bincount(placed, lengths).astype(np.int64)
    spare = len(fill) - fewest_bins(lengths, capacity)
    if spare <= 0:
        return placed
    mine = np.flatnonzero(fill[placed] < capacity)
    bins = np.unique(placed[mine])
    # One piece of no length in each bin stands for taking nothing back.
    length, at = np.concatenate([lengths[mine], np.zeros(len(bins), np.int64)]), np.concatenate([placed[mine], bins])
    waiting = dict.fromkeys(bins[np.argsort(fill[bins], kind="stable")].tolist())
    while spare > 0 and waiting:
        giver = min(waiting, key=fill.__getitem__)
        del waiting[giver]
        while fill[giver]:
            given = np.flatnonzero((at == giver) & (length > 0))
            sums, one, other = _offers(length[given])
            best = np.searchsorted(sums, length + capacity - fill[at], side="right") - 1
            gain = np.where((best >= 0) & (at != giver) & (fill[at] >= fill[giver]), sums[best] - length, 0)
            k = int(gain.argmax())
            if gain[k] <= 0:
                break
            taker = at[k]
            if length[k]:
                at[k] = giver
            at[given[[one[best[k]], other[best[k]]]]] = taker
            fill[taker] += gain[k]
            fill[giver] -= gain[k]
        spare -= fill[giver] == 0
    placed[mine] = at[:len(mine)]
    return placed


def pack_lengths(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """The bin of each piece, for pieces of 1 to ``capacity``."""
    return improve(lengths, best_fit(lengths, capacity), capacity)
