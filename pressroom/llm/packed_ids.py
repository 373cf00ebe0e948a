"""Patched frame-of-reference packing of token ids.

Ids are cut into blocks.  A block stores its minimum and the differences to
it, packed in as many bits as its ``PERCENTILE`` smallest differences need.
The few larger ones, the exceptions, are kept whole in a list.  An index
tells where each block starts, so any id can be read without the ones before.

Layout, little-endian: number of ids, number of exceptions (2 x uint32); then
per block its start among the packed bytes, its minimum, its first exception
(3 x uint32) and its width (uint8); then the exceptions' places (uint32) and
ids (uint32); then the packed bytes.
"""

from __future__ import annotations

import numpy as np

BLOCK = 256
PERCENTILE = 0.98
_INDEX = np.dtype([("start", "<u4"), ("least", "<u4"), ("exception", "<u4"), ("width", "u1")])


def pack(ids: np.ndarray) -> bytes:
    """The packed form of an array of unsigned 32-bit ids."""
    blocks = np.full(-(-len(ids) // BLOCK) * BLOCK, ids[-1] if len(ids) else 0, dtype=np.uint32)
    blocks[:len(ids)] = ids
    blocks = blocks.reshape(-1, BLOCK)
    index = np.zeros(len(blocks), dtype=_INDEX)
    index["least"] = blocks.min(axis=1, initial=2 ** 32 - 1) if len(ids) else 0
    apart = blocks - index["least"][:, None]
    typical = np.partition(apart, int(PERCENTILE * (BLOCK - 1)), axis=1)[:, int(PERCENTILE * (BLOCK - 1))] if len(ids) else apart[:, 0]
    width = np.ceil(np.log2(typical.astype(np.float64) + 1)).astype(np.int64)
    index["width"] = width
    sizes = width * (BLOCK // 8)
    starts = np.cumsum(sizes) - sizes
    index["start"] = starts
    large = apart.astype(np.uint64) >> width[:, None].astype(np.uint64) != 0
    places = np.flatnonzero(large)
    index["exception"] = np.searchsorted(places, np.arange(len(blocks)) * BLOCK)
    packed = np.zeros(int(sizes.sum()), dtype=np.uint8)
    for w in np.unique(width[width > 0]):
        rows = np.flatnonzero(width == w)
        bits = np.unpackbits(apart[rows].astype("<u4").view(np.uint8).reshape(len(rows), BLOCK, 4), axis=2, count=int(w), bitorder="little")
        packed[starts[rows][:, None] + np.arange(w * BLOCK // 8)] = np.packbits(bits.reshape(len(rows), -1), axis=1, bitorder="little")
    return b"".join([np.array([len(ids), len(places)], "<u4").tobytes(), index.tobytes(), places.astype("<u4").tobytes(),
                     blocks.reshape(-1)[places].astype("<u4").tobytes(), packed.tobytes()])


def unpack(data: bytes, first: int = 0, last: int | None = None) -> np.ndarray:
    """The ids from number ``first`` up to ``last`` (all by default); only the blocks they lie in are read."""
    n, exceptions = np.frombuffer(data, "<u4", 2).tolist()
    last = n if last is None else min(last, n)
    if first >= last:
        return np.empty(0, dtype=np.uint32)
    blocks = -(-n // BLOCK)
    index = np.frombuffer(data, _INDEX, blocks, 8)
    at = 8 + index.nbytes
    places, whole = np.frombuffer(data, "<u4", 2 * exceptions, at).reshape(2, -1)
    packed = np.frombuffer(data, np.uint8, offset=at + 8 * exceptions)
    begin, end = first // BLOCK, -(-last // BLOCK)
    ids = np.repeat(index["least"][begin:end], BLOCK).reshape(-1, BLOCK)
    width = index["width"][begin:end].astype(np.int64)
    for w in np.unique(width[width > 0]):
        rows = np.flatnonzero(width == w)
        taken = packed[index["start"][begin:end][rows].astype(np.int64)[:, None] + np.arange(w * BLOCK // 8)]
        bits = np.zeros((len(rows), BLOCK, 32), dtype=np.uint8)
        bits[:, :, :w] = np.unpackbits(taken, axis=1, bitorder="little").reshape(len(rows), BLOCK, w)
        ids[rows] += np.packbits(bits, axis=2, bitorder="little").view("<u4")[:, :, 0]
    ids = ids.reshape(-1)
    low = index["exception"][begin]
    high = index["exception"][end] if end < blocks else exceptions
    ids[places[low:high] - begin * BLOCK] = whole[low:high]
    return ids[first - begin * BLOCK:last - begin * BLOCK]
