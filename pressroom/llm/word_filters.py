"""Bloom filters over words, and the single edits of a word that such filters may hold.

A word's hash is a sum over its letters and their places, so that the hash of
an edited word takes a few additions.  Words are those of Latin-1 letters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# Bits a word takes, and how many of them it sets in its block of 64.
BITS_PER_WORD = 16
BITS_SET = 5
# Letters hashed at once.
LETTERS_AT_ONCE = 1 << 20


def letters_of(words: list[str]) -> np.ndarray:
    """One row of letter codes for each of these words of equal length."""
    return np.frombuffer("".join(words).encode("latin-1"), np.uint8).reshape(len(words), -1)


def _values(places: np.ndarray, letters: np.ndarray) -> np.ndarray:
    """A random-looking number for each letter at each place."""
    x = (places.astype(np.uint64) << np.uint64(8) | letters.astype(np.uint64)) + np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


def hashes(letters: np.ndarray) -> np.ndarray:
    """The hash of each row of letters."""
    return _values(np.arange(letters.shape[1]), letters).sum(1, dtype=np.uint64)


def part_of(hashed: np.ndarray, parts: int) -> np.ndarray:
    """The filter, of ``parts`` for one length, that a word with this hash belongs to."""
    return (hashed * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(33)) % np.uint64(parts)


def _place(hashed: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """The block of each hash and its bits there."""
    bits = np.zeros(hashed.shape, np.uint64)
    for i in range(BITS_SET):
        bits |= np.uint64(1) << (hashed >> np.uint64(6 * i) & np.uint64(63))
    return (hashed >> np.uint64(32)) * np.uint64(blocks) >> np.uint64(32), bits


def build_filter(hashed: np.ndarray) -> np.ndarray:
    """The filter of these hashes."""
    blocks = np.zeros(-(-len(hashed) * BITS_PER_WORD // 64), np.uint64)
    at, bits = _place(hashed, len(blocks))
    np.bitwise_or.at(blocks, at.astype(np.int64), bits)
    return blocks


def _held(filters: dict[int, np.ndarray], parts: int, hashed: np.ndarray) -> np.ndarray:
    """Which hashes some filter may hold; parts that are not at hand hold none."""
    found = np.zeros(hashed.shape, bool)
    part = part_of(hashed, parts) if parts > 1 else None
    for number, blocks in filters.items():
        at, bits = _place(hashed, len(blocks))
        hit = blocks[at.astype(np.int64)] & bits == bits
        found |= hit if part is None else hit & (part == number)
    return found


def likely_neighbours(words: list[str], shorter: tuple[dict[int, np.ndarray], int], equal: tuple[dict[int, np.ndarray], int],
                      alphabet: bytes) -> Iterator[tuple[int, str]]:
    """``index, edited word`` for edits of these words of one length that the filters may hold.

    ``shorter`` and ``equal`` are the filters at hand for words one letter shorter and for
    words as long, each with the number of parts.  A letter is only replaced
    by a greater one, so of two words that differ in one letter just one finds the other.
    """
    step = max(1, LETTERS_AT_ONCE // len(words[0]))
    for first in range(0, len(words), step):
        some = words[first:first + step]
        letters = letters_of(some)
        places = np.arange(letters.shape[1])
        values = _values(places, letters)
        total = values.sum(1, dtype=np.uint64, keepdims=True)
        if shorter[0]:
            # Letters after the deleted one move up a place.
            moved = np.zeros_like(values)
            moved[:, 1:] = _values(places[:-1], letters[:, 1:])
            after = moved.sum(1, dtype=np.uint64, keepdims=True) - np.cumsum(moved, 1, dtype=np.uint64)
            before = np.cumsum(values, 1, dtype=np.uint64) - values
            hit = _held(*shorter, before + after)
            hit[:, 1:] &= letters[:, 1:] != letters[:, :-1]  # either of two equal letters gives the same word
            for i, at in np.argwhere(hit).tolist():
                yield first + i, some[i][:at] + some[i][at + 1:]
        for letter in alphabet if equal[0] else b"":
            lower = np.nonzero(letters < letter)
            hashed = (total - values)[lower] + _values(places, np.uint8(letter))[lower[1]]
            hit = _held(*equal, hashed)
            for i, at in zip(lower[0][hit].tolist(), lower[1][hit].tolist()):
                yield first + i, some[i][:at] + chr(letter) + some[i][at + 1:]
