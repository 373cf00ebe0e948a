"""Subword ids of texts, with each distinct word encoded once."""

from __future__ import annotations

import re
from array import array
from functools import lru_cache

from tokenizers import Tokenizer

# Entries of a worker's table; it starts anew beyond that, which bounds its memory.
TABLE_SIZE = 1 << 20

# Latin letters (but İ, whose lower case is two characters), then ASCII punctuation: such a word splits into these two under the usual patterns.
_LETTERS_THEN_MARKS = re.compile(r"([A-Za-zÀ-ÖØ-öø-įı-ɏ]+)([!-/:-@\[-`{-~]*)")
_PROBES = ["word", "Word", "ÉTÉ", "élan,", "strange'.", "unhappily*** ", "ǅ|", "Straße", "a"]


class WordEncoder:
    """Encodes texts with a tokenizer that never joins characters across white space.

    Ids are kept per word as little-endian 32-bit numbers, so that the ids of a
    text are the joined bytes of its words.  Letters that the table lacks go
    to the tokenizer's model directly, past the normalizer and the splitter,
    provided that this gives the same ids for some probes.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.table: dict[bytes, bytes] = {}
        # The model's spelling of each letter.
        spelled = ((c, self.tokenizer.pre_tokenizer.pre_tokenize_str(chr(c))) for c in range(0xC0, 0x250)) \
            if self.tokenizer.pre_tokenizer else ()
        self.alphabet = {c: parts[0][0] for c, parts in spelled if len(parts) == 1}
        self.direct = all(self._ids_of_letters(m[1]) + self._ids(m[2]) == self._ids(p)
                          for p in _PROBES if (m := _LETTERS_THEN_MARKS.match(p)))

    def _ids(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes() if text else b""

    def _ids_of_letters(self, letters: str) -> bytes:
        letters = letters.lower()
        if not letters.isascii():
            letters = letters.translate(self.alphabet)
        return array("I", [t.id for t in self.model.tokenize(letters)]).tobytes()

    def word_ids(self, word: bytes) -> bytes:
        """The ids of one word, not kept in the table unless it is all marks."""
        split = _LETTERS_THEN_MARKS.fullmatch(word.decode()) if self.direct else None
        if not split:
            return self._ids(word.decode())
        marks = split[2].encode()
        if marks and marks not in self.table:
            self.table[marks] = self._ids(split[2])
        return self._ids_of_letters(split[1]) + (self.table[marks] if marks else b"")

    def _learn(self, words: set[bytes]) -> None:
        if len(self.table) > TABLE_SIZE:
            self.table.clear()
        for word in words.difference(self.table):
            self.table[word] = self.word_ids(word)

    def encode(self, text: bytes) -> bytes:
        """The ids of a text as little-endian 32-bit numbers."""
        words = text.split()
        try:
            return b"".join(map(self.table.__getitem__, words))
        except KeyError:
            self._learn(set(words))
            return b"".join(map(self.table.__getitem__, words))


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """The encoder of this worker for a tokenizer file."""
    return WordEncoder(path)
