"""Small corpora that the tests build; all texts are invented."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def sentence(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choice("bcdfglmnprst") + rng.choice("aeiou") for _ in range(rng.randint(1, 4)))
                    for _ in range(words))


def frame(spark, texts, sources=None, ids=None, schema=SCHEMA):
    """A documents table with these texts; source and id default to the row number."""
    rows = [(i if ids is None else ids[i], t, "en", f"host{i % 3}" if sources is None else sources[i],
             None if t is None else len(t)) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, schema)


def odd_texts(rng: random.Random) -> list[str | None]:
    """Null, empty, blank, one word, repeated rows, foreign letters and one very long text."""
    return [None, "", " \n\t ", "word", "same text twice over here", "same text twice over here",
            "Été à la plage 💡 Straße", "a\x0bb\x0cc\x1fd e", "\n\n", sentence(rng, 30_000)]
