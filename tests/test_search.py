"""The word index against plain Python."""

import os
import unicodedata
from collections import Counter
from pressroom.plans import catalog


def _words(text):
    plain = "".join(c.lower() for c in unicodedata.normalize("NFD", text or "") if unicodedata.category(c) != "Mn")
    return "".join(c if unicodedata.category(c) in ("Lu", "Ll", "Lt", "Lm", "Lo", "Nd") else " " for c in plain).split(" ")


def _expected(rows):
    found = {}
    for key, *fields in rows:
        for i, text in enumerate(fields):
            for word, n in Counter(_words(text)).items():
                if word:
                    found.setdefault((word, key), [0] * len(fields))[i] += n
    return sorted((*k, *v) for k, v in found.items())


def test_index_of_the_current_catalog(spark, data_root):
    data = os.path.join(data_root, "sf0.001")
    books = catalog.catalog_without_images(spark, data).select("id", "name", "description").collect()
    assert sorted(map(tuple, catalog.catalog_search_index(spark, data).collect())) == _expected(books)
