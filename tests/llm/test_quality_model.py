import random

import numpy as np
from pyspark.sql import functions as F

from pressroom.llm.quality_model import Network, score_quality
from tests.llm.corpus import frame, odd_texts, sentence

def held_out():
    return F.col("doc_id") % 3 == 1


def test_held_out_documents_are_told_apart(spark):
    rng = random.Random(20)
    texts, labels = odd_texts(rng), []
    for i in range(len(texts), 900):
        good = rng.random() < 0.6
        words = sentence(rng, rng.randint(20, 150))
        texts.append(words if good else rng.choice([words.upper().replace(" ", "!! "), words.replace(" ", " | ")]))
        # held-out labels are wrong on purpose: reading them would show
        labels.append((i, int(good) if i % 3 != 1 else int(not good)))
    labels += [(20, None), (None, 1)]
    frames = frame(spark, texts).selectExpr("*", "1 as features", "2 as label"), spark.createDataFrame(labels, "doc_id long, quality int")
    rows = {r.doc_id: r for r in score_quality(*frames, held_out()).collect()}
    assert len(rows) == len(texts) and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in rows.values())
    held = [(i, good) for i, good in labels if i is not None and good is not None and i % 3 == 1]
    assert sum(rows[i].predicted != wrong for i, wrong in held) > 0.95 * len(held)


def test_temperature_calibrates():
    rng = np.random.default_rng(7)
    x = rng.standard_normal((4000, 64))
    chance = 1 / (1 + np.exp(-1.5 * x[:, 0]))
    y = (rng.random(4000) < chance).astype(float)
    p = Network(x[:2000], y[:2000]).probabilities(x[2000:])
    for low in (0.0, 0.25, 0.5, 0.75):
        part = (p >= low) & (p < low + 0.25)
        assert abs(p[part].mean() - y[2000:][part].mean()) < 0.12


def test_no_rows_no_labels_one_kind_of_label(spark):
    none = spark.createDataFrame([], "doc_id long, quality int")
    ones = spark.createDataFrame([(i, 1) for i in range(5)], "doc_id long, quality int")
    assert score_quality(frame(spark, []), none, held_out()).count() == 0
    docs = frame(spark, ["a b", None], ids=[None, 2])
    assert {r.score for r in score_quality(docs, none, held_out()).collect()} == {0.5}
    assert {r.score for r in score_quality(docs, ones, held_out()).collect()} == {1.0}
