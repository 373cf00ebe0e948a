import random

import corpus_pipeline
from tests.llm.corpus import frame, odd_texts, sentence


def test_stages_take_effect_and_clean_documents_stay(spark, scratch_dir):
    rng = random.Random(12)
    clean = [sentence(rng, 120) for _ in range(200)]
    leak = sentence(rng, 20) + ". " + sentence(rng, 5) + "."
    texts = clean + [clean[0], clean[1] + " again", sentence(rng, 60) + "\n" + leak, "too short"] + odd_texts(rng)[:-1]
    ids = [*range(len(texts) - 1), None]
    docs = frame(spark, texts, ids=ids)
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    stages = dict(corpus_pipeline.STAGES)
    left = docs
    for name in ("quality rules", "near duplicates", "benchmark decontamination"):
        left = stages[name](spark, left, scratch_dir)
        assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == list(range(200))
    rows = corpus_pipeline.run(spark, scratch_dir).collect()
    assert {r.doc_id for r in rows} <= set(range(200)) and 120 < len(rows) < 280
    assert [(r.shard, r.slot) for r in rows] == sorted((r.shard, r.slot) for r in rows)


def test_no_documents(spark, scratch_dir):
    frame(spark, []).write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    assert corpus_pipeline.run(spark, scratch_dir).count() == 0
