"""From raw documents to training shards, one stage after another.

``STAGES`` names the steps in order.  Each takes the session, the documents
that the step before left, and the folder of the tables, and returns the
documents that go on.  ``run`` writes the result of each step before the next
one reads it, so a lost executor never repeats more than one step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pressroom.llm.common import read_corpus, written
from pressroom.llm.decontamination import find_leaks
from pressroom.llm.mixing import mix_sources
from pressroom.llm.near_duplicates import first_of_each
from pressroom.llm.quality_rules import judge
from pressroom.llm.sharding import assign_shards


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that their own measures and their host's record let pass."""
    return judge(docs).filter("kept").select(*docs.columns)


def near_duplicate_removal(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return first_of_each(docs)


def decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that contain no test item of the benchmark."""
    marked = find_leaks(docs, read_corpus(spark, data_dir, "benchmark"))
    return marked.filter(F.size("leaks") == 0).select(*docs.columns)


def source_mixing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated so that large sources weigh less, in random order."""
    return mix_sources(docs).select(*docs.columns)


def sharding(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with their shard and slot, stored in that order."""
    return assign_shards(docs).orderBy("shard", "slot")


STAGES = [("quality rules", quality_rules), ("near duplicates", near_duplicate_removal),
          ("benchmark decontamination", decontamination), ("source mixing", source_mixing), ("sharding", sharding)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``."""
    docs = read_corpus(spark, data_dir)
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), "pipeline", name.replace(" ", "_"))
    return docs
