"""Mix sources to target weights by Poisson replication.

A source that should make up a share of the training data is repeated at a
mean rate of (target bytes / own bytes).  Each document draws its number of
copies from a Poisson distribution with that mean: a uniform number hashed
from the seed and the document is looked up in the distribution's cumulative
table.  No state is shared between documents, so any task can decide on its
rows alone and a rerun gives the same copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pressroom.llm.common import read_corpus, unfold, whole_row, written

# A mean above this is drawn as a sum of several equal Poisson numbers, which has the same
# distribution; the table of one draw then stays short and exp(-mean) far from underflow.
_MEAN_OF_ONE_DRAW = 16.0
# P(X >= 96) for a mean of 16 is below 1e-40, far beyond the resolution of a double.
_TABLE_LENGTH = 96


def source_rates(docs: DataFrame, weights: dict[str, float] | None = None, smoothing: float = 0.5,
                 epochs: float = 1.0, source: str = "source", text: str = "text") -> DataFrame:
    """``source, bytes, rate``: how often each source is to be repeated on average.

    ``weights`` gives the relative weight of a source; others weigh their
    share of all bytes to the power ``smoothing`` (1: as they are, 0: all
    sources alike).  The mix has ``epochs`` times the bytes of the input.  A
    source without any text has rate ``epochs``.
    """
    sizes = docs.groupBy(F.col(source).alias("source")).agg(
        F.coalesce(F.sum(F.octet_length(text)), F.lit(0)).alias("bytes"))
    sizes = written(sizes, "mixing", "sizes")
    total = sizes.agg(F.sum("bytes")).first()[0] or 1
    weight = F.pow(F.col("bytes") / F.lit(float(total)), F.lit(smoothing))
    if weights:
        named = docs.sparkSession.createDataFrame([(k, float(v)) for k, v in weights.items()], "name string, w double")
        sizes = sizes.join(named, F.col("source").eqNullSafe(F.col("name")), "left").drop("name")
        weight = F.coalesce("w", weight)
    weighed = sizes.select("source", "bytes", F.when(F.col("bytes") > 0, weight).otherwise(0.0).alias("weight"))
    all_weights = weighed.agg(F.sum("weight")).first()[0] or 1.0
    rate = F.lit(epochs * total / all_weights) * F.col("weight") / F.col("bytes")
    return weighed.select("source", "bytes", F.when(F.col("bytes") > 0, rate).otherwise(F.lit(epochs)).alias("rate"))


def _cumulative(mean: Column) -> Column:
    """P(X <= k) for k = 0, 1, ... of a Poisson number with this mean, as an array."""
    first = F.exp(-mean)
    state = F.struct(first.alias("p"), first.alias("sum"), F.array(first).alias("table"))

    def step(s: Column, k: Column) -> Column:
        p = s["p"] * mean / k
        return F.struct(p.alias("p"), (s["sum"] + p).alias("sum"), F.concat(s["table"], F.array(s["sum"] + p)).alias("table"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(_TABLE_LENGTH)), state, step, lambda s: s["table"])


def _uniform(seed: int, *of: Column) -> Column:
    """A number in [0, 1) hashed from ``of``."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *of), 11) * F.lit(2.0 ** -53)


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, smoothing: float = 0.5,
                epochs: float = 1.0, seed: int = 42, doc_id: str = "doc_id", source: str = "source",
                text: str = "text") -> DataFrame:
    """``docs`` with each row repeated by its Poisson count, in one global random order.

    Adds ``copy`` (1, 2, ... within a document); an input column of that name
    is replaced.  Null sources form a source of their own; null texts have no
    bytes.  Rows equal in id and text get the same count.  An empty table
    gives an empty result.
    """
    rates = source_rates(docs, weights, smoothing, epochs, source, text)
    draws = F.greatest(F.lit(1), F.ceil(F.col("rate") / _MEAN_OF_ONE_DRAW)).cast("int")
    rates = written(rates.select(F.col("source").alias("_source"), draws.alias("_draws"),
                                 _cumulative(F.col("rate") / draws).alias("_table")), "mixing", "rates")
    rows = docs.select(whole_row(docs).alias("_row"), F.col(source).alias("_of"),
                       F.xxhash64(F.col(doc_id), F.col(text)).alias("_key"),
                       F.monotonically_increasing_id().alias("_at"))  # splits masses of equal rows
    # The planner broadcasts the rates while they are small and else splits hot sources at run time.
    rows = rows.join(rates, F.col("_of").eqNullSafe(F.col("_source")), "inner")
    count = F.aggregate(F.sequence(F.lit(1), F.col("_draws")), F.lit(0), lambda n, i: n + F.size(
        F.filter("_table", lambda below: below <= _uniform(seed, F.col("_key"), i))))
    copies = rows.withColumn("_count", count).filter("_count > 0").select(
        "_row", "_key", "_at", F.explode(F.sequence(F.lit(1), F.col("_count"))).alias("_copy"))
    shuffled = copies.orderBy(F.xxhash64(F.lit(seed + 1), "_key", "_copy"), "_at")
    return unfold(shuffled, "_row", copy=F.col("_copy"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents mixed with the weight of large sources damped, as whole rows in training order."""
    return mix_sources(read_corpus(spark, data_dir))
