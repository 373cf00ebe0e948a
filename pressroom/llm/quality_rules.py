"""Quality rules judged per document and per host.

Every document is measured with built-in functions: words, symbols,
repeated lines and repeated five-word windows.  Too few words or too much
repetition rejects a document by itself.  The softer signs (symbols among
the words, repeated lines) are also common in good text such as tables, so
the host decides: failures are counted per host, the rates are shrunk
towards the rate of all hosts by an empirical beta prior, and a document
that fails a soft rule stays only where such failures are rare.  A host that
fails more often than not loses all its documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pressroom.llm.common import WORD_BREAK, let, read_corpus, unfold, whole_row, written

SYMBOLS = r"[#*$%&|<>]"
WINDOW = 5
# Soft rules: more than one symbol per 20 word characters; more than 30 % repeated lines.
MAX_SYMBOL_SHARE = 0.05
MAX_REPEATED_LINES = 0.3
# Rates of failing documents above which a host loses its soft failures, or all documents.
TOLERATED_RATE = 0.02
HOPELESS_RATE = 0.5


def _covered(hashes: Column) -> Column:
    """Words that lie in windows whose hash occurs twice or more."""
    def count(found: Column) -> Column:
        repeated = F.filter(found, lambda x, i: F.coalesce(x["h"] == F.get(found, i - 1)["h"], F.lit(False))
                            | F.coalesce(x["h"] == F.get(found, i + 1)["h"], F.lit(False)))
        starts = F.array_sort(F.transform(repeated, lambda x: x["i"]))
        # A window adds the words up to the start of the next one, at most its own length.
        return let(starts, lambda s: F.aggregate(
            F.transform(s, lambda at, i: F.least(F.lit(WINDOW), F.coalesce(F.get(s, i + 1) - at, F.lit(WINDOW)))),
            F.lit(0), lambda total, n: total + n))

    ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(let(ordered, count))


def measures(text: Column) -> Column:
    """Struct of ``n_words, word_chars, n_symbols, n_lines, n_dup_lines, n_repeat_words`` (long)."""
    text = F.coalesce(text, F.lit(""))

    def of_words(words: Column) -> Column:
        windows = F.transform(F.sequence(F.lit(1), F.size(words) - (WINDOW - 1)),
                              lambda i: F.xxhash64(F.slice(words, i, WINDOW)))
        return F.struct(F.size(words).alias("n_words"), F.length(F.array_join(words, "")).alias("word_chars"),
                        F.when(F.size(words) > WINDOW, let(windows, _covered)).otherwise(F.lit(0)).alias("n_repeat_words"))

    def of_lines(lines: Column) -> Column:
        return F.struct(F.size(lines).alias("n_lines"),
                        (F.size(lines) - F.size(F.array_distinct(lines))).alias("n_dup_lines"))

    words = F.array_remove(F.split(text, WORD_BREAK), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    symbols = F.length(text) - F.length(F.regexp_replace(text, SYMBOLS, ""))
    return let(F.struct(let(words, of_words).alias("w"), let(lines, of_lines).alias("l"), symbols.alias("s")),
               lambda m: F.struct(*[v.cast("long").alias(k) for k, v in {
                   "n_words": m["w"]["n_words"], "word_chars": m["w"]["word_chars"], "n_symbols": m["s"],
                   "n_lines": m["l"]["n_lines"], "n_dup_lines": m["l"]["n_dup_lines"],
                   "n_repeat_words": m["w"]["n_repeat_words"]}.items()]))


def host_rates(judged: DataFrame) -> DataFrame:
    """``host, documents, failures, rate`` from rows ``host, failed``; ``rate`` is shrunk.

    The beta prior has the mean and the spread of the hosts' own rates, weighted
    by their documents (method of moments), so a host with few documents stays near the
    mean and one with many keeps its own rate.
    """
    hosts = written(judged.groupBy("host").agg(F.count("*").alias("documents"),
                                               F.sum(F.col("failed").cast("long")).alias("failures")), "quality", "hosts")
    found = hosts.agg(F.count("*").alias("hosts"), F.sum("documents").alias("n"), F.sum("failures").alias("f"),
                      F.sum(F.col("failures") ** 2 / F.col("documents")).alias("squares")).first()
    mean, weight = (found["f"] / found["n"] if found["n"] else 0.0), 0.0
    if 0 < mean < 1:
        # Of the spread of the rates, chance explains a part; only the rest tells hosts apart.
        spread = found["squares"] / found["n"] - mean ** 2 - mean * (1 - mean) * found["hosts"] / found["n"]
        weight = max(mean * (1 - mean) / max(spread, 1e-6) - 1, 0.0)
    return hosts.withColumn("rate", (F.col("failures") + weight * mean) / (F.col("documents") + weight))


def judge(docs: DataFrame, host: str = "source", text: str = "text") -> DataFrame:
    """``docs`` with its measures, ``base_failed``, ``host_rate`` and ``kept``.

    Columns of ``docs`` named like an added one are replaced.  A null text
    counts as empty and fails for its lack of words; rows with a null host
    form one host; repeated rows are judged alike; no rows give no rows.
    """
    m = F.col("_m")
    measured = docs.select(whole_row(docs).alias("_row"), F.col(host).alias("_host"), measures(F.col(text)).alias("_m"))
    measured = written(measured, "quality", "measured")
    base = (m["n_words"] < 10) | (100 * m["n_repeat_words"] > 20 * m["n_words"])
    soft = ((m["n_symbols"] > MAX_SYMBOL_SHARE * m["word_chars"])
            | (m["n_dup_lines"] > MAX_REPEATED_LINES * m["n_lines"]))
    rates = written(host_rates(measured.select(F.col("_host").alias("host"), (base | soft).alias("failed"))),
                    "quality", "rates").select(F.col("host").alias("_of"), F.col("rate").alias("_rate"))
    known = measured.join(rates, F.col("_host").eqNullSafe(F.col("_of")), "left")
    kept = ~base & (F.col("_rate") <= HOPELESS_RATE) & (~soft | (F.col("_rate") <= TOLERATED_RATE))
    fields = measured.schema["_m"].dataType.names
    return unfold(known, "_row", **{f: m[f] for f in fields}, base_failed=base, host_rate=F.col("_rate"), kept=kept)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of every document, without its text."""
    docs = read_corpus(spark, data_dir)
    return judge(docs.select("doc_id", "source", "text")).drop("text")
