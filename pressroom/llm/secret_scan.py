"""Find credentials in text and drop false alarms with a random forest.

Every value assigned to a credential's name is a candidate, whatever its length
and characters, and so is every run of 12 or more letters, digits and ``+/_-``
with a digit in it.  Most are harmless: card and phone numbers, identifiers, parts of
addresses.  A random forest tells them apart by length, changes between kinds
of characters, the share covered by dictionary words, the path or address
around the value, and the neighbouring words.

The forest learns from labelled findings.  Where no reviewed labels exist,
``evident_labels`` labels the findings that prove themselves: values in the
format of a provider's keys or assigned to a credential's name, against card
numbers with a right check digit, plain numbers, identifiers and addresses.  The forest
then decides on all others; it doesn't see the formats themselves.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pressroom.llm.common import WORD_BREAK, read_corpus, sample_by_hash, written

CANDIDATE = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])[A-Za-z0-9+/_-]{12,}"
# Key formats of well-known services, and names under which credentials are assigned.
KEY_FORMAT = r"^(AKIA[0-9A-Z]{16}|gh[pousr]_[A-Za-z0-9]{36,}|sk_live_[A-Za-z0-9]{16,}|xox[abp]-[A-Za-z0-9-]{16,}|AIza[A-Za-z0-9_-]{35})$"
CREDENTIAL_NAME = r"(?i)(passw|pwd|secret|token|api_?key|credential|auth(?!or(?!iz))|private_?key)"
# A value behind such a name and = or :, up to its closing quote, or else to a blank or the next assignment.
_NAMED = CREDENTIAL_NAME + r"[\w.-]{0,40}[\"'\])]{0,3}[\x20\t]?(?::=|=>|[=:]{1,3})[\x20\t]?"
_PLAIN = r"[^\s\"'](?:(?![\"']?[&,;][\"']?[\w-]{1,40}[\"']?[=:])\S)*?(?=[\"',;.)\]}>]*(?:\s|$)|[\"']?[&,;][\"']?[\w-]{1,40}[\"']?[=:])"
ASSIGNED = rf"({_NAMED})(?:(\")([^\"\r\n]{{1,1000}})(?=\")|(')([^'\r\n]{{1,1000}})(?=')|([\"']?)({_PLAIN}))"
# Stand around each assigned value while a text is taken apart.
_OPEN, _CLOSE = "\x01", "\x02"
IDENTIFIER = r"(?i)^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$"
# A dictionary word occurs at least this often in the corpus.
DICTIONARY_TIMES = 20
# Labelled findings for training at most, chosen by hash.
MAX_LABELLED = 200_000
TREES, DEPTH, SEED = 40, 7, 42
FEATURES = ["length", "digits", "upper", "changes", "variety", "dictionary", "slashes", "dots", "named", "assigned", "quoted", "before_length"]


def _marked(text: Column) -> Column:
    """``text`` with ``_OPEN`` and ``_CLOSE`` around the values assigned to credentials' names."""
    return F.regexp_replace(F.translate(text, _OPEN + _CLOSE, "\x03\x03"), ASSIGNED, f"$1$3$5$7{_OPEN}$4$6$8{_CLOSE}")


def _unmarked(text: Column) -> Column:
    return F.translate(text, _OPEN + _CLOSE, "")


def dictionary(docs: DataFrame, text: str = "text") -> DataFrame:
    """``entry``: letter sequences of three or more that are frequent in the corpus, in lower case.

    Candidates don't count, so a secret in many copied texts doesn't become a word.
    """
    prose = F.regexp_replace(_marked(F.col(text)), f"{_OPEN}[^{_CLOSE}]*{_CLOSE}|{CANDIDATE}", " ")
    words = docs.select(F.explode(F.split(F.lower(prose), r"[^\p{L}]+")).alias("entry")).filter(F.length("entry") >= 3)
    return words.groupBy("entry").count().filter(F.col("count") >= DICTIONARY_TIMES).select("entry")


def candidates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per candidate: document, number of the word it begins in, the value and its surroundings."""
    words = F.array_remove(F.split(F.col("_text"), WORD_BREAK), "")
    found = docs.select(F.col(doc_id).alias("doc_id"), _marked(F.col(text)).alias("_text"))
    found = found.filter(F.col("_text").contains(_OPEN) | F.col("_text").rlike(CANDIDATE)).select("doc_id", words.alias("words"))
    chosen = F.filter(F.transform("words", lambda w, i: F.struct(i.alias("word_no"), w.alias("word"))),
                      lambda s: s["word"].contains(_OPEN) | s["word"].rlike(CANDIDATE))
    # A quoted value of several words goes on in those that follow, at most as many as it may have characters.
    whole = lambda s: F.when(F.substring_index(s["word"], _OPEN, -1).contains(_CLOSE) | ~s["word"].contains(_OPEN), s["word"]).otherwise(
        F.regexp_extract(F.array_join(F.slice("words", s["word_no"] + 1, 1000), " "), rf"^\S*{_OPEN}[^{_CLOSE}]*{_CLOSE}\S*", 0))
    found = found.select("doc_id", F.explode(F.transform(chosen, lambda s: F.struct(
        s["word_no"].alias("word_no"), whole(s).alias("_marked"),
        _unmarked(F.concat_ws(" ", F.get("words", s["word_no"] - 2), F.get("words", s["word_no"] - 1))).alias("before"),
        _unmarked(F.get("words", s["word_no"] + 1)).alias("after")))).alias("found")).select("doc_id", "found.*")
    parts, others = F.split("_marked", _OPEN), F.regexp_replace("_marked", f"{_OPEN}[^{_CLOSE}]*{_CLOSE}", _OPEN)
    assigned = F.transform(F.slice(parts, 2, F.size(parts)), lambda part, i: F.struct(
        F.substring_index(part, _CLOSE, 1).alias("value"), _unmarked(F.get(parts, i)).alias("lead")))
    other = F.transform(F.regexp_extract_all(others, F.lit(f"({CANDIDATE})"), F.lit(1)), lambda value: F.struct(
        value.alias("value"), _unmarked(F.call_function("substring_index", others, value, F.lit(1))).alias("lead")))
    return found.select("doc_id", "word_no", _unmarked(F.col("_marked")).alias("around"), "before", "after",
                        F.explode(F.concat(assigned, other)).alias("found")).select("*", "found.*").drop("found")


def _share(value: Column, kind: str) -> Column:
    return F.length(F.regexp_replace(value, f"[^{kind}]", "")) / F.length(value)


def described(found: DataFrame, entries: DataFrame) -> DataFrame:
    """``found`` with the columns of ``FEATURES``; ``entries`` is the dictionary."""
    value, around, lead = F.col("value"), F.col("around"), F.col("lead")
    # Words inside the values, looked up in the dictionary: few rows against a table of any size.
    inside = found.select("value").distinct().select("value", F.explode(F.regexp_extract_all(F.lower("value"), F.lit(r"([a-z]{3,})"), F.lit(1))).alias("_part"))
    covered = inside.join(entries, F.col("_part") == F.col("entry")).groupBy(F.col("value").alias("_value")).agg(F.sum(F.length("_part")).alias("_covered"))
    kinds = F.translate(value, "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789", "A" * 26 + "a" * 26 + "0" * 10)
    return found.join(covered, value == F.col("_value"), "left").withColumns({
        "length": F.length(value).cast("double"),
        "digits": _share(value, "0-9"),
        "upper": _share(value, "A-Z"),
        "changes": F.length(F.regexp_replace(kinds, r"(.)\1*", "x")) / F.length(value),
        "variety": F.size(F.array_distinct(F.split(value, ""))) / F.least(F.length(value), F.lit(36)),
        "dictionary": F.coalesce("_covered", F.lit(0)) / F.length(value),
        "slashes": F.length(F.regexp_replace(around, "[^/]", "")).cast("double"),
        "dots": F.length(F.regexp_replace(around, "[^.]", "")).cast("double"),
        "named": F.concat_ws(" ", "before", lead).rlike(CREDENTIAL_NAME).cast("double"),
        "assigned": F.concat_ws(" ", "before", lead).rlike(r"[=:]\s*[\"']?$").cast("double"),
        "quoted": lead.rlike("[\"']$").cast("double"),
        "before_length": F.length(F.coalesce("before", F.lit(""))).cast("double"),
    }).drop("_value", "_covered")


def _check_digit_holds(value: Column) -> Column:
    """Whether the digits of ``value`` pass the check of card numbers."""
    digits = F.reverse(F.split(value, ""))
    total = F.aggregate(F.transform(digits, lambda d, i: F.when(i % 2 == 0, d.try_cast("int")).otherwise(
        F.element_at(F.array(*[F.lit(x) for x in (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)]), d.try_cast("int") + 1))), F.lit(0), lambda a, b: a + b)
    return F.coalesce(total % 10 == 0, F.lit(False))


def evident_labels(found: DataFrame) -> DataFrame:
    """``found`` with ``label``: 1 and 0 for findings that prove themselves, else null."""
    value, given = F.col("value"), (F.col("named") == 1) & (F.col("assigned") == 1)
    # Short or plain words behind such a name may be prose, and a number may be a password: the forest decides.
    telling = value.rlike("[0-9]") | (F.length(value) >= 12)
    secret = value.rlike(KEY_FORMAT) | (given & (F.col("dictionary") < 0.5) & telling & ~value.rlike("^[0-9]+$"))
    address = F.col("around").rlike(r"(?i)^\W*(https?://|www\.)") & (F.col("named") == 0)
    harmless = address | (value.rlike("^[0-9]{13,19}$") & _check_digit_holds(value)) | value.rlike(IDENTIFIER) | (~given & value.rlike("^[0-9_/+-]+$"))
    prose = ((F.col("dictionary") >= 0.5) & (~given | value.rlike(r"^\p{L}+$"))) | value.rlike(r"^\p{L}{1,3}$")
    return found.withColumn("label", F.when(secret, 1.0).when(harmless | prose, 0.0))


def judged(found: DataFrame, labelled: DataFrame) -> DataFrame:
    """``found`` with ``probability`` of a real secret, learned from ``labelled`` (``FEATURES`` and ``label``).

    Without labels of both kinds the probability is the share of secrets
    among the labels, and one where there are none: no finding is dropped
    without a reason.
    """
    # Ids and places, where there are any, tell findings apart that look alike.
    keys = [*FEATURES, *[c for c in ("doc_id", "word_no") if c in labelled.columns]]
    known = labelled.filter("label IS NOT NULL").select(*keys, "label")
    kinds = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    if len(kinds) < 2:
        return found.withColumn("probability", F.lit(next(iter(kinds), 1.0)))
    known = sample_by_hash(known, MAX_LABELLED, *keys)
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="_features")
    forest = RandomForestClassifier(featuresCol="_features", labelCol="label", numTrees=TREES, maxDepth=DEPTH, seed=SEED,
                                    probabilityCol="_probability", rawPredictionCol="_raw", predictionCol="_prediction")
    scored = forest.fit(assembler.transform(known)).transform(assembler.transform(found))
    return scored.withColumn("probability", vector_to_array("_probability")[1]).drop("_features", "_probability", "_raw", "_prediction")


def find_secrets(docs: DataFrame, labelled: DataFrame | None = None, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, word_no, value, before, probability`` of every candidate that is more likely a secret than not.

    ``word_no`` counts the words of the text from 0.  ``labelled`` holds
    reviewed findings; by default evident ones are used.  Null and empty texts
    have no candidates; repeated rows are reported each; a null id stays null.
    """
    found = written(candidates(docs, doc_id, text), "secret_scan", "candidates")
    found = written(described(found, written(dictionary(docs, text), "secret_scan", "dictionary")), "secret_scan", "described")
    scored = judged(found, evident_labels(found) if labelled is None else labelled)
    return scored.filter("probability > 0.5").select("doc_id", "word_no", "value", "before", "probability")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in all documents, each value shown by its first characters and a digest only."""
    found = find_secrets(read_corpus(spark, data_dir))
    return found.select("doc_id", "word_no", F.left("value", F.lit(4)).alias("begins"), F.length("value").alias("length"),
                        F.sha2("value", 256).alias("digest"), "probability")
