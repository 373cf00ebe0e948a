"""Failure risk of outgoing SMS: a logistic regression on request features.

Features only use what is known before sending: the form of the typed
number, message size and characters, the sender and the time of request.
The label is whether the request settled as ERROR.  Training and scoring
are distributed MLlib stages over DataFrames.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURES = ["plus_form", "double_zero_form", "national_form", "other_form", "has_blank",
            "target_len", "message_len", "message_accents", "has_sender", "hour_sin", "hour_cos",
            "weekend"]


def _flag(c: Column) -> Column:
    return F.coalesce(c.cast("double"), F.lit(0.0))


def request_features(requests: DataFrame) -> DataFrame:
    """Add the numeric feature columns of ``FEATURES`` to SMS requests."""
    t = F.coalesce(F.col("target"), F.lit(""))
    m = F.coalesce(F.col("message"), F.lit(""))
    hour = F.hour(F.col("requested_at")) + F.minute(F.col("requested_at")) / 60.0
    angle = hour * F.lit(3.141592653589793 / 12.0)
    return requests.select(
        "*",
        _flag(t.startswith("+")).alias("plus_form"),
        _flag(t.startswith("00")).alias("double_zero_form"),
        _flag(t.startswith("0") & ~t.startswith("00")).alias("national_form"),
        _flag(~t.startswith("+") & ~t.startswith("0")).alias("other_form"),
        _flag(t.contains(" ")).alias("has_blank"),
        F.char_length(t).cast("double").alias("target_len"),
        F.log1p(F.char_length(m).cast("double")).alias("message_len"),
        _flag(m.rlike("[^\\x00-\\x7F]")).alias("message_accents"),
        _flag(F.col("sender").isNotNull()).alias("has_sender"),
        F.sin(angle).alias("hour_sin"), F.cos(angle).alias("hour_cos"),
        _flag(F.dayofweek("requested_at").isin(1, 7)).alias("weekend"))


def train(labelled: DataFrame, max_iter: int = 50, reg: float = 0.01) -> PipelineModel:
    """Fit the model on rows with ``FEATURES`` and a 0/1 ``label``."""
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=max_iter, regParam=reg,
                            standardization=True)
    return Pipeline(stages=[assembler, lr]).fit(labelled)


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Add ``risk``, the predicted probability of ending in ERROR."""
    scored = model.transform(rows)
    return scored.withColumn("risk", F.get(vector_to_array("probability"), 1)).drop(
        "features", "rawPrediction", "probability", "prediction")


def area_under_roc(scored: DataFrame) -> float:
    return BinaryClassificationEvaluator(rawPredictionCol="risk", labelCol="label").evaluate(scored)
