"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pressroom.plans.common import write_run
from pressroom.sources.tables import table_path

# Words are runs of anything but these characters.
WORD_BREAK = r"[\x20\x09-\x0D]+"


def read_corpus(spark: SparkSession, data_dir: str, name: str = "documents") -> DataFrame:
    """A table of the corpus (documents, labels, benchmark) with whatever columns it has."""
    return spark.read.parquet(table_path(data_dir, name))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def whole_row(docs: DataFrame) -> Column:
    """All columns of ``docs`` as one struct, so that no helper column can clash with them."""
    return F.struct(*[docs[f"`{c}`"] for c in docs.columns])


def unfold(df: DataFrame, row: str, **added: Column) -> DataFrame:
    """The columns packed in struct ``row``, then ``added``, which replace columns of the same name."""
    new = {c.lower() for c in added}
    kept = [F.col(row)[c].alias(c) for c in df.schema[row].dataType.names if c.lower() not in new]
    return df.select(*kept, *[v.alias(k) for k, v in added.items()])


def written(df: DataFrame, job: str, name: str) -> DataFrame:
    """``df`` written to the shared work folder and read back.

    The result survives lost executors, nothing upstream runs again, and the
    planner knows its true size when it chooses a join.
    """
    return write_run(df.sparkSession, df, job, name)


def sample_by_hash(rows: DataFrame, limit: int, *keys: str) -> DataFrame:
    """At most ``limit`` of ``rows``: those with the least hash of ``keys``, in that order.

    The rows are counted first.  Only those below a hash that slightly more than
    ``limit`` rows are expected to pass are sorted, so what one task receives does not grow with the table.
    """
    total = rows.count()
    hashed = rows.withColumn("_hash", F.xxhash64(*keys))
    expected = 1.05 * limit + 200
    if total > expected:
        hashed = hashed.filter(F.col("_hash") < F.lit(int(2.0 ** 64 * expected / total) - (1 << 63)))
    return hashed.orderBy("_hash", *keys).limit(limit).drop("_hash")


def texts(column: pa.Array) -> Iterator[bytes]:
    """The UTF-8 bytes of each text of a column, one at a time; a null is an empty text."""
    for value in column.cast(pa.large_binary()):
        yield value.as_py() or b""
