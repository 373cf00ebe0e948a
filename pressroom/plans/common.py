"""Helpers shared by the jobs: writing tables and publishing versions."""

from __future__ import annotations

import time
import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pressroom.session import new_run_dir, remove_folder
from pressroom.sources.tables import read_existing

NAMESPACES = ["user", "record", "book"]


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return it read back.

    Reading the written files back cuts the lineage, so a lost executor
    never forces the whole job to be recomputed.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


# Where the tables of this process's runs were written, for those still in use.
_RUNS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def write_run(spark: SparkSession, df: DataFrame, job: str, name: str,
              partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` under a fresh run folder of ``job`` and read it back."""
    path = f"{new_run_dir(spark, job)}/{name}"
    table = write_table(df, path, partition_by)
    _RUNS[table] = path
    return table


def remove_run(table: DataFrame) -> None:
    """Delete the files of a table from ``write_run`` once nothing will read them again."""
    remove_folder(table.sparkSession, _RUNS.pop(table))


def publish_version(df: DataFrame, root: str, partition_by: list[str] | None = None) -> str:
    """Write a new complete version of a table under ``root`` and publish it.

    The data goes to a fresh folder first; only then is a one-row entry
    appended to ``root/_versions``.  Readers take the newest entry, so they
    see either the previous export or the new one whole, never a mix.
    """
    version = f"v-{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
    path = f"{root.rstrip('/')}/{version}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    spark = df.sparkSession
    (spark.createDataFrame([(version, path)], "version string, path string")
     .coalesce(1).write.mode("append").parquet(f"{root.rstrip('/')}/_versions"))
    return path


def current_version_path(spark: SparkSession, root: str) -> str | None:
    """Folder of the newest published version under ``root``, if any."""
    versions = read_existing(spark, f"{root.rstrip('/')}/_versions")
    if versions is None:
        return None
    row = versions.agg(F.max_by("path", "version").alias("p")).first()
    return row["p"] if row else None
