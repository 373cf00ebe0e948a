"""Raw file sources: seed text files and uploaded image files.

``read_lines`` numbers the lines of text files without sending a whole file
to one task: each file split is numbered locally (``monotonically_increasing_id``
keeps the order inside a split) and shifted by the line count of the splits
before it in the same file, taken from a small per-split summary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Text files as ``line_id, file_name, line_no, line`` (``line_no`` from 1 per file)."""
    raw = (spark.read.text(paths)
           .select(F.col("value").alias("line"),
                   F.col("_metadata.file_path").alias("_path"),
                   F.col("_metadata.file_name").alias("file_name"),
                   F.col("_metadata.file_block_start").alias("_split"),
                   F.monotonically_increasing_id().alias("line_id")))
    local = raw.withColumn("_i", F.row_number().over(Window.partitionBy("_path", "_split").orderBy("line_id")))
    sizes = local.groupBy("_path", "_split").agg(F.max("_i").alias("_n"))
    before = Window.partitionBy("_path").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_path", "_split", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    return (local.join(offsets, ["_path", "_split"])
            .select("line_id", "file_name", (F.col("_off") + F.col("_i")).cast("long").alias("line_no"), "line"))


def read_uploads(spark: SparkSession, path: str, manifest: DataFrame) -> DataFrame:
    """Uploaded files joined to their manifest.

    ``path`` is a folder (or glob) of uploaded files read with the
    ``binaryFile`` source; ``manifest`` maps ``file_name`` to ``book_id``,
    ``content_type``, ``read_error`` and the declared size ``bytes``.  File
    sources list no split for a zero-byte file, so a manifest row declaring
    0 bytes gets empty content; other rows without a file get null
    ``content`` (no upload).  Files missing from the manifest are dropped.
    """
    files = (spark.read.format("binaryFile").load(path)
             .select(F.element_at(F.split("path", "/"), -1).alias("file_name"), "content"))
    joined = manifest.join(files, "file_name", "left")
    empty = F.when(F.col("bytes") == 0, F.lit(b"").cast("binary"))
    return joined.withColumn("content", F.coalesce(F.col("content"), empty)).drop("bytes")
