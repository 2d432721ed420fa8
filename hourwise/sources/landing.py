"""CSV files landed in a folder: one transaction per line.

Spark splits large files over tasks. The line reader tells neither line numbers nor
whether a file began with a byte-order mark, so both are derived: lines are counted per
split, and a file that is longer than its lines has lost its mark, which is put back.

A file's modification time orders its arrival; Spark's file source picks up new files in
that order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hourwise.operators.sizing import small_side

BYTE_ORDER_MARK = "﻿"


def landing_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = 1,
                   glob: str = "*.csv") -> DataFrame:
    """Stream the lines of files landing below ``folder``, oldest file first.

    Each batch of the stream goes through :func:`numbered_lines`.
    """
    reader = (spark.readStream.format("text").option("lineSep", "\n")
              .option("recursiveFileLookup", "true").option("pathGlobFilter", glob))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return _with_place(reader.load(folder))


def landed_lines(spark: SparkSession, folder: str, glob: str = "*.csv") -> DataFrame:
    """All lines of the files below ``folder``: path, line_no, value and file_mtime."""
    reader = (spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true")
              .option("pathGlobFilter", glob))
    return numbered_lines(_with_place(reader.text(folder)))


def _with_place(lines: DataFrame) -> DataFrame:
    return lines.select("value", F.col("_metadata.file_path").alias("path"),
                        F.col("_metadata.file_modification_time").alias("file_mtime"),
                        F.col("_metadata.file_size").alias("file_size"),
                        F.col("_metadata.file_block_start").alias("split"))


def numbered_lines(lines: DataFrame) -> DataFrame:
    """Lines with their 1-based number in the file, in place of the split they came from.

    A final LF ends the last line rather than starting an empty one. A CR stays. A file that
    holds nothing but a byte-order mark has no line.
    """
    lines = lines.withColumn("id", F.monotonically_increasing_id())
    order = Window.partitionBy("path").orderBy("split")
    # One row per split. A task reads a split's lines in order, so their ids have no gaps.
    splits = (lines.groupBy("path", "split")
              .agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n"),
                   F.sum(F.octet_length("value") + 1).alias("bytes"),
                   F.first("file_size").alias("size"))
              .select("path", "split",
                      (F.sum("n").over(order) - F.col("n") + 1 - F.col("first")).alias("shift"),
                      (F.col("size") - F.sum("bytes").over(Window.partitionBy("path")) > 1)
                      .alias("marked")))
    number = F.col("id") + F.col("shift")
    return lines.join(small_side(splits), ["path", "split"]).select(
        "path", number.alias("line_no"), F.when(
            F.col("marked") & (number == 1), F.concat(F.lit(BYTE_ORDER_MARK), "value"))
        .otherwise(F.col("value")).alias("value"), "file_mtime")
