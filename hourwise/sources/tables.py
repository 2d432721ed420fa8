"""Stored tables in a folder, one Parquet dataset per table name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Batch read of table ``name`` from ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def stream_table(spark: SparkSession, folder: str, name: str | None, schema: StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` of ``folder`` as a stream of its files, oldest first.

    The table may be one file or a folder of part files. A file stream takes a
    single file only as a pattern, so the path is written as one that matches
    just this table. New part files are picked up as they appear. With
    ``name=None`` every Parquet file below ``folder`` is part of the stream.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if name is None:
        return (reader.option("pathGlobFilter", "*.parquet")
                      .option("recursiveFileLookup", "true").parquet(folder))
    return reader.parquet(table_path(folder, name).removesuffix("t") + "[t]")


def read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet folder with a declared schema; an absent folder reads as empty."""
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], schema)
        raise
