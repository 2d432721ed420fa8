"""Copying transactions from the topic into a typed archive before retention deletes them."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hourwise import schemas
from hourwise.operators.ingest import transactions_from_messages
from hourwise.operators.sizing import small_side
from hourwise.operators.windows import total
from hourwise.sources.tables import read_or_empty

COPY = T.StructField("copy", T.StringType())
PROGRESS = T.StructType([T.StructField("partition", T.IntegerType()),
                         T.StructField("end_offset", T.LongType()), COPY])
FIELDS = [f.name for f in schemas.TRANSACTION.fields]


class TransactionArchive:
    """Typed transactions below ``path``, optionally on top of an older archive ``base``.

    Every copy from the topic has its own folder. A record of the offsets it reached is
    written last, and rows without that record are not part of the archive. A copy that
    crashed is thus repeated in full, and no message is ever archived twice. One job at
    a time may copy.
    """

    def __init__(self, spark: SparkSession, path: str, base: DataFrame | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.base = base

    def _records(self) -> DataFrame:
        return read_or_empty(self.spark, f"{self.path}/progress", PROGRESS)

    def archived_to(self) -> DataFrame:
        """Per topic partition, the offset below which everything is archived."""
        return self._records().groupBy("partition").agg(F.max("end_offset").alias("start_offset"))

    def rows(self) -> DataFrame:
        """All archived transactions; equal rows are separate transactions."""
        done = self._records().select("copy").distinct()
        copied = read_or_empty(self.spark, f"{self.path}/rows",
                               T.StructType([*schemas.TRANSACTION.fields, COPY]))
        copied = copied.join(done, "copy", "left_semi").select(*FIELDS)
        return copied if self.base is None else self.base.select(*FIELDS).unionByName(copied)

    def copy(self, messages: DataFrame, ends: DataFrame) -> DataFrame:
        """Archive the valid transactions below each partition's ``end_offset`` in ``ends``.

        Messages archived before are skipped, and malformed ones are left to the quarantine.
        Returns the rows added. The offsets are broadcast, so the topic is not shuffled.
        """
        due = small_side(ends.join(self.archived_to(), "partition", "left")
                             .where("start_offset is null or start_offset < end_offset"))
        if due.isEmpty():
            return self.spark.createDataFrame([], schemas.TRANSACTION)
        new = messages.join(due, "partition").where(
            "offset < end_offset and (start_offset is null or offset >= start_offset)")
        name = f"copy=c{uuid.uuid4().hex}"
        transactions_from_messages(new).select(*FIELDS).write.parquet(f"{self.path}/rows/{name}")
        due.select("partition", "end_offset").coalesce(1).write.parquet(f"{self.path}/progress/{name}")
        return self.spark.read.schema(schemas.TRANSACTION).parquet(f"{self.path}/rows/{name}")


def days_after_copy(before: DataFrame, added: DataFrame) -> DataFrame:
    """Per day of the archive: its rows before the copy, the rows added, and the sum of both.

    Rows without a time are one day of their own, null.
    """
    def marked(rows: DataFrame, is_new: bool) -> DataFrame:
        return rows.select(F.to_date("transaction_time").alias("tx_date"), "amount",
                           F.lit(is_new).alias("is_new"))

    return (marked(before, False).unionByName(marked(added, True)).groupBy("tx_date")
            .agg(F.count_if(~F.col("is_new")).alias("rows_before"),
                 F.count_if("is_new").alias("rows_added"), total("amount").alias("amount")))
