"""State of a stream kept as a log of changes that is merged from time to time.

Every batch writes only its own rows. Folders are used like the digits of a binary
counter: after ``v`` batches, folder ``level=k`` is live where digit ``k`` of ``v`` is 1,
and holds the rows of the last ``2**k`` batches before those of the lower digits. Batch
``v`` merges the digits that carry over. Over ``v`` batches a row is thus rewritten about
``log2(v)`` times, however much state there is.

A batch never writes to a folder that the state before it uses. One that is run again
after a failure finds its input unchanged and writes the same files.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


class MergedLog:
    """Rows of ``schema`` below ``path``, appended once for each version 1, 2, 3..."""

    def __init__(self, path: str, schema: StructType):
        self.path, self.schema = path.rstrip("/"), schema

    def _level(self, spark: SparkSession, level: int) -> DataFrame:
        return spark.read.schema(self.schema).parquet(f"{self.path}/level={level}")

    def read(self, spark: SparkSession, version: int) -> DataFrame:
        """All rows of the state after ``version`` batches, merged or not."""
        live = [k for k in range(version.bit_length()) if version >> k & 1]
        return reduce(DataFrame.unionByName, (self._level(spark, k) for k in live),
                      spark.createDataFrame([], self.schema))

    def append(self, version: int, rows: DataFrame,
               merge: Callable[[DataFrame], DataFrame]) -> None:
        """Write the rows of batch ``version``; ``merge`` shortens what is rewritten with them."""
        carried = (version & -version).bit_length() - 1
        parts = [self._level(rows.sparkSession, k) for k in range(carried)]
        if parts:
            rows = merge(reduce(DataFrame.unionByName, parts, rows.select(self.schema.names)))
        rows.select(self.schema.names).write.mode("overwrite").parquet(f"{self.path}/level={carried}")
