"""Shuffle a corpus into shards with two passes over the disk.

The first pass scatters documents by a seeded hash into buckets that fit in memory.
The second shuffles each bucket with Fisher-Yates and deals it out to the shards.
Bucket sizes are known before the second pass, so every document gets its place in
the global order, and shards differ by one document at most.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourwise.llm.packs import bounded_batches
from hourwise.operators.sizing import small_side

BUCKET_BYTES = 32 << 20


def write_shuffled(docs: DataFrame, key: str, text: str, shards: int, path: str,
                   seed: int = 0) -> DataFrame:
    """Write ``docs`` in random order as ``shards`` folders of Parquet below ``path``.

    Adds ``shard`` (from 0) and ``slot``, the gapless place within the shard,
    replacing columns of these names, and returns the written table. The order
    follows from ``seed``, ``key`` and ``text`` alone, however the rows are partitioned; rows
    equal in both share a bucket and may change places. Nulls are hashed like values. An empty table is written as one.
    """
    bounded_batches(docs.sparkSession)
    docs = docs.drop("shard", "slot")
    columns = docs.columns
    total = docs.agg(F.sum(F.octet_length(text) + 64)).first()[0] or 0
    buckets = int(total // BUCKET_BYTES) + 1
    mixed = F.xxhash64(F.lit(seed), F.col(key), F.col(text))
    bucket = F.pmod(mixed, F.lit(buckets))
    sizes = docs.groupBy(bucket.alias("bucket")).count()
    before = F.sum("count").over(Window.orderBy("bucket")) - F.col("count")
    offsets = small_side(sizes.select(F.col("bucket").alias("b"), before.alias("before")))
    # The documents' own columns travel in one struct, so no name of theirs can clash.
    placed = (docs.select(bucket.alias("bucket"), mixed.alias("mixed"), F.struct(*columns).alias("doc"))
              .join(offsets, F.col("bucket") == F.col("b")).select("bucket", "before", "mixed", "doc"))

    def shuffle(group: pa.Table) -> pa.Table:
        number = group["bucket"][0].as_py()
        # Rows come in the order in which tasks sent them; start from one that never changes.
        order = np.argsort(group["mixed"].to_numpy(), kind="stable")
        np.random.default_rng([seed, number]).shuffle(order)      # Fisher-Yates
        place = group["before"][0].as_py() + np.arange(group.num_rows)
        return pa.table({"doc": group["doc"].take(pa.array(order)),
                         "shard": pa.array((place % shards).astype(np.int32)),
                         "slot": pa.array(place // shards)})

    kind = placed.schema["doc"].dataType.simpleString()
    spark = docs.sparkSession
    out = placed.groupBy("bucket").applyInArrow(shuffle, f"doc {kind}, shard int, slot bigint")
    out = out.select("doc.*", "shard", "slot")
    out.write.partitionBy("shard").option("compression", "zstd").parquet(path)
    return spark.read.schema(out.schema).parquet(path).select(*out.columns)
