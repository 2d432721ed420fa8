"""Micro-batches over a topic: which one read each message, and which partition held it back."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourwise.operators.sizing import small_side, stored

LAST_BATCH = 2 ** 63 - 1


def _block(value, width: int):
    return F.floor(value / F.lit(width))


def _by_block(ranges: DataFrame) -> tuple[DataFrame, int]:
    """The whole numbers ``[low, high)`` of each range by ``block``, and the width of a block.

    Blocks are as wide as the ranges are on average. However many ranges there are, a number meets
    only the few of its own block, and there are about twice as many rows as ranges.
    """
    ranges = stored(ranges, "ranges")
    mean = ranges.agg(F.avg(F.col("high") - F.col("low"))).first()[0]
    width = max(1, int(mean or 1))
    blocks = F.sequence(_block(F.col("low"), width), _block(F.col("high") - 1, width))
    return ranges.withColumn("block", F.explode(blocks)), width


def batch_ranges(offset_log: DataFrame, run_id: int) -> DataFrame:
    """Offsets ``[low, high)`` of each partition that each batch of a run read.

    A batch that ends at or below an earlier batch's end read nothing new.
    """
    earlier = (Window.partitionBy("partition").orderBy("batch_id")
                     .rowsBetween(Window.unboundedPreceding, -1))
    return (offset_log.where(F.col("run_id") == run_id).groupBy("partition", "batch_id")
                      .agg(F.max("end_offset").alias("high"))
                      .withColumn("low", F.coalesce(F.max("high").over(earlier), F.lit(0)))
                      .where("high > low"))


def with_batch(messages: DataFrame, offset_log: DataFrame, run_id: int,
               name: str = "arrival") -> DataFrame:
    """Add the batch of run ``run_id`` that read each message; ``LAST_BATCH`` where none did.

    Works on stored and streamed messages. The ranges are broadcast if they are few.
    """
    ranges, width = _by_block(batch_ranges(offset_log, run_id).withColumnRenamed("partition", "part"))
    place = ((F.col("partition") == F.col("part")) & (_block(F.col("offset"), width) == F.col("block"))
             & (F.col("offset") >= F.col("low")) & (F.col("offset") < F.col("high")))
    return messages.join(small_side(ranges), place, "left").select(
        messages["*"], F.coalesce("batch_id", F.lit(LAST_BATCH)).alias(name))


def read_marks(rows: DataFrame, before: dict[int, int | None]) -> DataFrame:
    """Per read of a topic: how many messages arrived and how far each partition then was.

    ``rows`` has read, partition and arrival of every message; ``before`` names all partitions,
    each with the latest arrival read from it earlier. Returns read, arrived, read_to (the latest
    arrival by partition) and low, the least of them, null while a partition is unread.
    """
    found = stored(rows.groupBy("read", "partition").agg(
        F.max("arrival").alias("latest"), F.count(F.lit(1)).alias("n")), "reads")
    earlier = rows.sparkSession.createDataFrame(list(before.items()), "partition int, before bigint")
    order = Window.partitionBy("partition").orderBy("read")
    at = F.greatest("before", F.max("latest").over(order))
    return (found.select("read").distinct().crossJoin(F.broadcast(earlier))
            .join(found, ["read", "partition"], "left").withColumn("at", at)
            .groupBy("read").agg(
                F.sum("n").alias("arrived"),
                F.map_from_entries(F.collect_list(
                    F.when(F.col("at").isNotNull(), F.struct("partition", "at")))).alias("read_to"),
                F.when(F.count("at") == len(before), F.min("at")).alias("low")))


def with_release(rows: DataFrame, marks: DataFrame) -> DataFrame:
    """Add ``release``: the read, from a row's own on, at which all partitions are past its arrival.

    ``rows`` has arrival and read (null if it was read before all of ``marks``); ``marks`` has read
    and low, which never falls. Null where no read goes that far. Each rise of ``low`` lets
    go the arrivals between it and the one before.
    """
    order = Window.orderBy("read")
    marks = marks.where("low is not null")
    rises, width = _by_block(
        marks.select(F.col("read").alias("let_go"), F.col("low").alias("high"),
                     F.coalesce(F.lag("low").over(order), F.col("low") - 1).alias("low"))
        .where("low < high"))
    # What arrived before the first rise goes with it.
    at = F.greatest("arrival", F.lit(marks.agg(F.min("low")).first()[0]) - 1)
    inside = (_block(at, width) == F.col("block")) & (at >= F.col("low")) & (at < F.col("high"))
    return rows.join(small_side(rises), inside, "left").select(
        rows["*"], F.when(F.col("let_go").isNotNull(), F.greatest("read", "let_go")).alias("release"))


def holdup(progress: DataFrame, batches: DataFrame, arrivals: DataFrame,
           partitions: list[int]) -> DataFrame:
    """Per batch: the partition that lags most and how many messages wait for it.

    ``progress`` has batch_id, arrived and read_to (the latest arrival read of each partition, in
    microseconds) of the batches that read anything, ``batches`` the batch_id of all;
    ``arrivals`` has batch_id and append_time of every message. ``mark`` is how far all
    partitions have been read, null while one is unread. A message waits from its batch on
    until the mark has passed its arrival.
    """
    order = Window.orderBy("batch_id")
    reads = F.array_sort(F.array(*(F.struct(
        F.coalesce(F.element_at("read_to", F.lit(p)), F.lit(-2 ** 63)).alias("at"),
        F.lit(p).alias("partition")) for p in partitions)))
    unread = F.coalesce(F.size("read_to"), F.lit(0)) < len(partitions)
    marks = stored(batches.join(progress, "batch_id", "left")
                   .withColumn("read_to", F.last("read_to", ignorenulls=True).over(order))
                   .select("batch_id", F.coalesce("arrived", F.lit(0)).alias("arrived"),
                           F.when(~unread, reads[0]["at"]).alias("low"),
                           reads[0]["partition"].alias("slowest_partition")), "marks")
    released = (with_release(arrivals.select(F.col("batch_id").alias("read"),
                                             F.unix_micros("append_time").alias("arrival")),
                             marks.select(F.col("batch_id").alias("read"), "low"))
                .groupBy(F.col("release").alias("batch_id")).agg(F.count(F.lit(1)).alias("released")))
    waiting = F.sum(F.col("arrived") - F.coalesce("released", F.lit(0))).over(order)
    return marks.join(released, "batch_id", "left").select(
        "batch_id", "arrived", F.timestamp_micros("low").alias("mark"), "slowest_partition",
        waiting.alias("waiting"))
