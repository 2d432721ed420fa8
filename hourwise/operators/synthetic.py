"""Synthetic transactions, generated as a distributed job.

Row ``i`` (from 0) has ``account_id = i % accounts + 1``, an amount in
``0 .. amount_bound - 1`` and an event time that starts at ``start`` and grows
by ``min_step .. max_step`` whole seconds per row. Draws come from an MD5 hash
of the seed, a label and the row id, so the rows do not depend on how Spark
partitions the work.

The clock is a running sum over all rows. It is computed in two levels: the
gaps are summed per block of ``block_rows`` ids, the small table of block
totals is prefix-summed, and each block adds its running sum on top, so no
task ever holds more than one block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Defaults of the producer: 5 accounts in turn, amounts below 1,000, a step
# of 301 to 358 seconds, first event at 2000-01-01 01:00:00.
ACCOUNTS = 5
AMOUNT_BOUND = 1000
MIN_STEP_SECONDS = 301
MAX_STEP_SECONDS = 358
START = "2000-01-01 01:00:00"


def _draw(seed: int, label: str, ids: Column, bound: int) -> Column:
    """A hash-derived integer in ``0 .. bound - 1`` for each id."""
    digest = F.md5(F.concat(F.lit(f"{seed}:{label}:"), ids.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % F.lit(bound)


def generate_transactions(spark: SparkSession, rows: int, accounts: int = ACCOUNTS,
                          seed: int = 42, start: str = START,
                          min_step: int = MIN_STEP_SECONDS, max_step: int = MAX_STEP_SECONDS,
                          amount_bound: int = AMOUNT_BOUND, block_rows: int = 1 << 20,
                          partitions: int | None = None) -> DataFrame:
    """``rows`` synthetic transactions: id, account_id, amount, transaction_time."""
    ids = spark.range(0, rows, 1, partitions) if partitions else spark.range(0, rows)
    base = ids.select(
        "id",
        (F.col("id") % accounts + 1).alias("account_id"),
        _draw(seed, "amount", F.col("id"), amount_bound).alias("amount"),
        F.when(F.col("id") == 0, F.lit(0))
         .otherwise(F.lit(min_step) + _draw(seed, "gap", F.col("id"), max_step - min_step + 1))
         .alias("gap"),
        F.floor(F.col("id") / F.lit(block_rows)).alias("block"))
    blocks = base.groupBy("block").agg(F.sum("gap").alias("block_gap"))
    before = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select("block",
                            F.coalesce(F.sum("block_gap").over(before), F.lit(0)).alias("offset"))
    within = Window.partitionBy("block").orderBy("id").rowsBetween(Window.unboundedPreceding, 0)
    clock = (base.withColumn("running", F.sum("gap").over(within))
                 .join(offsets, "block")
                 .withColumn("seconds", F.col("offset") + F.col("running")))
    origin = F.lit(start).cast("timestamp_ntz")
    return clock.select(
        "id", "account_id", "amount",
        (origin + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.col("seconds")))
        .alias("transaction_time"))
