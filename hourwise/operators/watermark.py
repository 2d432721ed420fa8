"""Arrival-order watermark: which hours close when, and which rows come too late.

The report job keeps, for every arriving row, the watermark ``greatest event
time among rows that arrived strictly earlier, minus the delay`` (5 seconds).
An hour ``[h, h + 1 hour)`` closes when the watermark reaches its end; a row
whose hour is closed when it arrives is dropped. Rows with equal arrival keys
arrive together and do not see each other.

Instead of replaying rows one by one, the rules are evaluated as joins and
aggregates. A row closes every hour that ends at or before ``event_time -
delay``, so the arrival at which an hour closes is the least arrival among
rows whose ``floor_hour(event_time - delay)`` is at or after the hour's end:
a suffix minimum over the per-hour table. A row is late exactly when its hour
closed at an arrival strictly before its own. The per-hour table has one row
per distinct event hour, so its size follows the covered time span, not the
row count. Batch jobs materialize it and broadcast it after counting it
(:func:`hourwise.operators.sizing.small_side`); without that, adaptive
execution still turns the join into a broadcast once it has measured the
table.

Arrival keys may be timestamps (broker append time, file modification time)
or integers (an ordered id).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hourwise.functions.timecols import hour_start
from hourwise.operators.sizing import small_side
from hourwise.operators.windows import total

DELAY_SECONDS = 5


def _delay(seconds: int) -> Column:
    return F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(seconds))


def _hour(c: Column) -> Column:
    return hour_start(c)


def hour_closures(rows: DataFrame, time_col: str = "transaction_time",
                  arrival_col: str = "append_time",
                  delay_seconds: int = DELAY_SECONDS) -> DataFrame:
    """Per event hour present in ``rows``: ``log_ts`` and ``closed_at``.

    ``closed_at`` is the least arrival after which the watermark is at or past
    the hour's end; null while the hour is still open.
    """
    # One pass: every row adds the boundary up to which it closes hours (with
    # its arrival) and the end of its own hour (marked as an hour to report).
    arrival_type = rows.schema[arrival_col].dataType
    entries = F.array(
        F.struct(_hour(F.col(time_col) - _delay(delay_seconds)).alias("boundary"),
                 F.col(arrival_col).alias("first_arrival"), F.lit(False).alias("is_hour")),
        F.struct((_hour(F.col(time_col)) + F.expr("INTERVAL 1 HOUR")).alias("boundary"),
                 F.lit(None).cast(arrival_type).alias("first_arrival"),
                 F.lit(True).alias("is_hour")))
    table = (rows.where(F.col(time_col).isNotNull())
                 .select(F.inline(entries))
                 .groupBy("boundary")
                 .agg(F.min("first_arrival").alias("first_arrival"),
                      F.max("is_hour").alias("is_hour")))
    # Suffix minimum over the small per-hour table (one row per distinct hour).
    later = Window.orderBy(F.col("boundary").desc()).rowsBetween(Window.unboundedPreceding, 0)
    return (table.withColumn("closed_at", F.min("first_arrival").over(later))
                 .where("is_hour")
                 .select((F.col("boundary") - F.expr("INTERVAL 1 HOUR")).alias("log_ts"),
                         "closed_at"))


def mark_late(rows: DataFrame, closures: DataFrame, time_col: str = "transaction_time",
              arrival_col: str = "append_time") -> DataFrame:
    """Add ``log_ts``, ``closed_at`` and ``late`` (the hour closed before the row arrived)."""
    with_hour = rows.withColumn("log_ts", _hour(F.col(time_col)))
    joined = with_hour.join(closures, "log_ts", "left")
    return joined.withColumn(
        "late", F.coalesce(F.col("closed_at") < F.col(arrival_col), F.lit(False)))


def stream_report(marked: DataFrame) -> DataFrame:
    """Report rows the stream emits: kept rows of closed hours, summed per account and hour."""
    kept = marked.where(~F.col("late") & F.col("closed_at").isNotNull())
    return (kept.groupBy("account_id", "log_ts")
                .agg(total("amount").alias("amount")))


def open_hours(marked: DataFrame) -> DataFrame:
    """Partial sums of the hours still open once every row has arrived."""
    pending = marked.where(F.col("closed_at").isNull())
    return (pending.groupBy("account_id", "log_ts")
                   .agg(total("amount").alias("amount")))


def _block(arrival: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.date_trunc("minute", arrival)
    return F.floor(arrival / F.lit(1 << 16))


def arrival_watermarks(rows: DataFrame, time_col: str = "transaction_time",
                       arrival_col: str = "append_time",
                       delay_seconds: int = DELAY_SECONDS,
                       only_for: DataFrame | None = None) -> DataFrame:
    """Per distinct arrival key: the watermark a row arriving then sees (null if none).

    A running maximum in two levels: per arrival block (a minute, or 65,536
    ids) the maximum event time, prefix-maximised over the small block table;
    inside a block, a running maximum over its distinct arrival keys. No
    window ever holds more than one block, so a busy stream spreads over many
    tasks. With ``only_for`` (rows carrying ``arrival_col``), the per-arrival
    step runs only in the blocks those rows arrived in.
    """
    dtype = rows.schema[arrival_col].dataType
    keyed = rows.withColumn("block", _block(F.col(arrival_col), dtype))
    per_block = keyed.groupBy("block").agg(F.max(time_col).alias("block_top"))
    if only_for is not None:
        # One row per arrival block that holds a wanted row: bounded by the span.
        wanted = small_side(only_for.select(_block(F.col(arrival_col), dtype).alias("block"))
                                    .distinct())
        keyed = keyed.join(wanted, "block", "left_semi")
    per_arrival = (keyed.groupBy("block", arrival_col)
                        .agg(F.max(time_col).alias("top")))
    before_block = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    per_block = per_block.select("block", F.max("block_top").over(before_block).alias("prior_blocks"))
    within = (Window.partitionBy("block").orderBy(arrival_col)
                    .rowsBetween(Window.unboundedPreceding, -1))
    per_arrival = per_arrival.withColumn("prior_in_block", F.max("top").over(within))
    return (per_arrival.join(per_block, "block")
                       .select(arrival_col,
                               (F.greatest("prior_blocks", "prior_in_block")
                                - _delay(delay_seconds)).alias("watermark")))


def watermark_by_minute(rows: DataFrame, time_col: str = "transaction_time",
                        arrival_col: str = "append_time",
                        delay_seconds: int = DELAY_SECONDS) -> DataFrame:
    """Per arrival minute: rows arrived and the watermark reached by the minute's end.

    ``rows`` must carry ``late`` (see :func:`mark_late`). The running maximum
    runs over the per-minute table, whose size follows the arrival span.
    """
    per_minute = (rows.groupBy(F.date_trunc("minute", arrival_col).alias("minute"))
                      .agg(F.count(F.lit(1)).alias("valid_rows"),
                           F.count_if("late").alias("late_rows"),
                           F.max(time_col).alias("top")))
    upto = Window.orderBy("minute").rowsBetween(Window.unboundedPreceding, 0)
    return per_minute.select(
        "minute", "valid_rows", "late_rows",
        (F.max("top").over(upto) - _delay(delay_seconds)).alias("watermark"))


def partitioned_hour_closures(rows: DataFrame, partitions: list[int],
                              partition_col: str = "partition",
                              time_col: str = "transaction_time",
                              arrival_col: str = "append_time",
                              delay_seconds: int = DELAY_SECONDS,
                              interval_ms: int = 200) -> DataFrame:
    """Per event hour: when per-partition periodic watermarks close it.

    Each topic partition keeps its own watermark (its greatest event time so
    far minus the delay); the job's watermark is the least of them, emitted
    every ``interval_ms`` of arrival time. An hour therefore closes at the
    first emission after every partition in ``partitions`` has passed its
    end; a partition that never does keeps it open. Returns ``log_ts``,
    ``closed_at`` (null while open) and ``emitted_at`` (the emission that
    closes it).
    """
    valid = rows.where(F.col(time_col).isNotNull())
    closers = (valid.groupBy(partition_col,
                             _hour(F.col(time_col) - _delay(delay_seconds)).alias("boundary"))
                    .agg(F.min(arrival_col).alias("first_arrival"))
                    .withColumn("is_hour", F.lit(False)))
    hours = (valid.groupBy(_hour(F.col(time_col)).alias("log_ts")).agg(F.lit(True).alias("is_hour"))
                  .select(F.explode(F.array(*[F.lit(p) for p in partitions])).alias(partition_col),
                          (F.col("log_ts") + F.expr("INTERVAL 1 HOUR")).alias("boundary"),
                          F.lit(None).cast(closers.schema["first_arrival"].dataType)
                           .alias("first_arrival"),
                          "is_hour"))
    table = (closers.unionByName(hours)
                    .groupBy(partition_col, "boundary")
                    .agg(F.min("first_arrival").alias("first_arrival"),
                         F.max("is_hour").alias("is_hour")))
    later = (Window.partitionBy(partition_col).orderBy(F.col("boundary").desc())
                   .rowsBetween(Window.unboundedPreceding, 0))
    per_partition = (table.withColumn("closed_p", F.min("first_arrival").over(later))
                          .where("is_hour"))
    every = (per_partition.groupBy("boundary")
                          .agg(F.max("closed_p").alias("closed_all"),
                               F.count_if(F.col("closed_p").isNull()).alias("open_parts")))
    closed_at = F.when(F.col("open_parts") == 0, F.col("closed_all"))
    tick = F.lit(interval_ms)
    emitted = F.timestamp_millis((F.floor(F.unix_millis(closed_at) / tick) + 1) * tick)
    return every.select((F.col("boundary") - F.expr("INTERVAL 1 HOUR")).alias("log_ts"),
                        closed_at.alias("closed_at"), emitted.alias("emitted_at"))


def mark_late_by_emission(rows: DataFrame, closures: DataFrame,
                          time_col: str = "transaction_time",
                          arrival_col: str = "append_time") -> DataFrame:
    """Add ``log_ts``, ``closed_at`` and ``late``: the closing emission came at or before arrival."""
    joined = rows.withColumn("log_ts", _hour(F.col(time_col))).join(closures, "log_ts", "left")
    return joined.withColumn(
        "late", F.coalesce(F.col("emitted_at") <= F.col(arrival_col), F.lit(False)))
