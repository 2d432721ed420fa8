"""Tumbling event-time windows and the per-account window sum.

Windows are half-open ``[start, end)``, aligned to the epoch; times before 1970
round down. Zone-less times stay zone-less, so no session zone shifts a window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HOUR = "1 hour"


def tumble(df: DataFrame, time_col: str = "transaction_time", size: str = HOUR) -> DataFrame:
    """Add ``window_start`` and ``window_end``: the one window of ``size`` holding each row."""
    w = F.window(F.col(time_col), size)
    return df.withColumn("_w", w).select(
        "*", F.col("_w.start").alias("window_start"), F.col("_w.end").alias("window_end")
    ).drop("_w")


def total(amount: Column | str) -> Column:
    """Sum of 64-bit amounts as a 64-bit integer.

    The running total is wider, so only a final sum beyond 64 bits fails the job
    and not an intermediate one.
    """
    return wide_total(amount).cast("bigint")


def wide_total(amount: Column | str) -> Column:
    """Sum of whole amounts as decimal(38,0), to be added up further."""
    column = F.col(amount) if isinstance(amount, str) else amount
    return F.sum(column.cast("decimal(28,0)"))


def window_sum(df: DataFrame, keys: tuple[str, ...] = ("account_id",),
               time_col: str = "transaction_time", value_col: str = "amount",
               size: str = HOUR) -> DataFrame:
    """Sum ``value_col`` per key and tumbling window, exposing both window bounds.

    Null values are ignored; a group of only nulls sums to null. The sum is a
    64-bit integer and a sum beyond that fails the job (ANSI arithmetic). Spark plans
    a partial sum before the shuffle on (keys, window), so a hot key is
    combined map-side.
    """
    return (df.groupBy(*keys, F.window(F.col(time_col), size).alias("_w"))
              .agg(total(value_col).alias(value_col))
              .select(*keys, F.col("_w.start").alias("window_start"),
                      F.col("_w.end").alias("window_end"), value_col))


def to_report(totals: DataFrame) -> DataFrame:
    """Label each total with its window start as ``log_ts`` and drop the window end."""
    return totals.select("account_id", F.col("window_start").alias("log_ts"), "amount")


def hourly_totals(transactions: DataFrame, time_col: str = "transaction_time") -> DataFrame:
    """Report rows (account_id, log_ts, amount) of transactions: one per account and hour."""
    return to_report(window_sum(transactions, time_col=time_col))
