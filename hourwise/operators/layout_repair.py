"""Recovering quarantined messages, and the hourly totals that lacked them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourwise.functions.csv import with_parsed_transaction
from hourwise.functions.layout import plain_layout
from hourwise.functions.timecols import hour_start
from hourwise.operators.windows import total


def repair_layout(malformed: DataFrame) -> DataFrame:
    """Decode malformed messages again after their layout has been put right.

    ``malformed`` holds the payload bytes in ``value``. Returns its columns with ``valid``,
    ``account_id``, ``amount`` and ``transaction_time`` (UTC) of the repaired text. Bytes
    that are not UTF-8 stay malformed, as does a time that UTC moves out of the years 0 to 9999.
    """
    text, ahead = plain_layout(F.try_validate_utf8(F.col("value").cast("string")))
    again = with_parsed_transaction(
        malformed.select("*", text.alias("_plain"), ahead.alias("_ahead")), "_plain")
    time = F.col("transaction_time") - F.make_dt_interval(mins=F.col("_ahead"))
    again = again.withColumn("transaction_time", F.when(F.year(time).between(0, 9999), time))
    valid = F.col("valid") & F.col("transaction_time").isNotNull()
    return again.select(*malformed.columns, valid.alias("valid"), *(
        F.when(valid, F.col(c)).alias(c) for c in ("account_id", "amount", "transaction_time")))


def corrected_totals(valid: DataFrame, repaired: DataFrame) -> DataFrame:
    """Hourly totals of every account and hour that has a repaired transaction.

    Returns account_id, log_ts, repaired (number of them), amount_before (the total without
    them, null if there was none) and amount.
    """
    def marked(rows: DataFrame, is_new: bool) -> DataFrame:
        return rows.select("account_id", hour_start("transaction_time").alias("log_ts"), "amount",
                           F.lit(is_new).alias("is_new"))

    return (marked(valid, False).unionByName(marked(repaired, True)).groupBy("account_id", "log_ts")
            .agg(F.count_if("is_new").alias("repaired"),
                 total(F.when(~F.col("is_new"), F.col("amount"))).alias("amount_before"),
                 total("amount").alias("amount"))
            .where("repaired > 0"))
