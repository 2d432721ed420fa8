"""What changed in the keyed report table between two times, and daily totals kept up to date.

Commits carry their time, so the table can be read as of any moment: only batches
committed by then are visible. Comparing two moments gives a change feed for
downstream consumers, and names the days that a daily table must refresh.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hourwise.operators.keyed_table import BATCH, COMPLETED, KEYS
from hourwise.operators.sizing import stored
from hourwise.operators.windows import total, wide_total
from hourwise.sources.tables import read_or_empty

DAILY_SCHEMA = "account_id bigint, log_date date, amount bigint, hours bigint"


def _instant(when: str) -> Column:
    return F.lit(when).cast("timestamp")


def key_history(log: DataFrame, commits: DataFrame, since: str, until: str) -> DataFrame:
    """Per key: its row as of ``since`` and as of ``until``, as structs ``before`` and ``after``.

    A struct holds the ``amount``; it is null where the key is absent. Times are in the
    session's zone. Commits without a time are never visible. One shuffle on the key, with
    both moments picked by the same partial aggregation.
    """
    times = (commits.where((F.col("state") == COMPLETED)
                           & (F.col("committed_at") <= _instant(until)))
                    .groupBy(*BATCH).agg(F.min("committed_at").alias("committed_at")))
    order = F.struct(*BATCH, F.col("amount").isNotNull(), "amount")
    early = F.when(F.col("committed_at") <= _instant(since), order)
    return (log.join(times, BATCH).groupBy(*KEYS)
               .agg(F.max_by(F.struct("amount"), early).alias("before"),
                    F.max_by(F.struct("amount"), order).alias("after")))


def _changed() -> Column:
    return F.col("before").isNull() | ~F.col("before.amount").eqNullSafe(F.col("after.amount"))


def change_feed(log: DataFrame, commits: DataFrame, since: str, until: str) -> DataFrame:
    """Keys inserted or given another amount by commits after ``since`` up to ``until``.

    Upserting these rows into the table as of ``since`` gives the table as of ``until``.
    """
    return (key_history(log, commits, since, until).where(_changed())
            .select(*KEYS, F.when(F.col("before").isNull(), "insert").otherwise("update")
                    .alias("change"),
                    F.col("after.amount").alias("amount"),
                    F.col("before.amount").alias("amount_before")))


def daily_totals(hourly: DataFrame) -> DataFrame:
    """Total and number of hours per account and UTC day of hourly report rows."""
    return (hourly.groupBy("account_id", F.to_date("log_ts").alias("log_date"))
                  .agg(total("amount").alias("amount"),
                       F.count(F.lit(1)).alias("hours")))


def changed_days(log: DataFrame, commits: DataFrame, since: str, until: str) -> DataFrame:
    """Daily totals as of ``until`` of every account's day in which an hour changed."""
    return (key_history(log, commits, since, until)
            .groupBy("account_id", F.to_date("log_ts").alias("log_date"))
            .agg(total("after.amount").alias("amount"), F.count(F.lit(1)).alias("hours"),
                 F.max(_changed()).alias("changed"))
            .where("changed").drop("changed"))


def upsert_days(spark: SparkSession, path: str, days: DataFrame) -> None:
    """Insert or replace rows of the daily table at ``path``, keyed on account and day.

    The table is partitioned by day and only the days named in ``days`` are rewritten.
    The new content is written aside first; running the same refresh again, also after
    a failure, gives the same table.
    """
    days = stored(days, "refreshed-days")
    current = read_or_empty(spark, path, days.schema).select(days.columns)
    kept = (current.join(days.select("log_date").distinct(), "log_date", "left_semi")
                   .join(days, ["account_id", "log_date"], "left_anti").select(days.columns))
    (stored(kept.unionByName(days), "rewritten-days")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("log_date").parquet(path))


def read_days(spark: SparkSession, path: str) -> DataFrame:
    """The daily table at ``path``; empty before its first refresh."""
    empty = spark.createDataFrame([], DAILY_SCHEMA)
    return read_or_empty(spark, path, empty.schema).select(empty.columns)


def value_history(log: DataFrame, commits: DataFrame) -> DataFrame:
    """Every amount that readers saw for a key: ``amount``, ``valid_from`` and ``valid_to``.

    Periods follow each other without gaps; the last one has no end. A commit that leaves the
    amount as it was starts none. Batches committed at the same instant take effect together.
    """
    times = (commits.where((F.col("state") == COMPLETED) & F.col("committed_at").isNotNull())
                    .groupBy(*BATCH).agg(F.min("committed_at").alias("valid_from")))
    order = Window.partitionBy(*KEYS).orderBy("valid_from")
    row = F.struct(*BATCH, F.col("amount").isNotNull(), "amount")
    # The row of the greatest batch so far is the one that readers see.
    seen = (log.join(times, BATCH)
            .groupBy(*KEYS, "valid_from").agg(F.max(row).alias("row"))
            .withColumn("row", F.max("row").over(order)))
    before = F.lag("row").over(order)
    return (seen.withColumn("new", before.isNull()
                            | ~before["amount"].eqNullSafe(F.col("row.amount")))
            .where("new").select(*KEYS, F.col("row.amount").alias("amount"), "valid_from",
                                 F.lead("valid_from").over(order).alias("valid_to")))


def compare_reports(right: DataFrame, stored_rows: DataFrame) -> DataFrame:
    """Keys on which two reports differ: ``missing`` or ``wrong`` in the stored one, or ``unbacked``.

    ``amount`` is the right amount and ``stored_amount`` the stored one.
    """
    both = (right.withColumn("right", F.lit(True)).join(
        stored_rows.select(*KEYS, F.col("amount").alias("stored_amount"), F.lit(True).alias("known")),
        list(KEYS), "full"))
    finding = (F.when(F.col("known").isNull(), "missing").when(F.col("right").isNull(), "unbacked")
               .when(~F.col("amount").eqNullSafe(F.col("stored_amount")), "wrong"))
    return (both.select(*KEYS, finding.alias("finding"), "amount", "stored_amount")
            .where("finding is not null"))


def account_statements(transactions: DataFrame) -> DataFrame:
    """Per account and day: number of transactions, opening, money in and out, and closing.

    Amounts are summed beyond 64 bits; only a result that does not fit fails the job. The
    running balance passes over days, not over transactions.
    """
    amount = F.coalesce("amount", F.lit(0))
    days = (transactions.groupBy("account_id", F.to_date("transaction_time").alias("tx_date"))
            .agg(F.count(F.lit(1)).alias("transactions"),
                 wide_total(F.greatest(amount, F.lit(0))).alias("money_in"),
                 wide_total(F.least(amount, F.lit(0))).alias("money_out")))
    order = Window.partitionBy("account_id").orderBy("tx_date")
    change = F.col("money_in") + F.col("money_out")
    closing = F.sum(change.cast("decimal(28,0)")).over(order)
    return days.select("account_id", "tx_date", "transactions", *(c.cast("bigint").alias(name) for name, c in (
        ("opening", closing - change), ("money_in", F.col("money_in")),
        ("money_out", F.col("money_out")), ("closing", closing))))
