"""The report in Spark's own event-time model: ``withWatermark`` and append mode.

Spark moves the watermark between micro-batches: each batch drops rows whose
hour ended at or before the watermark of the batches before it, and emits an
hour once the watermark passes its end. Rows arriving inside one batch never
make each other late. This is cheaper than the per-arrival rule of
:mod:`hourwise.streaming.report_job` (state is Spark's own store) and equals
it whenever late rows arrive in a later batch than the rows that closed their
hour, for example when each arrival group is its own batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hourwise.operators.keyed_table import ReportTable
from hourwise.session import configure

# Late rows are filtered with the current batch's watermark only when a query
# has a single stateful operator; the report has exactly one.
SINGLE_OPERATOR_LATENESS = "spark.sql.streaming.statefulOperator.allowMultiple"


def with_event_time(rows: DataFrame, time_col: str = "transaction_time",
                    delay: str = "5 seconds") -> DataFrame:
    """Declare ``time_col`` (zone-less, read as UTC) as event time with a watermark delay."""
    return (rows.withColumn("event_time", F.col(time_col).cast("timestamp"))
                .withWatermark("event_time", delay))


def hourly_totals_stream(rows: DataFrame, time_col: str = "transaction_time",
                         delay: str = "5 seconds") -> DataFrame:
    """Streaming hourly totals per account; in append mode each hour is emitted once, closed."""
    timed = with_event_time(rows, time_col, delay)
    return (timed.groupBy("account_id", F.window("event_time", "1 hour"))
                 .agg(F.sum("amount").cast("bigint").alias("amount"))
                 .select("account_id",
                         F.col("window.start").cast("timestamp_ntz").alias("log_ts"),
                         "amount"))


# The report as Spark SQL over a watermarked view named ``transactions``.
HOURLY_REPORT_SQL = """
SELECT account_id,
       CAST(window.start AS TIMESTAMP_NTZ) AS log_ts,
       CAST(SUM(amount) AS BIGINT) AS amount
FROM transactions
GROUP BY account_id, window(event_time, '1 hour')"""


def hourly_totals_stream_sql(rows: DataFrame, view: str = "transactions",
                             time_col: str = "transaction_time",
                             delay: str = "5 seconds") -> DataFrame:
    """The same streaming totals written as SQL over a watermarked temporary view."""
    with_event_time(rows, time_col, delay).createOrReplaceTempView(view)
    return rows.sparkSession.sql(HOURLY_REPORT_SQL.replace("FROM transactions", f"FROM {view}"))


def start(rows: DataFrame, table: ReportTable, checkpoint: str, run_id: int,
          available_now: bool = False, interval: str = "1 second",
          use_sql: bool = False) -> StreamingQuery:
    """Upsert each micro-batch of closed hours into ``table`` as batch (run_id, batch id).

    ``use_sql`` builds the aggregation from :data:`HOURLY_REPORT_SQL` instead of
    the DataFrame chain; the plan is the same.
    """
    spark = rows.sparkSession
    configure(spark)
    previous = spark.conf.get(SINGLE_OPERATOR_LATENESS, None)
    spark.conf.set(SINGLE_OPERATOR_LATENESS, "false")
    totals = hourly_totals_stream_sql(rows) if use_sql else hourly_totals_stream(rows)
    try:
        writer = (totals.writeStream.outputMode("append")
                  .foreachBatch(lambda batch, batch_id: table.write_batch(batch, run_id, batch_id))
                  .option("checkpointLocation", checkpoint))
        writer = (writer.trigger(availableNow=True) if available_now
                  else writer.trigger(processingTime=interval))
        return writer.start()
    finally:
        if previous is None:
            spark.conf.unset(SINGLE_OPERATOR_LATENESS)
        else:
            spark.conf.set(SINGLE_OPERATOR_LATENESS, previous)
