"""What the report stream does with each arrival, computed in batch over the topic.

Every job here applies the stream's per-arrival watermark rule to the whole
retained topic (arrival = broker append time) with joins and aggregates, so the
answers match a drained stream without replaying it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourwise.functions.timecols import epoch_millis, hour_start
from hourwise.operators import watermark as wm
from hourwise.operators.windows import hourly_totals, total
from hourwise.operators.sizing import small_side, stored
from hourwise.plans.common import VALID_MESSAGES_SQL, valid_messages


def arrival_sql(rows: str, arrival: str, query: str) -> str:
    """Reference SQL replaying the stream's rule row by row over distinct arrivals.

    CTEs: ``v`` the rows, ``a`` per arrival the greatest event time, ``w`` the
    watermark seen by (``wm``) and reached after (``wm_incl``) each arrival,
    ``fin`` the final watermark and ``k`` the rows with ``log_ts`` and ``late``.
    """
    return f"""
WITH v AS ({rows}),
a AS (SELECT {arrival} AS arr, max(transaction_time) AS top FROM v GROUP BY 1),
w AS (SELECT arr,
        max(top) OVER (ORDER BY arr ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
          - INTERVAL 5 SECOND AS wm,
        max(top) OVER (ORDER BY arr ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
          - INTERVAL 5 SECOND AS wm_incl
      FROM a),
fin AS (SELECT max(transaction_time) - INTERVAL 5 SECOND AS final_wm FROM v),
k AS (SELECT v.*, w.wm, date_trunc('hour', v.transaction_time) AS log_ts,
             coalesce(date_trunc('hour', v.transaction_time) + INTERVAL 1 HOUR <= w.wm, false) AS late
      FROM v JOIN w ON v.{arrival} = w.arr)
{query}"""


STREAM_REPORT_QUERY = """
SELECT account_id, log_ts, CAST(sum(amount) AS BIGINT) AS amount
FROM k, fin WHERE NOT late AND log_ts + INTERVAL 1 HOUR <= final_wm GROUP BY 1, 2"""

# Reference SQL (DuckDB, over views named after the tables) of the jobs below.
WATERMARK_CLOSE_SQL = arrival_sql(VALID_MESSAGES_SQL, "append_time", f"""
, r AS ({STREAM_REPORT_QUERY})
SELECT r.account_id, r.log_ts, r.amount,
       (SELECT min(arr) FROM w WHERE w.wm_incl >= r.log_ts + INTERVAL 1 HOUR) AS closed_at
FROM r""".replace("\n, r AS", ", r AS"))

LATE_ROWS_SQL = arrival_sql(VALID_MESSAGES_SQL, "append_time", """
SELECT "partition", "offset", account_id, amount, transaction_time, append_time,
       wm AS watermark
FROM k WHERE late""")

WATERMARK_TIMELINE_SQL = arrival_sql(VALID_MESSAGES_SQL, "append_time", """
, m AS (SELECT date_trunc('minute', append_time) AS minute, count(*) AS valid_rows,
              count(*) FILTER (WHERE late) AS late_rows
       FROM k GROUP BY 1)
SELECT minute, valid_rows, late_rows,
       (SELECT max(top) FROM a WHERE a.arr < m.minute + INTERVAL 1 MINUTE)
         - INTERVAL 5 SECOND AS watermark
FROM m""")

STREAM_BATCH_RECONCILIATION_SQL = arrival_sql(VALID_MESSAGES_SQL, "append_time", """
, g AS (SELECT account_id, log_ts, CAST(sum(amount) AS BIGINT) AS batch_amount,
              CAST(sum(amount) FILTER (WHERE NOT late) AS BIGINT) AS kept_amount,
              count(*) FILTER (WHERE NOT late) AS kept_rows,
              count(*) FILTER (WHERE late) AS dropped_rows
       FROM k GROUP BY 1, 2)
SELECT account_id, log_ts, batch_amount,
       CASE WHEN log_ts + INTERVAL 1 HOUR <= final_wm AND kept_rows > 0 THEN kept_amount END
         AS stream_amount,
       dropped_rows,
       CASE WHEN log_ts + INTERVAL 1 HOUR <= final_wm AND kept_rows > 0 THEN 'closed'
            WHEN log_ts + INTERVAL 1 HOUR > final_wm THEN 'open' ELSE 'dropped' END AS status
FROM g, fin""")

# Watermark delays compared by ``watermark_delay_tradeoff``, in seconds.
DELAYS = (5, 60, 600, 3600, 86400, 604800)

WATERMARK_DELAY_TRADEOFF_SQL = " UNION ALL ".join("SELECT * FROM (" + arrival_sql(
    VALID_MESSAGES_SQL, "append_time", f"""
, g AS (SELECT account_id, log_ts, count(*) FILTER (WHERE late) AS late_rows,
              max(log_ts + INTERVAL 1 HOUR > final_wm) AS is_open FROM k, fin GROUP BY 1, 2)
SELECT CAST({delay} AS BIGINT) AS delay_seconds, CAST(coalesce(sum(late_rows), 0) AS BIGINT) AS late_rows,
       count(*) FILTER (WHERE late_rows > 0) AS incomplete_hours,
       count(*) FILTER (WHERE is_open) AS open_hours
FROM g""").replace("INTERVAL 5 SECOND", f"INTERVAL {delay} SECOND") + ") d" for delay in DELAYS)

def _arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Valid rows of the topic with their arrival, decoded once and stored for the job."""
    return stored(valid_messages(spark, folder).select(
        "partition", "offset", "account_id", "amount", "transaction_time", "append_time"),
        "arrivals")


def _marked(rows: DataFrame):
    closures = small_side(wm.hour_closures(rows))
    return wm.mark_late(rows, closures), closures


def watermark_close(spark: SparkSession, folder: str) -> DataFrame:
    """Emitted report rows with the arrival time at which their hour closed."""
    marked, closures = _marked(_arrivals(spark, folder))
    return wm.stream_report(marked).join(closures, "log_ts").select(
        "account_id", "log_ts", "amount", F.col("closed_at"))


def late_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Valid rows dropped because their hour had closed, with the watermark they met."""
    rows = _arrivals(spark, folder)
    marked, _ = _marked(rows)
    late = marked.where("late")
    marks = wm.arrival_watermarks(rows, only_for=late)
    return late.join(marks, "append_time").select(
        "partition", "offset", "account_id", "amount", "transaction_time", "append_time",
        F.col("watermark").cast("timestamp_ntz").alias("watermark"))


# Accuracy of the delay quantiles: relative rank error 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def lateness_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per event hour: rows, rows dropped late, and median and p99 arrival delay (ms).

    Quantiles come from Spark's mergeable quantile sketch with a relative
    rank error of 1/1,000 (ten times inside a ±1% rank band), so an hour with
    a great many rows is summarised by partial aggregation instead of being
    sorted in one task, and each sketch stays small.
    """
    marked, _ = _marked(_arrivals(spark, folder))
    delay = (epoch_millis("append_time") - epoch_millis("transaction_time")).cast("double")
    return (marked.groupBy("log_ts")
                  .agg(F.count(F.lit(1)).alias("rows"),
                       F.count_if("late").alias("late_rows"),
                       F.percentile_approx(delay, [0.5, 0.99], QUANTILE_ACCURACY).alias("q"))
                  .select("log_ts", "rows", "late_rows",
                          F.col("q")[0].cast("double").alias("p50_delay_ms"),
                          F.col("q")[1].cast("double").alias("p99_delay_ms")))


def watermark_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Per arrival minute: valid rows, rows dropped late and the watermark reached."""
    marked, _ = _marked(_arrivals(spark, folder))
    timeline = wm.watermark_by_minute(marked)
    return timeline.select("minute", "valid_rows", "late_rows",
                           F.col("watermark").cast("timestamp_ntz").alias("watermark"))


def stream_batch_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Stream totals next to the batch recompute, every difference explained.

    status: ``closed`` (the stream emitted the hour), ``open`` (the hour ends
    after the final watermark) or ``dropped`` (every row of it came late).
    """
    marked, _ = _marked(_arrivals(spark, folder))
    per_key = (marked.groupBy("account_id", "log_ts")
                     .agg(total("amount").alias("batch_amount"),
                          total(F.when(~F.col("late"), F.col("amount")))
                           .alias("kept_amount"),
                          F.count_if(~F.col("late")).alias("kept_rows"),
                          F.count_if("late").alias("dropped_rows"),
                          F.max(F.col("closed_at").isNotNull()).alias("closed")))
    status = (F.when(F.col("closed") & (F.col("kept_rows") > 0), F.lit("closed"))
               .when(~F.col("closed"), F.lit("open"))
               .otherwise(F.lit("dropped")))
    return per_key.select(
        "account_id", "log_ts", "batch_amount",
        F.when(status == "closed", F.col("kept_amount")).alias("stream_amount"),
        F.col("dropped_rows").cast("bigint").alias("dropped_rows"),
        status.alias("status"))


def watermark_delay_tradeoff(spark: SparkSession, folder: str,
                             delays: tuple[int, ...] = DELAYS) -> DataFrame:
    """For each watermark delay: rows it drops, hours they are missing from, hours left open.

    Delays are whole seconds, so closing times follow from the first arrival per second of
    event time. All delays are then judged in one pass over the rows.
    """
    rows = _arrivals(spark, folder)
    seconds = stored(rows.groupBy(F.date_trunc("second", "transaction_time").cast("timestamp_ntz")
                                   .alias("transaction_time"))
                         .agg(F.min("append_time").alias("append_time")), "first-arrivals")
    closings = None
    for delay in delays:
        one = wm.hour_closures(seconds, delay_seconds=delay).withColumnRenamed(
            "closed_at", f"closed_{delay}")
        closings = one if closings is None else closings.join(one, "log_ts")
    placed = rows.withColumn("log_ts", hour_start("transaction_time")).join(
        small_side(closings), "log_ts")
    per_hour = placed.groupBy("account_id", "log_ts").agg(
        *[F.count_if(F.col(f"closed_{d}") < F.col("append_time")).alias(f"late_{d}")
          for d in delays],
        *[F.max(F.col(f"closed_{d}").isNull()).alias(f"open_{d}") for d in delays])
    lines = [F.struct(F.lit(d).cast("bigint").alias("delay_seconds"),
                      F.coalesce(F.sum(f"late_{d}"), F.lit(0)).cast("bigint").alias("late_rows"),
                      F.count_if(F.col(f"late_{d}") > 0).alias("incomplete_hours"),
                      F.count_if(f"open_{d}").alias("open_hours")) for d in delays]
    return per_hour.agg(F.array(*lines).alias("lines")).select(F.inline("lines"))


def batch_report(spark: SparkSession, folder: str) -> DataFrame:
    """Batch recompute over every valid row (no lateness cut), for comparisons."""
    return hourly_totals(_arrivals(spark, folder))


def per_partition_watermark_report(spark: SparkSession, folder: str,
                                   interval_ms: int = 200) -> DataFrame:
    """The report under per-partition watermarks, emitted periodically, least one wins.

    Each topic partition tracks its own greatest event time; the watermark the
    job applies is the least over partitions minus 5 seconds, emitted every
    ``interval_ms`` of arrival time. A row is dropped when an emission at or
    before its arrival has closed its hour. Same columns as the report.
    """
    rows = _arrivals(spark, folder)
    # The topic's partition ids: as many as the topic has partitions, not rows.
    partitions = [r[0] for r in rows.select("partition").distinct().collect()]
    closures = small_side(wm.partitioned_hour_closures(rows, partitions,
                                                       interval_ms=interval_ms))
    marked = wm.mark_late_by_emission(rows, closures)
    return wm.stream_report(marked)
