"""The report job and the topic scan run as real streams over a folder of tables.

Each call uses a fresh checkpoint and table folder below the session's
``spark.checkpoint.dir``, drains the input with an ``availableNow`` trigger and
returns what a reader sees afterwards.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourwise.operators.ingest import decode_messages, landing_lines_decoded
from hourwise.operators.keyed_table import ReportTable
from hourwise.operators.offsets import with_batch
from hourwise.plans.arrivals import STREAM_REPORT_QUERY, arrival_sql
from hourwise.plans.common import (EVENTS_AS_TRANSACTIONS_SQL, KEY_ACCOUNT_SQL,
                                   VALID_MESSAGES_SQL,
                                   events_as_transactions, session, stored_report_table)
from hourwise.plans.report_table import upserted_snapshot_sql
from hourwise.session import scratch_dir
from hourwise.sources.landing import landing_stream, numbered_lines
from hourwise.sources.messages import folder_stream, scan_columns
from hourwise.sources.tables import read_table, stream_table
from hourwise.streaming import report_job

# Reference SQL (DuckDB, over views named after the tables) of the jobs below.
HOURLY_REPORT_STREAM_SQL = arrival_sql(VALID_MESSAGES_SQL, "append_time", STREAM_REPORT_QUERY)
OPEN_WINDOW_STATE_SQL = arrival_sql(VALID_MESSAGES_SQL, "append_time", """
SELECT account_id, log_ts, CAST(sum(amount) AS BIGINT) AS amount
FROM k, fin WHERE NOT late AND log_ts + INTERVAL 1 HOUR > final_wm GROUP BY 1, 2""")
REPORT_REPLAY_SQL = upserted_snapshot_sql(HOURLY_REPORT_STREAM_SQL)
EVENTS_CLOSED_STREAM_SQL = arrival_sql(EVENTS_AS_TRANSACTIONS_SQL, "event_id", STREAM_REPORT_QUERY)
REPORT_STREAM_KAFKA_ORDER_SQL = arrival_sql(f"""
SELECT v.*, coalesce(o.batch_id, 9223372036854775807) AS arrival FROM ({VALID_MESSAGES_SQL}) v
LEFT JOIN (SELECT m."partition", m."offset", min(l.batch_id) AS batch_id
           FROM messages m JOIN offset_log l
             ON l.run_id = 1 AND l."partition" = m."partition" AND l.end_offset > m."offset"
           GROUP BY 1, 2) o
  ON o."partition" = v."partition" AND o."offset" = v."offset" """, "arrival", STREAM_REPORT_QUERY)
REPORT_LIVE_COMPACTION_SQL = f"""
WITH done AS (SELECT DISTINCT run_id, batch_id FROM report_commits WHERE state = 'completed'
              AND committed_at <= TIMESTAMPTZ '2026-03-11 00:00:00+00')
SELECT account_id, log_ts, run_id, batch_id, amount FROM (
  SELECT *, row_number() OVER (PARTITION BY account_id, log_ts
            ORDER BY run_id DESC, batch_id DESC, amount IS NOT NULL DESC, amount DESC) AS rn
  FROM report_log JOIN done USING (run_id, batch_id)) r WHERE rn = 1
UNION ALL
SELECT DISTINCT account_id, log_ts, run_id, batch_id, amount
FROM report_log ANTI JOIN done USING (run_id, batch_id)
WHERE (run_id, batch_id) NOT IN (
  SELECT (run_id, batch_id) FROM report_commits GROUP BY run_id, batch_id
  HAVING bool_and(state = 'failed'))"""
MESSAGE_STREAM_SCAN_SQL = f"""
SELECT "partition", "offset", {KEY_ACCOUNT_SQL} AS key_account, decode(value) AS value, "timestamp"
FROM messages"""


def topic_rows(spark: SparkSession, folder: str, name: str | None = "messages",
               max_files_per_trigger: int | None = None) -> DataFrame:
    """The topic of ``folder`` as a stream of decoded rows for the report job."""
    return report_job.decoded_message_rows(decode_messages(
        folder_stream(spark, folder, name, max_files_per_trigger=max_files_per_trigger), empty=True))


def topic_partitions(messages: DataFrame) -> list[int]:
    """The partitions of a stored topic. A broker's topic has 0 up to their number."""
    return sorted(row[0] for row in messages.select("partition").distinct().collect())


def run_report(spark: SparkSession, rows: DataFrame, table: ReportTable, run_id: int,
               checkpoint: str, arrival_col: str = "append_time",
               quarantine_cols: tuple[str, ...] = ("partition", "offset", "value", "reason"),
               quarantine: bool = True, partitions: list[int] | None = None,
               progress_path: str | None = None,
               prepare: Callable[[DataFrame], DataFrame] | None = None,
               read_col: str | None = None, last: bool = True) -> report_job.HourlyReportJob:
    """Drain ``rows`` through one writer run of the report job (a restart when
    ``checkpoint`` was used before). With ``partitions``, rows that still wait for one of
    them are counted at the end, unless more is to follow (``last`` is false)."""
    query = report_job.start(rows, table, checkpoint, run_id, arrival_col=arrival_col,
                             available_now=True,
                             quarantine_path=f"{checkpoint}-quarantine" if quarantine else None,
                             quarantine_cols=quarantine_cols, partitions=partitions,
                             progress_path=progress_path, prepare=prepare, read_col=read_col)
    report_job.drain(query)
    job = report_job.HourlyReportJob(table=table, checkpoint=checkpoint, run_id=run_id,
                                     arrival_col=arrival_col, partitions=partitions)
    if partitions is not None and last:
        job.settle(spark)
    return job


def run_topic_report(spark: SparkSession, folder: str, table: ReportTable, run_id: int,
                     checkpoint: str) -> report_job.HourlyReportJob:
    """Drain the topic of ``folder`` through the report job, whatever its partitions."""
    return run_report(spark, topic_rows(spark, folder), table, run_id, checkpoint,
                      partitions=topic_partitions(read_table(spark, folder, "messages")))


def hourly_report_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the topic from the earliest offset into an empty report table; snapshot after."""
    session(spark)
    table = ReportTable(spark, scratch_dir(spark, "report-stream"))
    run_topic_report(spark, folder, table, 1, scratch_dir(spark, "ckpt-report"))
    return table.snapshot()


def report_stream_kafka_order(spark: SparkSession, folder: str, run_id: int = 1) -> DataFrame:
    """The report stream with arrivals as a past run's broker reads delivered them.

    All messages of one of that run's micro-batches, from every partition, arrive
    together; messages it never read arrive last. Snapshot of an empty table after.
    """
    rows = with_batch(topic_rows(session(spark), folder),
                      read_table(spark, folder, "offset_log"), run_id)
    table = ReportTable(spark, scratch_dir(spark, "report-broker-order"))
    run_report(spark, rows, table, 1, scratch_dir(spark, "ckpt-broker-order"),
               arrival_col="arrival")
    return table.snapshot()


def open_window_state(spark: SparkSession, folder: str) -> DataFrame:
    """Drain the report stream, then read the hours still open from its checkpoint."""
    session(spark)
    table = ReportTable(spark, scratch_dir(spark, "report-stream"))
    job = run_topic_report(spark, folder, table, 1, scratch_dir(spark, "ckpt-report"))
    return job.open_state(spark)


def report_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the topic on a fresh checkpoint as a new run of the stored table."""
    table = stored_report_table(spark, folder, "report-replay")
    run_topic_report(spark, folder, table, table.next_run_id(), scratch_dir(spark, "ckpt-replay"))
    return table.snapshot()


def events_stream_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The shared events table as a stream of transactions, arriving in event_id order."""
    events = stream_table(session(spark), folder, "events", spark.read.parquet(
        f"{folder.rstrip('/')}/events.parquet").schema)
    return events_as_transactions(events).withColumn("reason", F.lit(None).cast("string"))


def run_landing_report(spark: SparkSession, landing_folder: str, table: ReportTable,
                       run_id: int, checkpoint: str, max_files_per_trigger: int | None = None,
                       glob: str = "*.csv") -> report_job.HourlyReportJob:
    """Drain the landing folder through the report job; bad lines go to quarantine
    with their path and line number.

    Arrival is the file's modification time, so all lines of a file arrive together.
    """
    return run_report(spark, landing_stream(session(spark), landing_folder, max_files_per_trigger, glob),
                      table, run_id, checkpoint, arrival_col="file_mtime",
                      quarantine_cols=("path", "line_no", "value", "reason"),
                      prepare=lambda lines: landing_lines_decoded(numbered_lines(lines)))


def events_closed_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The report stream over the events table: closed hours once drained."""
    table = ReportTable(session(spark), scratch_dir(spark, "report-events"))
    run_report(spark, events_stream_rows(spark, folder), table, 1,
               scratch_dir(spark, "ckpt-events"), arrival_col="event_id", quarantine=False)
    return table.snapshot()


def native_watermark_report(spark: SparkSession, folder: str) -> DataFrame:
    """The report over the topic in Spark's own watermark model, drained; snapshot after.

    Lateness is decided per micro-batch, so rows that arrive in the same batch
    as the row that closed their hour still count. Set next to
    ``hourly_report_stream`` it shows how far the two models differ.
    """
    from hourwise.streaming import native

    session(spark)
    table = ReportTable(spark, scratch_dir(spark, "report-native"))
    rows = topic_rows(spark, folder).where("reason is null and transaction_time is not null")
    query = native.start(rows, table, scratch_dir(spark, "ckpt-native"), 1, available_now=True)
    report_job.drain(query)
    return table.snapshot()


def scan_messages(spark: SparkSession, messages: DataFrame, sink: str, checkpoint: str) -> DataFrame:
    """Drain a message stream into a Parquet table at ``sink``; return the table.

    The file sink commits each micro-batch in its own log, and the checkpoint
    keeps the read position, so a stopped and restarted scan lists every
    message exactly once.
    """
    query = (scan_columns(messages)
             .writeStream.format("parquet")
             .option("path", sink)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    report_job.drain(query)
    return spark.read.schema(scan_schema()).parquet(sink)


def message_stream_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Every retained message, read as a stream from the earliest offset into a table."""
    session(spark)
    sink = scratch_dir(spark, "scan")
    return scan_messages(spark, folder_stream(spark, folder), sink, f"{sink}-ckpt")


def scan_schema():
    from pyspark.sql import types as T
    return T.StructType([
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("key_account", T.LongType()),
        T.StructField("value", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
    ])


def report_live_compaction(spark: SparkSession, folder: str,
                           until: str = "2026-03-11 00:00:00") -> DataFrame:
    """Fold the stored table up to a fixed time while a new run of the report writes to it.

    Returns what the table then holds of the runs before: one row per key of the folded
    batches, and all rows of batches that came later or may still be committed.
    """
    table = stored_report_table(spark, folder, "report-live")
    run_id = table.next_run_id()
    live = report_job.start(topic_rows(spark, folder), table, scratch_dir(spark, "ckpt-live"), run_id,
                            partitions=topic_partitions(read_table(spark, folder, "messages")))
    try:
        table.fold(until)
        live.processAllAvailable()
    finally:
        live.stop()
    return table.rows_in_use().where(F.col("run_id") < run_id)
