"""Batch recomputes of the hourly report, written to the report table as new runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourwise import schemas
from hourwise.operators.changes import account_statements, compare_reports
from hourwise.operators.ingest import archive_quarantine, archive_transactions
from hourwise.operators.keyed_table import ReportTable
from hourwise.operators.watermark import DELAY_SECONDS
from hourwise.operators.windows import hourly_totals
from hourwise.operators.sizing import stored
from hourwise.plans.common import (COMMITTED_SNAPSHOT_SQL, EVENTS_AS_TRANSACTIONS_SQL, VALID_MESSAGES_SQL,
                                   decoded_messages, events_as_transactions, session,
                                   stored_report_table, valid_messages)
from hourwise.sources.messages import payload_text
from hourwise.session import scratch_dir
from hourwise.sources.tables import read_table


def hourly_sql(transactions: str) -> str:
    """SQL of the report rows (account, hour, 64-bit sum) of a transactions relation."""
    return f"""
SELECT account_id, date_trunc('hour', transaction_time) AS log_ts,
       CAST(sum(amount) AS BIGINT) AS amount
FROM ({transactions}) t GROUP BY 1, 2"""


# Reference SQL (DuckDB, over views named after the tables) of the jobs below.
ARCHIVE_TRANSACTIONS_SQL = """
SELECT account_id, amount, CAST(transaction_time AS TIMESTAMP) AS transaction_time
FROM tx_archive WHERE account_id IS NOT NULL AND transaction_time IS NOT NULL"""

HOURLY_REPORT_BACKFILL_SQL = hourly_sql(VALID_MESSAGES_SQL)
ARCHIVE_BACKFILL_SQL = hourly_sql(ARCHIVE_TRANSACTIONS_SQL)
FULL_HISTORY_REPORT_SQL = hourly_sql(
    f"SELECT account_id, amount, transaction_time FROM ({ARCHIVE_TRANSACTIONS_SQL}) a "
    f"UNION ALL SELECT account_id, amount, transaction_time FROM ({VALID_MESSAGES_SQL}) v")
ACCOUNT_STATEMENT_SQL = f"""
WITH d AS (SELECT account_id, CAST(transaction_time AS DATE) AS tx_date, count(*) AS transactions,
                  coalesce(sum(amount) FILTER (amount > 0), 0) AS money_in,
                  coalesce(sum(amount) FILTER (amount < 0), 0) AS money_out
           FROM (SELECT account_id, amount, transaction_time FROM ({ARCHIVE_TRANSACTIONS_SQL}) a
                 UNION ALL SELECT account_id, amount, transaction_time FROM ({VALID_MESSAGES_SQL}) v) t
           GROUP BY 1, 2),
b AS (SELECT *, sum(money_in + money_out) OVER (PARTITION BY account_id ORDER BY tx_date) AS closing FROM d)
SELECT account_id, tx_date, transactions, closing - money_in - money_out AS opening, money_in,
       money_out, closing FROM b"""
REPORT_REPAIR_SQL = f"""
WITH w AS (SELECT max(transaction_time) - INTERVAL 5 SECOND AS w FROM ({VALID_MESSAGES_SQL}) v),
r AS (SELECT t.*, 1 AS has FROM ({FULL_HISTORY_REPORT_SQL}) t, w WHERE log_ts + INTERVAL 1 HOUR <= w),
s AS (SELECT t.*, 1 AS has FROM ({COMMITTED_SNAPSHOT_SQL}) t, w WHERE log_ts + INTERVAL 1 HOUR <= w)
SELECT coalesce(r.account_id, s.account_id) AS account_id, coalesce(r.log_ts, s.log_ts) AS log_ts,
       CASE WHEN s.has IS NULL THEN 'missing' WHEN r.has IS NULL THEN 'unbacked' ELSE 'wrong' END AS finding,
       r.amount, s.amount AS stored_amount
FROM r FULL JOIN s ON r.account_id = s.account_id AND r.log_ts = s.log_ts
WHERE r.has IS NULL OR s.has IS NULL OR r.amount IS DISTINCT FROM s.amount"""
EVENTS_HOURLY_REPORT_SQL = hourly_sql(EVENTS_AS_TRANSACTIONS_SQL)


def hourly_rows_of_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly totals over every valid message, with no lateness cut."""
    return hourly_totals(valid_messages(spark, folder))


def _archive(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(session(spark), folder, "tx_archive")


def write_as_new_run(table: ReportTable, rows: DataFrame) -> DataFrame:
    """Write ``rows`` as batch 0 of a new run, commit it, and read the run back."""
    run_id = table.next_run_id()
    table.write_batch(rows, run_id, 0)
    return (table.spark.read.schema(schemas.REPORT)
                 .parquet(table.batch_path(run_id, 0)))


def hourly_report_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Recompute the report over the whole topic and write it as a new run.

    The topic is decoded once into a narrow stored table (typed fields, and
    the payload only for malformed messages); the quarantine and the totals
    are both read from it.
    """
    decoded = stored(decoded_messages(spark, folder).select(
        "partition", "offset", "valid", "account_id", "amount", "transaction_time", "reason",
        F.when(~F.col("valid"), payload_text("value")).alias("value")), "decoded-topic")
    (decoded.where(~F.col("valid")).select("partition", "offset", "value", "reason")
            .write.parquet(scratch_dir(spark, "backfill-quarantine")))
    table = stored_report_table(spark, folder, "report-backfill")
    return write_as_new_run(table, hourly_totals(decoded.where(F.col("valid"))))


def archive_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly totals of the typed archive, written as a new run."""
    archive = _archive(spark, folder)
    archive_quarantine(archive).write.parquet(scratch_dir(spark, "archive-quarantine"))
    table = stored_report_table(spark, folder, "report-archive")
    return write_as_new_run(table, hourly_totals(archive_transactions(archive)))


def all_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Every transaction of the archive and the topic."""
    cols = ["account_id", "amount", "transaction_time"]
    return (archive_transactions(_archive(spark, folder)).select(*cols)
            .unionByName(valid_messages(spark, folder).select(*cols)))


def full_history_report(spark: SparkSession, folder: str) -> DataFrame:
    """One backfill over the archive and the topic together, written as a new run."""
    table = stored_report_table(spark, folder, "report-history")
    return write_as_new_run(table, hourly_totals(all_transactions(spark, folder)))


def account_statement(spark: SparkSession, folder: str) -> DataFrame:
    """Daily statement of every account over the whole history."""
    return account_statements(all_transactions(spark, folder))


def report_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the stored report with its sources and upsert what is missing or wrong.

    Hours that the report stream still holds open are left alone. Rows that no transaction
    backs are reported only, as the table knows no deletes.
    """
    topic = stored(valid_messages(spark, folder).select("account_id", "amount", "transaction_time"),
                   "valid-topic")
    closed = F.col("log_ts") + F.expr("INTERVAL 1 HOUR") <= F.lit(
        topic.agg(F.max("transaction_time") - F.expr(f"INTERVAL {DELAY_SECONDS} SECONDS")).first()[0])
    archive = archive_transactions(_archive(spark, folder)).select(topic.columns)
    table = stored_report_table(spark, folder, "report-repair")
    found = stored(compare_reports(hourly_totals(archive.unionByName(topic)).where(closed),
                                   table.snapshot().where(closed)), "findings")
    table.write_batch(found.where("finding != 'unbacked'"), table.next_run_id(), 0)
    return found


def events_hourly_report(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly per-account totals of the shared events table, in cents."""
    events = read_table(session(spark), folder, "events")
    return hourly_totals(events_as_transactions(events))
