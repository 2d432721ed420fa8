"""Reads, upserts and upkeep of the stored report table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from hourwise.operators import keyed_table as kt
from hourwise.plans.backfills import HOURLY_REPORT_BACKFILL_SQL, hourly_rows_of_topic
from hourwise.plans.common import (COMMITTED_SNAPSHOT_SQL, COMPLETED_BATCHES_SQL,
                                   latest_per_key_sql, session, stored_report_table)
from hourwise.session import scratch_dir
from hourwise.sources.tables import read_table

# Reference SQL (DuckDB, over views named after the tables) of the jobs below.
LATEST_WRITTEN_SNAPSHOT_SQL = latest_per_key_sql("report_log")

ACCOUNT_SERIES_LOOKUP_SQL = f"""
SELECT log_ts, amount FROM ({COMMITTED_SNAPSHOT_SQL}) s
WHERE account_id = 1 AND log_ts >= TIMESTAMP '2026-02-10 00:00:00'
  AND log_ts < TIMESTAMP '2026-02-17 00:00:00'"""

UNCOMMITTED_BATCH_AUDIT_SQL = """
SELECT l.run_id, l.batch_id, c.state, count(*) AS rows,
       count(DISTINCT (l.account_id, l.log_ts)) AS keys
FROM report_log l
LEFT JOIN (SELECT run_id, batch_id, max(state) AS state FROM report_commits GROUP BY ALL) c
  ON l.run_id = c.run_id AND l.batch_id = c.batch_id
WHERE c.state IS DISTINCT FROM 'completed'
GROUP BY ALL"""

REPORT_LOG_VALIDATION_SQL = """
WITH d AS (SELECT DISTINCT account_id, log_ts, amount, run_id, batch_id FROM report_log),
g AS (SELECT run_id, batch_id, account_id, log_ts, count(*) AS n FROM d GROUP BY ALL)
SELECT account_id, log_ts, amount, run_id, batch_id, 'not_hour' AS reason
FROM d WHERE date_trunc('hour', log_ts) <> log_ts
UNION ALL
SELECT d.account_id, d.log_ts, d.amount, d.run_id, d.batch_id, 'conflict'
FROM d JOIN g USING (run_id, batch_id, account_id, log_ts) WHERE g.n > 1"""

REPORT_RUN_DIFF_SQL = f"""
WITH v AS (SELECT * FROM report_log JOIN ({COMPLETED_BATCHES_SQL}) c USING (run_id, batch_id)
           WHERE run_id IN (1, 2)),
s AS (SELECT run_id, account_id, log_ts, amount FROM (
        SELECT *, row_number() OVER (PARTITION BY run_id, account_id, log_ts
                  ORDER BY batch_id DESC, amount IS NOT NULL DESC, amount DESC) AS rn
        FROM v) r WHERE rn = 1)
SELECT a.account_id, a.log_ts, a.amount AS amount_a, b.amount AS amount_b
FROM s a JOIN s b ON a.account_id = b.account_id AND a.log_ts = b.log_ts
WHERE a.run_id = 1 AND b.run_id = 2 AND a.amount IS DISTINCT FROM b.amount"""

REPORT_COMPACTION_SQL = COMMITTED_SNAPSHOT_SQL


def upserted_snapshot_sql(batch: str) -> str:
    """SQL of the committed snapshot after upserting the report rows of ``batch``."""
    return f"""
SELECT account_id, log_ts, amount FROM ({batch}) b
UNION ALL
SELECT s.account_id, s.log_ts, s.amount FROM ({COMMITTED_SNAPSHOT_SQL}) s
WHERE NOT EXISTS (SELECT 1 FROM ({batch}) b
                  WHERE b.account_id = s.account_id AND b.log_ts = s.log_ts)"""


# Dashboard lookup used by ``account_series_lookup``: account 1, one week.
SERIES_ACCOUNT = 1
SERIES_FROM = dt.datetime(2026, 2, 10)
SERIES_TO = dt.datetime(2026, 2, 17)

# The two writer runs compared by ``report_run_diff``.
DIFF_RUN_A = 1
DIFF_RUN_B = 2


def _log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(session(spark), folder, "report_log")


def _commits(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(session(spark), folder, "report_commits")


def committed_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Current committed row per (account, hour)."""
    return kt.committed_snapshot(_log(spark, folder), _commits(spark, folder))


def latest_written_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Latest written row per (account, hour), ignoring the commit log."""
    return kt.latest_written_snapshot(_log(spark, folder))


def account_series_lookup(spark: SparkSession, folder: str, account_id: int = SERIES_ACCOUNT,
                          start: dt.datetime = SERIES_FROM,
                          end: dt.datetime = SERIES_TO) -> DataFrame:
    """One account's hourly series over ``[start, end)`` from the committed snapshot."""
    return kt.series(committed_snapshot(spark, folder), account_id,
                     start.isoformat(sep=" "), end.isoformat(sep=" "))


def uncommitted_batch_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Batches with files but no completed commit, with rows and distinct keys."""
    return kt.uncommitted_batches(_log(spark, folder), _commits(spark, folder))


def report_log_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Stored rows with a malformed hour label or a conflicting amount in their batch."""
    return kt.validate_log(_log(spark, folder))


def report_run_diff(spark: SparkSession, folder: str, run_a: int = DIFF_RUN_A,
                    run_b: int = DIFF_RUN_B) -> DataFrame:
    """Keys whose amounts differ between two runs' own snapshots."""
    return kt.run_snapshot_diff(_log(spark, folder), _commits(spark, folder), run_a, run_b)


def report_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """Compact the stored table into a new folder and return the compacted rows."""
    table = kt.ReportTable(session(spark), scratch_dir(spark, "report-source"),
                           base_log=_log(spark, folder), base_commits=_commits(spark, folder))
    compacted = table.compact_to(scratch_dir(spark, "report-compacted"))
    return compacted.log().select("account_id", "log_ts", "amount")


def keyed_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the topic's hourly totals as one new batch; return the snapshot after."""
    table = stored_report_table(spark, folder, "report-upsert")
    run_id = table.next_run_id()
    table.write_batch(hourly_rows_of_topic(spark, folder), run_id, 0)
    return table.snapshot()


KEYED_UPSERT_SQL = upserted_snapshot_sql(HOURLY_REPORT_BACKFILL_SQL)
