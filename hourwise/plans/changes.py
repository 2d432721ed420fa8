"""Incremental reads of the stored report table: a change feed and a daily rollup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hourwise.operators import changes
from hourwise.operators.keyed_table import committed_snapshot
from hourwise.plans.common import latest_per_key_sql, session
from hourwise.session import scratch_dir
from hourwise.sources.tables import read_table

# The two moments (UTC) that the jobs compare unless told otherwise.
SINCE = "2026-03-01 00:00:00"
UNTIL = "2026-03-11 00:00:00"


def snapshot_as_of_sql(when: str) -> str:
    """SQL of the committed snapshot with only the batches committed by ``when`` (UTC)."""
    return latest_per_key_sql(f"""(SELECT * FROM report_log JOIN (
  SELECT DISTINCT run_id, batch_id FROM report_commits
  WHERE state = 'completed' AND committed_at <= TIMESTAMPTZ '{when}+00') c
  USING (run_id, batch_id))""")


# Reference SQL (DuckDB, over views named after the tables) of the jobs below.
REPORT_CHANGE_FEED_SQL = f"""
SELECT t.account_id, t.log_ts, CASE WHEN f.account_id IS NULL THEN 'insert' ELSE 'update' END AS change,
       t.amount, f.amount AS amount_before
FROM ({snapshot_as_of_sql(UNTIL)}) t
LEFT JOIN ({snapshot_as_of_sql(SINCE)}) f ON t.account_id = f.account_id AND t.log_ts = f.log_ts
WHERE f.account_id IS NULL OR t.amount IS DISTINCT FROM f.amount"""

DAILY_ROLLUP_REFRESH_SQL = f"""
SELECT account_id, CAST(log_ts AS DATE) AS log_date, CAST(sum(amount) AS BIGINT) AS amount,
       count(*) AS hours
FROM ({snapshot_as_of_sql(UNTIL)}) t
WHERE (account_id, CAST(log_ts AS DATE)) IN (
  SELECT (account_id, CAST(log_ts AS DATE)) FROM ({REPORT_CHANGE_FEED_SQL}) d)
GROUP BY ALL"""

REPORT_VALUE_HISTORY_SQL = """
WITH c AS (SELECT run_id, batch_id, min(committed_at) AS t FROM report_commits
           WHERE state = 'completed' AND committed_at IS NOT NULL GROUP BY 1, 2),
e AS (SELECT DISTINCT account_id, log_ts, t FROM report_log JOIN c USING (run_id, batch_id)),
s AS (SELECT e.account_id, e.log_ts, e.t, (SELECT arg_max({'a': l.amount},
             (l.run_id, l.batch_id, l.amount IS NOT NULL, coalesce(l.amount, 0)))
        FROM report_log l JOIN c USING (run_id, batch_id)
        WHERE l.account_id = e.account_id AND l.log_ts = e.log_ts AND c.t <= e.t).a AS amount FROM e),
n AS (SELECT *, row_number() OVER w = 1 OR amount IS DISTINCT FROM lag(amount) OVER w AS new
      FROM s WINDOW w AS (PARTITION BY account_id, log_ts ORDER BY t))
SELECT account_id, log_ts, amount, t AS valid_from,
       lead(t) OVER (PARTITION BY account_id, log_ts ORDER BY t) AS valid_to FROM n WHERE new"""


def report_value_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every amount that readers of the report table saw, and from when until when."""
    session(spark)
    return changes.value_history(read_table(spark, folder, "report_log"),
                                 read_table(spark, folder, "report_commits"))


def report_change_feed(spark: SparkSession, folder: str, since: str = SINCE,
                       until: str = UNTIL) -> DataFrame:
    """Keys that commits between two times inserted or changed, with both amounts."""
    session(spark)
    return changes.change_feed(read_table(spark, folder, "report_log"),
                               read_table(spark, folder, "report_commits"), since, until)


def daily_rollup_refresh(spark: SparkSession, folder: str, since: str = SINCE, until: str = UNTIL,
                         table: str | None = None) -> DataFrame:
    """Bring a daily table up to date and return the rows that the refresh upserted.

    ``table`` is a daily table that is current as of ``since``; without one, it is first
    built in a fresh folder below the checkpoint folder.
    """
    session(spark)
    log = read_table(spark, folder, "report_log")
    commits = read_table(spark, folder, "report_commits")
    if table is None:
        table = scratch_dir(spark, "daily-totals")
        known = commits.where(f"committed_at <= timestamp '{since}'")
        changes.upsert_days(spark, table, changes.daily_totals(committed_snapshot(log, known)))
    refreshed = changes.changed_days(log, commits, since, until)
    changes.upsert_days(spark, table, refreshed)
    return changes.read_days(spark, table).join(
        refreshed.select("account_id", "log_date"), ["account_id", "log_date"], "left_semi")
