"""Audits of the topic, the landing folder and the report stream's offsets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hourwise.operators import audits
from hourwise.plans.common import (KEY_ACCOUNT_SQL, VALID_MESSAGES_SQL, messages, session,
                                   valid_messages)
from hourwise.sources.tables import read_table

# Reference SQL (DuckDB, over views named after the tables) of the jobs below.
DUPLICATE_RESEND_AUDIT_SQL = f"""
SELECT key_account, decode(value) AS value, "timestamp", count(*) AS copies,
       min(append_time) AS first_append, max(append_time) AS last_append
FROM (SELECT {KEY_ACCOUNT_SQL} AS key_account, value, "timestamp", append_time
      FROM messages WHERE value IS NOT NULL) m
GROUP BY key_account, value, "timestamp" HAVING count(*) >= 2"""

KEY_PAYLOAD_MISMATCH_SQL = f"""
SELECT "partition", "offset", key_account, account_id
FROM (SELECT *, {KEY_ACCOUNT_SQL} AS key_account FROM ({VALID_MESSAGES_SQL}) v) k
WHERE key_account IS NOT NULL AND key_account <> account_id"""

OFFSET_GAP_AUDIT_SQL = """
SELECT "partition", "offset" + 1 AS first_missing, nxt - "offset" - 1 AS missing
FROM (SELECT "partition", "offset",
             lead("offset") OVER (PARTITION BY "partition" ORDER BY "offset") AS nxt
      FROM messages) g
WHERE nxt > "offset" + 1"""

EVENT_TIME_DISAGREEMENT_SQL = f"""
SELECT "partition", "offset", transaction_time, "timestamp" AS message_time,
       epoch_ms("timestamp") - epoch_ms(transaction_time) AS diff_ms
FROM ({VALID_MESSAGES_SQL}) v
WHERE abs(epoch_ms("timestamp") - epoch_ms(transaction_time)) > 1000"""

RELANDED_FILE_AUDIT_SQL = """
WITH files AS (
  SELECT path, list(value ORDER BY line_no) AS content, count(*) AS lines,
         min(file_mtime) AS file_mtime
  FROM landing_lines GROUP BY path),
ranked AS (
  SELECT *, first_value(path) OVER (PARTITION BY content ORDER BY file_mtime, path) AS original_path
  FROM files)
SELECT path, original_path, lines FROM ranked WHERE path <> original_path"""

RESUME_OFFSETS_SQL = """
WITH last_run AS (SELECT max(run_id) AS run_id FROM offset_log),
done AS (SELECT max(c.batch_id) AS batch_id FROM report_commits c JOIN last_run r
           ON c.run_id = r.run_id WHERE c.state = 'completed'),
ends AS (SELECT o."partition", o.end_offset FROM offset_log o
           JOIN last_run r ON o.run_id = r.run_id JOIN done d ON o.batch_id = d.batch_id),
parts AS (SELECT "partition", min("offset") AS lo, max("offset") AS hi FROM messages GROUP BY 1)
SELECT p."partition", coalesce(e.end_offset, p.lo) AS resume_offset, p.hi + 1 AS latest_offset
FROM parts p LEFT JOIN ends e ON p."partition" = e."partition"
"""

RESUME_BACKLOG_SQL = f"""
SELECT m."partition", m."offset", m.append_time
FROM messages m JOIN ({RESUME_OFFSETS_SQL}) r ON m."partition" = r."partition"
WHERE m."offset" >= r.resume_offset"""

CONSUMER_LAG_SQL = f"""
SELECT r."partition", r.resume_offset, r.latest_offset,
       count(*) FILTER (WHERE m."offset" >= r.resume_offset) AS lag
FROM ({RESUME_OFFSETS_SQL}) r JOIN messages m ON m."partition" = r."partition"
GROUP BY ALL"""


def duplicate_resend_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Messages sent more than once: same key, payload and timestamp at other offsets."""
    return audits.duplicate_resends(messages(spark, folder))


def key_payload_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Valid messages whose key names another account than their payload."""
    return audits.key_mismatches(valid_messages(spark, folder))


def offset_gap_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Holes in each partition's retained offsets."""
    return audits.offset_gaps(messages(spark, folder))


def event_time_disagreement(spark: SparkSession, folder: str) -> DataFrame:
    """Valid messages whose message time and payload time differ by over a second."""
    return audits.event_time_disagreements(valid_messages(spark, folder))


def relanded_file_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Landed files repeating an earlier file's content under another name."""
    session(spark)
    return audits.relanded_files(read_table(spark, folder, "landing_lines"))


def resume_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Messages a restarted report job must read again."""
    session(spark)
    return audits.resume_backlog(read_table(spark, folder, "offset_log"),
                                 read_table(spark, folder, "report_commits"),
                                 read_table(spark, folder, "messages"))


def consumer_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Per partition, how far the last completed batch is behind the retained log."""
    session(spark)
    return audits.consumer_lag(read_table(spark, folder, "offset_log"),
                               read_table(spark, folder, "report_commits"),
                               read_table(spark, folder, "messages"))
