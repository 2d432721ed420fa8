"""Shared inputs of the ready-made jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourwise.functions.timecols import to_millis
from hourwise.operators.ingest import decode_messages, valid_rows
from hourwise.operators.keyed_table import ReportTable
from hourwise.session import configure, scratch_dir
from hourwise.sources.tables import read_table


def session(spark: SparkSession) -> SparkSession:
    """The session with the settings every job relies on (UTC, ANSI arithmetic)."""
    return configure(spark)


def messages(spark: SparkSession, folder: str) -> DataFrame:
    """The retained topic of ``folder``: one row per message."""
    return read_table(configure(spark), folder, "messages")


def decoded_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Every message with a payload, with its strict CSV decode attached."""
    return decode_messages(messages(spark, folder))


def valid_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Valid rows of the topic with their message columns (key, timestamp, append_time...)."""
    return valid_rows(decoded_messages(spark, folder))


def stored_report_table(spark: SparkSession, folder: str, label: str) -> ReportTable:
    """The stored report table of ``folder``, opened for new writes in a fresh folder."""
    return ReportTable(configure(spark), scratch_dir(spark, label),
                       base_log=read_table(spark, folder, "report_log"),
                       base_commits=read_table(spark, folder, "report_commits"))


def events_as_transactions(events: DataFrame) -> DataFrame:
    """The shared ``events`` table read as transactions in cents.

    account_id = user_id; amount = value x 100 rounded half away from zero;
    transaction_time = ts to the millisecond. Rows without a user or a time
    are not transactions. ``event_id`` is kept as an arrival order.
    """
    return (events.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
                  .select("event_id",
                          F.col("user_id").cast("bigint").alias("account_id"),
                          F.round(F.col("value") * F.lit(100.0)).cast("bigint").alias("amount"),
                          to_millis(F.col("ts").cast("timestamp_ntz")).alias("transaction_time")))


# Reference SQL (DuckDB, over views named after the tables) used by the tests.
# Valid rows of the topic under the strict wire rule: bare or quoted fields,
# a 64-bit account, an empty or 64-bit amount, a real calendar time.
PAYLOAD_REGEX_SQL = (
    r'(-?[0-9]+|"-?[0-9]+"),(-?[0-9]+|"-?[0-9]+"|""|),'
    r'([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?'
    r'|"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?")'
)


def valid_rows_sql(source: str, text: str, keep: str) -> str:
    """SQL of the valid rows of ``source``; ``text`` is the payload text, ``keep`` extra columns."""
    return f"""
SELECT {keep}, account_id, amount, transaction_time FROM (
  SELECT *, TRY_CAST(NULLIF(a_txt, '') AS BIGINT) AS amount,
         date_trunc('millisecond',
           try_strptime(substr(t_txt, 1, 19), '%Y-%m-%d %H:%M:%S')
           + to_microseconds(CAST(rpad(substr(t_txt, 21), 6, '0') AS BIGINT))) AS transaction_time
  FROM (
    SELECT *, TRY_CAST(replace(split_part(txt, ',', 1), '"', '') AS BIGINT) AS account_id,
           replace(split_part(txt, ',', 2), '"', '') AS a_txt,
           replace(split_part(txt, ',', 3), '"', '') AS t_txt
    FROM (SELECT *, {text} AS txt FROM {source}) s
    WHERE regexp_full_match(txt, '{PAYLOAD_REGEX_SQL}')
  ) f
) v
WHERE account_id IS NOT NULL AND (a_txt = '' OR amount IS NOT NULL)
  AND transaction_time IS NOT NULL"""


VALID_MESSAGES_SQL = valid_rows_sql(
    "(SELECT * FROM messages WHERE value IS NOT NULL)", "try(decode(value))",
    '"partition", "offset", key, "timestamp", append_time')

# Signed big-endian decode of an 8-byte key, null for other lengths.
KEY_ACCOUNT_SQL = """CASE WHEN octet_length(key) = 8 THEN CAST(
  CASE WHEN CAST('0x' || hex(key) AS UBIGINT) >= 9223372036854775808
       THEN CAST(CAST('0x' || hex(key) AS UBIGINT) AS HUGEINT) - 18446744073709551616
       ELSE CAST(CAST('0x' || hex(key) AS UBIGINT) AS HUGEINT) END AS BIGINT) END"""

# The events table as transactions in cents, with event_id as the arrival order.
EVENTS_AS_TRANSACTIONS_SQL = """
SELECT event_id, user_id AS account_id, CAST(round(value * 100) AS BIGINT) AS amount,
       date_trunc('millisecond', CAST(ts AS TIMESTAMP)) AS transaction_time
FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL"""

# The report table as a merge-on-read reader sees it.
COMPLETED_BATCHES_SQL = """
SELECT DISTINCT run_id, batch_id FROM report_commits WHERE state = 'completed'"""


def latest_per_key_sql(log: str) -> str:
    """SQL of the latest row per key of the log relation ``log``."""
    return f"""
SELECT account_id, log_ts, amount FROM (
  SELECT *, row_number() OVER (PARTITION BY account_id, log_ts
            ORDER BY run_id DESC, batch_id DESC, amount IS NOT NULL DESC, amount DESC) AS rn
  FROM {log} l) r
WHERE rn = 1"""


COMMITTED_SNAPSHOT_SQL = latest_per_key_sql(
    f"(SELECT * FROM report_log JOIN ({COMPLETED_BATCHES_SQL}) c USING (run_id, batch_id))")
