"""Jobs that decode, window and publish transactions of the topic and the archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hourwise.operators import export
from hourwise.operators.ingest import (landing_lines_decoded, malformed_rows,
                                       quarantine_from_messages, require_no_malformed,
                                       valid_rows)
from hourwise.operators.windows import tumble, window_sum
from hourwise.plans.common import (VALID_MESSAGES_SQL, decoded_messages, messages, session,
                                   valid_messages, valid_rows_sql)
from hourwise.session import scratch_dir
from hourwise.sources.tables import read_table

# Reference SQL (DuckDB, over views named after the tables) of the jobs below.
CSV_INGEST_SQL = f"""
SELECT "partition", "offset", account_id, amount, transaction_time FROM ({VALID_MESSAGES_SQL}) v"""

TUMBLING_WINDOW_ASSIGN_SQL = f"""
SELECT "partition", "offset", transaction_time,
       date_trunc('hour', transaction_time) AS window_start,
       date_trunc('hour', transaction_time) + INTERVAL 1 HOUR AS window_end
FROM ({VALID_MESSAGES_SQL}) v"""

HOURLY_WINDOW_SUM_SQL = f"""
SELECT account_id, date_trunc('hour', transaction_time) AS window_start,
       date_trunc('hour', transaction_time) + INTERVAL 1 HOUR AS window_end,
       CAST(sum(amount) AS BIGINT) AS amount
FROM ({VALID_MESSAGES_SQL}) v GROUP BY 1, 2, 3"""

CSV_EXPORT_SQL = """
SELECT account_id, amount, transaction_time,
       concat_ws(',', coalesce(CAST(account_id AS VARCHAR), ''),
                 coalesce(CAST(amount AS VARCHAR), ''),
                 coalesce(strftime(transaction_time, '%Y-%m-%d %H:%M:%S'), '')) AS value
FROM tx_archive"""

LANDING_CSV_INGEST_SQL = f"""
SELECT path, line_no, account_id, amount, transaction_time FROM ({valid_rows_sql(
    "(SELECT * FROM (SELECT path, line_no, regexp_replace(value, '\\r$', '') AS line"
    " FROM landing_lines) l WHERE NOT regexp_full_match(line, '[ \\t]*'))",
    "line", "path, line_no")}) v"""


def csv_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Typed transactions of every valid payload: partition, offset and the three fields."""
    return valid_messages(spark, folder).select(
        "partition", "offset", "account_id", "amount", "transaction_time")


def csv_quarantine(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    """Set aside malformed payloads in their own table and return it.

    With ``strict`` the job fails instead when any payload is malformed.
    """
    if strict:
        require_no_malformed(decoded_messages(spark, folder))
    target = scratch_dir(spark, "quarantine")
    quarantine_from_messages(messages(spark, folder)).write.parquet(target)
    return spark.read.parquet(target)


def landing_csv_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Typed transactions of landed lines; blank lines skipped, bad lines quarantined."""
    session(spark)
    decoded = landing_lines_decoded(read_table(spark, folder, "landing_lines"))
    target = scratch_dir(spark, "landing-quarantine")
    malformed_rows(decoded).select("path", "line_no", "value", "reason").write.parquet(target)
    return valid_rows(decoded).select("path", "line_no", "account_id", "amount",
                                      "transaction_time")


def tumbling_window_assign(spark: SparkSession, folder: str) -> DataFrame:
    """The one-hour window of each valid transaction."""
    rows = valid_messages(spark, folder).select("partition", "offset", "transaction_time")
    return tumble(rows)


def hourly_window_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Per account and hourly window: the sum of amounts, with both window bounds."""
    return window_sum(valid_messages(spark, folder))


def csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """The archive rendered as wire payloads, one per row."""
    session(spark)
    return export.csv_payloads(read_table(spark, folder, "tx_archive"))


def keyed_message_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the archive as keyed messages to a folder and read them back."""
    session(spark)
    target = scratch_dir(spark, "messages-out")
    export.write_messages_to_folder(export.to_messages(read_table(spark, folder, "tx_archive")),
                                    target)
    return export.read_messages_folder(spark, target)

