"""Upkeep of the topic: archive what has been read, recover what was set aside."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourwise.functions.layout import PADDING, foreign_digits
from hourwise.operators.archiving import TransactionArchive, days_after_copy
from hourwise.operators.audits import resume_offsets
from hourwise.operators.layout_repair import corrected_totals, repair_layout
from hourwise.operators.sizing import stored
from hourwise.plans.audits import RESUME_OFFSETS_SQL
from hourwise.plans.common import (VALID_MESSAGES_SQL, decoded_messages, messages, stored_report_table,
                                   valid_rows_sql)
from hourwise.session import scratch_dir
from hourwise.sources.messages import payload_text
from hourwise.sources.tables import read_table

# Reference SQL (DuckDB, over views named after the tables) of the jobs below.
TOPIC_ARCHIVING_SQL = f"""
SELECT CAST(transaction_time AS DATE) AS tx_date, count(*) FILTER (NOT is_new) AS rows_before,
       count(*) FILTER (is_new) AS rows_added, CAST(sum(amount) AS BIGINT) AS amount
FROM (SELECT amount, CAST(transaction_time AS TIMESTAMP) AS transaction_time, false AS is_new
      FROM tx_archive
      UNION ALL
      SELECT amount, transaction_time, true FROM ({VALID_MESSAGES_SQL}) v
      JOIN ({RESUME_OFFSETS_SQL}) r ON v."partition" = r."partition"
      WHERE v."offset" < r.resume_offset) t
GROUP BY 1"""

_OFFSET_SQL = r"(Z|[+-](0[0-9]|1[0-7]):[0-5][0-9]|[+-]18:00)"
_PLAIN_SQL = f"""
SELECT "partition", "offset", regexp_extract(t, ':[0-9]{{2}}(\\.[0-9]+)?{_OFFSET_SQL}"?$', 2) AS zone,
       regexp_replace(regexp_replace(t, '(:[0-9]{{2}}(\\.[0-9]+)?){_OFFSET_SQL}("?)$', '\\1\\5'),
                      '([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})T([0-9]{{2}}:)', '\\1 \\2') AS plain
FROM (SELECT *, array_to_string(list_transform(string_split(
               translate(try(decode(value)), ';{foreign_digits()[0]}', ',{foreign_digits()[1]}'), ','),
               lambda f: trim(f, '{PADDING}')), ',') AS t
      FROM messages WHERE value IS NOT NULL
      AND ("partition", "offset") NOT IN (SELECT ("partition", "offset") FROM ({VALID_MESSAGES_SQL}) v)) q"""
QUARANTINE_REPAIR_SQL = f"""
WITH fixed AS (
  SELECT account_id, amount, transaction_time - to_minutes(CASE WHEN length(zone) < 6 THEN 0 ELSE
           CAST(zone[1] || '1' AS BIGINT) * (CAST(zone[2:3] AS BIGINT) * 60 + CAST(zone[5:6] AS BIGINT)) END)
         AS transaction_time, true AS is_new
  FROM ({valid_rows_sql(f"({_PLAIN_SQL})", "plain", "zone")}) r)
SELECT account_id, date_trunc('hour', transaction_time) AS log_ts, count(*) FILTER (is_new) AS repaired,
       CAST(sum(amount) FILTER (NOT is_new) AS BIGINT) AS amount_before, CAST(sum(amount) AS BIGINT) AS amount
FROM (SELECT * FROM fixed UNION ALL
      SELECT account_id, amount, transaction_time, false FROM ({VALID_MESSAGES_SQL}) v) t
GROUP BY 1, 2 HAVING count(*) FILTER (is_new) > 0"""


def topic_archiving(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the transactions that the report job has finished reading; the archive by day."""
    topic = messages(spark, folder)
    archive = TransactionArchive(spark, scratch_dir(spark, "archive"), read_table(spark, folder, "tx_archive"))
    before = archive.rows()
    read = resume_offsets(read_table(spark, folder, "offset_log"), read_table(spark, folder, "report_commits"))
    return days_after_copy(before, archive.copy(topic, read))


def quarantine_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Recover messages with a faulty layout only, and upsert the totals that lacked them.

    All other malformed messages are written to the quarantine.
    """
    columns = ["account_id", "amount", "transaction_time"]
    decoded = stored(decoded_messages(spark, folder).select(
        "partition", "offset", "valid", *columns, "reason",
        F.when(~F.col("valid"), F.col("value")).alias("value")), "decoded-topic")
    malformed = decoded.where("not valid").select("partition", "offset", "value", F.col("reason").alias("fault"))
    again = stored(repair_layout(malformed), "repaired-messages")
    (again.where("not valid").select("partition", "offset", payload_text("value").alias("value"),
                                     F.col("fault").alias("reason"))
          .write.parquet(scratch_dir(spark, "quarantine")))
    totals = stored(corrected_totals(decoded.where("valid"), again.where("valid")), "corrected-totals")
    table = stored_report_table(spark, folder, "report-corrected")
    table.write_batch(totals, table.next_run_id(), 0)
    return totals
