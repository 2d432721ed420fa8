"""CSV ingest: typed transactions out of message payloads and landed lines.

Every payload is decoded once by :func:`decode_messages`; valid rows and the
quarantine are two projections of that one pass, so a job never parses twice
and the two sets partition the non-null payloads exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourwise.functions.csv import with_parsed_transaction
from hourwise.sources.messages import payload_text

class MalformedInputError(RuntimeError):
    """Raised in strict mode when any payload or line is malformed."""


def decode_messages(messages: DataFrame, empty: bool = False) -> DataFrame:
    """Attach the strict CSV decode of each non-null payload.

    Messages without a payload are dropped, or kept without a decode if ``empty`` is set.

    Adds ``valid``, ``account_id``, ``amount``, ``transaction_time`` (null unless
    valid) and ``reason`` (null when valid) to the message columns.
    """
    return with_parsed_transaction(messages if empty else messages.where(F.col("value").isNotNull()),
                                   F.col("value").cast("string"))


def valid_rows(decoded: DataFrame) -> DataFrame:
    """Rows whose payload is a valid transaction."""
    return decoded.where(F.col("valid"))


def malformed_rows(decoded: DataFrame) -> DataFrame:
    """Rows whose payload is malformed, with the payload as text and the reason."""
    return decoded.where(~F.col("valid"))


def transactions_from_messages(messages: DataFrame) -> DataFrame:
    """Valid transactions of a topic: partition, offset, account_id, amount, transaction_time."""
    return valid_rows(decode_messages(messages)).select(
        "partition", "offset", "account_id", "amount", "transaction_time")


def quarantine_from_messages(messages: DataFrame) -> DataFrame:
    """Malformed messages: partition, offset, payload text (U+FFFD for bad bytes), reason."""
    return malformed_rows(decode_messages(messages)).select(
        "partition", "offset", payload_text("value").alias("value"), "reason")


def landing_lines_decoded(lines: DataFrame) -> DataFrame:
    """Decode landed lines: one trailing CR is removed, blank lines are skipped.

    Blank means empty or only spaces and tabs once the CR is gone. Every other
    line must be a valid payload as it stands. Adds the decoded columns and
    ``reason`` like :func:`decode_messages`.
    """
    line = F.regexp_replace(F.col("value"), "\r\\z", "")
    kept = lines.withColumn("value", line).where(~F.col("value").rlike(r"\A[ \t]*\z"))
    return with_parsed_transaction(kept, F.col("value"))


def require_no_malformed(decoded: DataFrame, what: str = "payload") -> None:
    """Strict mode: fail the job if any row is malformed."""
    bad = malformed_rows(decoded).limit(1).collect()
    if bad:
        row = bad[0].asDict()
        raise MalformedInputError(f"malformed {what} ({row.get('reason')}): {row}")


def archive_quarantine(archive: DataFrame) -> DataFrame:
    """Archive rows that cannot be placed in an hour: null account or null time."""
    reason = (F.when(F.col("account_id").isNull() & F.col("transaction_time").isNull(),
                     F.lit("null account and time"))
              .when(F.col("account_id").isNull(), F.lit("null account"))
              .when(F.col("transaction_time").isNull(), F.lit("null time")))
    return archive.withColumn("reason", reason).where(F.col("reason").isNotNull())


def archive_transactions(archive: DataFrame) -> DataFrame:
    """Archive rows with a non-null account and time; every repeat is a transaction."""
    return archive.where(F.col("account_id").isNotNull() & F.col("transaction_time").isNotNull())
