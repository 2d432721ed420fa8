"""The transaction topic: keyed CSV messages, read in batch or as a stream.

In production the topic is a Kafka topic, read from its earliest retained
offset. A folder of Parquet files holding the same columns (an export of the
retained log, or the output of :func:`hourwise.operators.export.write_messages`)
is read the same way, which is how jobs are tested without a broker.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourwise import schemas
from hourwise.functions.keys import key_to_account
from hourwise.sources.tables import stream_table

TOPIC = "transactions"


def kafka_stream(spark: SparkSession, bootstrap_servers: str, topic: str = TOPIC,
                 max_offsets_per_trigger: int | None = None, **options: str) -> DataFrame:
    """Stream a Kafka topic from its earliest retained offset.

    The broker's log-append time stands in for ``append_time`` (set the topic's
    ``message.timestamp.type=LogAppendTime`` to make ``timestamp`` that time). The
    stream fails when the broker has already removed messages it has not read.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", "earliest"))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    for k, v in options.items():
        reader = reader.option(k, v)
    df = reader.load()
    return df.select("key", "value", "topic", "partition", "offset", "timestamp",
                     F.col("timestamp").alias("append_time"))


def folder_stream(spark: SparkSession, folder: str, name: str | None = "messages",
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the message files of ``folder`` (table ``name``, or every Parquet
    file below it when ``name`` is None), oldest file first."""
    return stream_table(spark, folder, name, schemas.MESSAGES, max_files_per_trigger)


def payload_text(value: Column | str = "value") -> Column:
    """The payload as text; invalid UTF-8 sequences become U+FFFD."""
    v = F.col(value) if isinstance(value, str) else value
    return F.make_valid_utf8(v.cast("string"))


def scan_columns(messages: DataFrame) -> DataFrame:
    """Expose a message as partition, offset, decoded key, payload text and timestamp."""
    return messages.select(
        "partition", "offset",
        key_to_account("key").alias("key_account"),
        payload_text("value").alias("value"),
        "timestamp",
    )
