"""Publishing transactions as keyed messages: the producer side of the topic."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourwise.functions.csv import encode_transaction
from hourwise.functions.keys import account_to_key
from hourwise.functions.timecols import to_millis
from hourwise.operators.sizing import small_side, stored

TASK_ROWS = 2_000_000      # messages that one task writes
MOST_BUCKETS = 1024        # subfolders; each holds all messages of its keys


def csv_payloads(transactions: DataFrame) -> DataFrame:
    """Add ``value``, the wire payload of each row; every row is kept, repeats included."""
    return transactions.withColumn(
        "value", encode_transaction("account_id", "amount", "transaction_time"))


def to_messages(transactions: DataFrame) -> DataFrame:
    """Keyed messages of transactions with an account and a time; others are not sent.

    key = the account as 8 bytes, big-endian; value = the CSV payload in UTF-8;
    timestamp = the event time to the millisecond, read as UTC.
    """
    sendable = transactions.where(F.col("account_id").isNotNull()
                                  & F.col("transaction_time").isNotNull())
    return sendable.select(
        account_to_key("account_id").alias("key"),
        encode_transaction("account_id", "amount", "transaction_time").cast("binary").alias("value"),
        to_millis("transaction_time").cast("timestamp").alias("timestamp"),
    )


def write_messages_to_kafka(messages: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Publish to a Kafka topic with all-replica acknowledgement.

    The key decides the partition, so an account's messages stay in order in
    one partition. The event time travels in the payload.
    """
    (messages.select("key", "value")
             .write.format("kafka")
             .option("kafka.bootstrap.servers", bootstrap_servers)
             .option("kafka.acks", "all")
             .option("topic", topic)
             .save())


def write_messages_to_folder(messages: DataFrame, path: str, task_rows: int = TASK_ROWS) -> None:
    """Write messages to a folder, one subfolder per group of keys.

    All messages of a key land in the same subfolder. Messages are first counted by key:
    their number gives that of the writing tasks, about one for ``task_rows`` rows, and keys
    with more rows than that are shared out over several tasks.
    """
    counts = stored(messages.groupBy("key").count(), "messages-by-key")
    tasks = F.ceil(F.col("count") / task_rows)
    total = counts.agg(F.sum("count")).first()[0] or 0
    width = max(1, math.ceil(total / task_rows))
    heavy = small_side(counts.where(tasks > 1).select("key", tasks.alias("tasks")))
    slot = F.pmod(F.xxhash64("key"), F.lit(width))
    part = F.floor(F.rand(seed=1) * F.coalesce("tasks", F.lit(1)))
    (messages.join(heavy, "key", "left")
             .withColumn("bucket", (slot % MOST_BUCKETS).cast("int"))
             .repartition(width, slot, part).drop("tasks")
             .write.mode("overwrite").partitionBy("bucket").parquet(path))


def read_messages_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read messages written by :func:`write_messages_to_folder`."""
    return spark.read.parquet(path).select("key", "value", "timestamp")
