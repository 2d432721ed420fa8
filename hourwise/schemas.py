"""Declared schemas of the tables the jobs read and write. Nothing is inferred."""

from pyspark.sql import types as T

# A message as retained by the topic (or exported to a folder of Parquet files).
MESSAGES = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("append_time", T.TimestampType()),
])

# One line of a CSV file landed in the landing folder.
LANDING_LINES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("value", T.StringType()),
    T.StructField("file_mtime", T.TimestampType()),
])

# A typed transaction: the three CSV fields of the wire format.
TRANSACTION = T.StructType([
    T.StructField("account_id", T.LongType()),
    T.StructField("amount", T.LongType()),
    T.StructField("transaction_time", T.TimestampNTZType()),
])

# One row of the report: the total of an account for one event-time hour.
REPORT = T.StructType([
    T.StructField("account_id", T.LongType()),
    T.StructField("log_ts", T.TimestampNTZType()),
    T.StructField("amount", T.LongType()),
])

# The stored report table: every row ever written, with the batch that wrote it.
REPORT_LOG = T.StructType(REPORT.fields + [
    T.StructField("run_id", T.LongType()),
    T.StructField("batch_id", T.LongType()),
])

# The report table's commit log.
REPORT_COMMITS = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("state", T.StringType()),
    T.StructField("committed_at", T.TimestampType()),
])

# The report stream's offsets per batch and topic partition.
OFFSET_LOG = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("end_offset", T.LongType()),
])

REPORT_KEYS = ("account_id", "log_ts")
