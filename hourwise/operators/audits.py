"""Audits of the topic and the landing folder: resends, key mismatches, offset
holes, clock disagreement and files landed twice."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourwise.functions.keys import key_to_account
from hourwise.functions.timecols import epoch_millis
from hourwise.operators.sizing import small_side
from hourwise.sources.messages import payload_text

OFFSET_BLOCK = 1 << 20


def duplicate_resends(messages: DataFrame) -> DataFrame:
    """Groups of two or more messages with the same key account, payload bytes and timestamp.

    Every copy is counted by the report; this only makes them visible.
    Candidates are found first by grouping on two 64-bit hashes of the
    payload, so the first shuffle carries a few dozen bytes per message
    instead of payloads of up to 20 KB. Only messages of candidate groups
    are then grouped on the payload itself, which keeps the result exact
    even if two payloads ever shared both hashes.
    """
    keyed = (messages.where(F.col("value").isNotNull())
                     .withColumn("key_account", key_to_account("key"))
                     .withColumn("h1", F.xxhash64("value"))
                     .withColumn("h2", F.xxhash64(F.lit("payload"), "value")))
    sig = ["key_account", "timestamp", "h1", "h2"]
    candidates = small_side(keyed.groupBy(*sig).agg(F.count(F.lit(1)).alias("n"))
                                 .where(F.col("n") >= 2).select(*sig))
    same = [F.col(f"m.{c}").eqNullSafe(F.col(f"c.{c}")) for c in sig]
    return (keyed.alias("m").join(candidates.alias("c"), same, "left_semi")
                 .groupBy("key_account", "value", "timestamp")
                    .agg(F.count(F.lit(1)).alias("copies"),
                         F.min("append_time").alias("first_append"),
                         F.max("append_time").alias("last_append"))
                    .where(F.col("copies") >= 2)
                    .select("key_account", payload_text("value").alias("value"), "timestamp",
                            "copies", "first_append", "last_append"))


def key_mismatches(decoded_valid: DataFrame) -> DataFrame:
    """Valid rows whose 8-byte key names another account than the payload."""
    return (decoded_valid.withColumn("key_account", key_to_account("key"))
                         .where(F.col("key_account").isNotNull()
                                & (F.col("key_account") != F.col("account_id")))
                         .select("partition", "offset", "key_account", "account_id"))


def offset_gaps(messages: DataFrame, block: int = OFFSET_BLOCK) -> DataFrame:
    """Holes between consecutive retained offsets of each partition.

    Offsets are cut into blocks of ``block`` consecutive values. Holes inside
    a block come from a window over (partition, block); holes that span block
    edges come from the small per-block table of least and greatest offsets.
    A partition holding most of the topic is thereby spread over many tasks.
    """
    keyed = messages.select("partition", "offset",
                            F.floor(F.col("offset") / F.lit(block)).alias("block"))
    inside = Window.partitionBy("partition", "block").orderBy("offset")
    within = (keyed.withColumn("next", F.lead("offset").over(inside))
                   .where(F.col("next") > F.col("offset") + 1)
                   .select("partition", (F.col("offset") + 1).alias("first_missing"),
                           (F.col("next") - F.col("offset") - 1).alias("missing")))
    edges = keyed.groupBy("partition", "block").agg(F.min("offset").alias("lo"),
                                                    F.max("offset").alias("hi"))
    following = Window.partitionBy("partition").orderBy("block")
    across = (edges.withColumn("next", F.lead("lo").over(following))
                   .where(F.col("next") > F.col("hi") + 1)
                   .select("partition", (F.col("hi") + 1).alias("first_missing"),
                           (F.col("next") - F.col("hi") - 1).alias("missing")))
    return within.unionByName(across)


def event_time_disagreements(decoded_valid: DataFrame, tolerance_ms: int = 1000) -> DataFrame:
    """Valid rows whose message timestamp and payload time differ by more than the tolerance."""
    diff = epoch_millis("timestamp") - epoch_millis("transaction_time")
    return (decoded_valid.withColumn("diff_ms", diff)
                         .where(F.abs("diff_ms") > tolerance_ms)
                         .select("partition", "offset", "transaction_time",
                                 F.col("timestamp").alias("message_time"), "diff_ms"))


def relanded_files(lines: DataFrame) -> DataFrame:
    """Files whose ordered lines repeat an earlier file's, exactly.

    Each file gets an order-sensitive 128-bit fingerprint: two independent
    64-bit hashes of (line_no, value) summed over its lines, with its line
    count. Sums are computed by partial aggregation, so no file's lines are
    ever gathered in one place. Within a fingerprint group the original is the
    file with the least (file_mtime, path); each other file is then compared
    line by line with its original only (never all pairs), and a mismatch,
    which would mean a hash collision, fails the job rather than report a
    wrong pair.
    """
    h1 = F.xxhash64(F.col("line_no"), F.col("value")).cast("decimal(38,0)")
    h2 = F.xxhash64(F.col("value"), F.col("line_no"), F.lit("second")).cast("decimal(38,0)")
    files = (lines.groupBy("path")
                  .agg(F.count(F.lit(1)).alias("lines"), F.sum(h1).alias("f1"),
                       F.sum(h2).alias("f2"), F.min("file_mtime").alias("file_mtime")))
    group = Window.partitionBy("lines", "f1", "f2").orderBy("file_mtime", "path")
    ranked = files.withColumn("original_path", F.first("path").over(group))
    # Derived once; broadcast after a size check, so no line is shuffled by its path alone.
    copies = small_side(ranked.where(F.col("path") != F.col("original_path")).select(
        "path", "original_path", "lines"))
    # Only lines of the files involved take part in the line-by-line check.
    mine = lines.select("path", "line_no", F.col("value").alias("v"))
    theirs = (lines.join(copies.select(F.col("original_path").alias("path")), "path", "left_semi")
                   .select(F.col("path").alias("original_path"), "line_no",
                           F.col("value").alias("ov")))
    compared = (mine.join(copies, "path")
                      .join(theirs, ["original_path", "line_no"], "left")
                      .groupBy("path", "original_path", "lines")
                      .agg(F.count_if(~F.col("v").eqNullSafe(F.col("ov"))).alias("differ")))
    checked = compared.withColumn(
        "check", F.when(F.col("differ") > 0,
                        F.raise_error(F.concat(F.lit("fingerprint collision between "),
                                               F.col("path"), F.lit(" and "),
                                               F.col("original_path")))))
    return (checked.where(F.col("check").isNull())
                   .select("path", "original_path", F.col("lines").cast("bigint").alias("lines")))


def resume_offsets(offset_log: DataFrame, commits: DataFrame) -> DataFrame:
    """Per topic partition, the offset after the last run's greatest completed batch.

    A partition without a row here resumes from its least retained offset. The result
    has one row per partition and is broadcast after its size is checked, so the topic
    is never shuffled by partition.
    """
    last_run = offset_log.agg(F.max("run_id").alias("run_id"))
    done = (commits.where(F.col("state") == "completed")
                   .join(last_run, "run_id")
                   .groupBy("run_id")
                   .agg(F.max("batch_id").alias("batch_id")))
    return small_side(offset_log.join(done, ["run_id", "batch_id"])
                                .groupBy("partition").agg(F.max("end_offset").alias("end_offset")))


def resume_backlog(offset_log: DataFrame, commits: DataFrame, messages: DataFrame) -> DataFrame:
    """Messages a restarted report job reads again: offset at or above the resume offset."""
    return (messages.join(resume_offsets(offset_log, commits), "partition", "left")
                    .where(F.col("end_offset").isNull() | (F.col("offset") >= F.col("end_offset")))
                    .select("partition", "offset", "append_time"))


def consumer_lag(offset_log: DataFrame, commits: DataFrame, messages: DataFrame) -> DataFrame:
    """Per partition: resume offset, end of the retained log and retained messages behind."""
    behind = F.col("end_offset").isNull() | (F.col("offset") >= F.col("end_offset"))
    return (messages.join(resume_offsets(offset_log, commits), "partition", "left")
                    .groupBy("partition")
                    .agg(F.coalesce(F.max("end_offset"), F.min("offset")).alias("resume_offset"),
                         (F.max("offset") + 1).alias("latest_offset"),
                         F.count_if(behind).cast("bigint").alias("lag")))
