"""The continuous hourly report job.

Reads the transaction topic (or a landing folder) from the start, decodes CSV
strictly, sums amounts per account and event-time hour under a 5-second
watermark, and upserts each closed hour into the keyed report table, one
commit per micro-batch. Spark's checkpoint keeps the source offsets; the job
keeps the open hourly sums, the rows that still wait and the marks of its
progress in the same checkpoint folder.

Why ``foreachBatch`` and not ``withWatermark``: Spark moves its watermark only
between micro-batches, so a row arriving inside a batch after a row that
closed its hour would still be counted. The job's rule is per arrival: a row
is dropped when any row that arrived strictly before it has pushed the
watermark past its hour. Each micro-batch evaluates that rule exactly with
joins and aggregates (:mod:`hourwise.operators.watermark`).

Several partitions: a micro-batch may read one partition further than
another, so its rows are not yet all that arrived up to the latest of them. With
``partitions`` given, the job notes how far each one has been read and counts a
row only once every partition has been read past its arrival. Until then the row
waits. The report then does not depend on how arrivals are cut into batches,
on the trigger interval, or on where the job was restarted. :func:`settle`
counts the waiting rows once nothing more is to come.

Replaying past reads: a topic may have been read in very many small batches. With
``read_col`` a micro-batch holds any number of such reads, each of them whole and later ones in
later micro-batches. Rows are let go, counted and dropped as if each read had been
a micro-batch of its own, and progress is recorded for each, so the number of
micro-batches need not follow the number of reads.

Exactly-once: each batch reads the state of the one before it and writes the
next; report files are committed after they are written and a committed batch
is never rewritten. When Spark re-runs a batch after a failure it gets the same
offsets, recomputes the same rows and overwrites the same files, so nothing is
lost or counted twice. Open sums and waiting rows are logs of changes
(:mod:`hourwise.streaming.levels`), so what a batch writes follows its own size.
"""

from __future__ import annotations

import argparse
import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from hourwise.operators.ingest import MalformedInputError
from hourwise.operators.keyed_table import ReportTable, RunExistsError
from hourwise.operators.offsets import read_marks, with_release
from hourwise.operators.sizing import small_side, stored
from hourwise.operators.watermark import DELAY_SECONDS, hour_closures, mark_late
from hourwise.operators.windows import wide_total
from hourwise.session import configure
from hourwise.sources.messages import payload_text
from hourwise.sources.tables import read_or_empty
from hourwise.streaming.levels import MergedLog

# The marks of the last few batches are kept, in turn, in this many folders.
MARK_SLOTS = 4
SMALL_BATCH = 100_000      # rows

# Sums are wider than 64 bits until their hour closes: only a final sum must fit.
OPEN_SUMS = T.StructType([T.StructField("account_id", T.LongType()),
                          T.StructField("log_ts", T.TimestampNTZType()),
                          T.StructField("amount", T.DecimalType(38, 0))])
WAITING = T.StructType([T.StructField("account_id", T.LongType()),
                        T.StructField("amount", T.LongType()),
                        T.StructField("transaction_time", T.TimestampNTZType()),
                        T.StructField("arrival", T.LongType())])
MARKS = T.StructType([T.StructField("version", T.LongType()),
                      T.StructField("batch_id", T.LongType()),
                      T.StructField("top", T.TimestampNTZType()),
                      T.StructField("top_before_last", T.TimestampNTZType()),
                      T.StructField("last_arrival", T.LongType()),
                      T.StructField("read_to", T.MapType(T.IntegerType(), T.LongType()))])
PROGRESS = T.StructType([T.StructField("batch_id", T.LongType()),
                         T.StructField("arrived", T.LongType()),
                         T.StructField("read_to", T.MapType(T.IntegerType(), T.LongType()))])


def _newer(a, b):
    return b if a is None else a if b is None else max(a, b)


@dataclass(frozen=True)
class Marks:
    """How far the job is after ``version`` batches.

    ``top`` is the greatest event time counted or dropped so far, ``last_arrival`` the latest
    arrival among those rows and ``top_before_last`` the greatest event time that arrived
    strictly before it. ``read_to`` has the latest arrival read from each partition.
    """

    version: int = 0
    batch_id: int = -1
    top: dt.datetime | None = None
    top_before_last: dt.datetime | None = None
    last_arrival: int | None = None
    read_to: dict[int, int] = field(default_factory=dict)

    def low(self, partitions: list[int]) -> int | None:
        """The arrival up to which every partition has been read; null while one is unread."""
        reads = [self.read_to.get(p) for p in partitions]
        return None if None in reads or not reads else min(reads)

    def edge(self, delay: dt.timedelta) -> dt.datetime | None:
        """Hours that start before this one's hour has begun are closed: their end is its start."""
        return None if self.top is None else (self.top - delay).replace(
            minute=0, second=0, microsecond=0)

    def kept_from(self, delay: dt.timedelta) -> dt.datetime | None:
        """Sums of hours from here on are kept: more rows of the last arrival may still add to them."""
        return replace(self, top=self.top_before_last).edge(delay)


def _time(value: dt.datetime | None):
    return F.lit(None if value is None else value.isoformat(sep=" ")).cast("timestamp_ntz")


def _arrival_number(rows: DataFrame, arrival_col: str):
    """The arrival key as a long (microseconds for times)."""
    if isinstance(rows.schema[arrival_col].dataType, (T.TimestampType, T.TimestampNTZType)):
        return F.unix_micros(F.col(arrival_col).cast("timestamp"))
    return F.col(arrival_col).cast("long")


@dataclass
class HourlyReportJob:
    """One writer run of the report, driven by ``foreachBatch``.

    Input rows carry ``account_id``, ``amount``, ``transaction_time`` (zone-less,
    ms), the arrival key named by ``arrival_col`` and ``reason`` (null when the
    row is valid). Malformed rows go to ``quarantine_path`` (one folder per
    batch) or, with ``strict``, fail the batch. Rows without a time and a reason are
    messages without a payload; they only show how far a partition has been read.

    ``partitions`` lists the partitions of the topic, named by ``partition`` in the rows. Without
    it, later batches must hold later arrivals. With ``progress_path`` each batch also
    records how many rows it read and how far each partition is. ``prepare`` turns a batch as
    read into such rows, where that takes more than a stream can do. ``read_col`` names the
    number of the past read that a row belongs to; it needs ``partitions``.
    """

    table: ReportTable
    checkpoint: str
    run_id: int
    arrival_col: str = "append_time"
    delay_seconds: int = DELAY_SECONDS
    quarantine_path: str | None = None
    quarantine_cols: tuple[str, ...] = ("partition", "offset", "value", "reason")
    strict: bool = False
    partitions: list[int] | None = None
    progress_path: str | None = None
    prepare: Callable[[DataFrame], DataFrame] | None = None
    read_col: str | None = None

    def __post_init__(self):
        if self.read_col is not None and self.partitions is None:
            raise ValueError("read_col needs partitions")
        root = self.checkpoint.rstrip("/")
        self.marks_path = f"{root}/report_marks"
        self.sums = MergedLog(f"{root}/open_sums", OPEN_SUMS)
        self.waiting = MergedLog(f"{root}/waiting_rows", WAITING)
        self.delay = dt.timedelta(seconds=self.delay_seconds)
        self.saved: Marks | None = None        # the state this object itself wrote last

    # -- state ---------------------------------------------------------------
    def marks(self, spark: SparkSession, before: int | None = None) -> Marks:
        """The marks of the latest state, or of that before batch ``before``."""
        if self.saved is not None and before == self.saved.batch_id + 1:
            return self.saved
        rows = read_or_empty(spark, self.marks_path, MARKS).select(MARKS.names).collect()
        known = [Marks(**row.asDict()) for row in rows if before is None or row["batch_id"] < before]
        latest = max(known, key=lambda m: m.version, default=Marks())
        if before is not None and latest.batch_id != before - 1:
            raise RuntimeError(f"state of batch {before - 1} is missing below {self.checkpoint}")
        return latest

    def _save_marks(self, spark: SparkSession, marks: Marks) -> None:
        row = tuple(getattr(marks, name) for name in MARKS.names)
        (spark.createDataFrame([row], MARKS).coalesce(1).write.mode("overwrite")
              .parquet(f"{self.marks_path}/slot={marks.version % MARK_SLOTS}"))
        self.saved = marks

    @staticmethod
    def _sums_from(rows: DataFrame, edge: dt.datetime | None) -> DataFrame:
        """Summed-up rows of the hours from ``edge`` on."""
        later = F.lit(True) if edge is None else F.col("log_ts") >= _time(edge)
        return rows.where(later).groupBy("account_id", "log_ts").agg(wide_total("amount").alias("amount"))

    def open_state(self, spark: SparkSession) -> DataFrame:
        """Open hourly sums of the latest saved batch (empty before the first batch)."""
        marks = self.marks(spark)
        return self._sums_from(self.sums.read(spark, marks.version), marks.edge(self.delay)).select(
            "account_id", "log_ts", F.col("amount").cast("bigint").alias("amount"))

    # -- one micro-batch -----------------------------------------------------
    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        configure(spark)
        batch = (self.prepare(batch) if self.prepare else batch).persist()
        try:
            self._set_aside(batch, int(batch_id))
            prior = self.marks(spark, before=int(batch_id))
            rows = batch.withColumn("arrival", _arrival_number(batch, self.arrival_col))
            marks = replace(prior, version=prior.version + 1, batch_id=int(batch_id))
            reads = None
            if self.read_col is not None:
                rows = rows.withColumn("read", F.col(self.read_col))
                marks, reads = self._read_by_read(rows, marks)
            elif self.partitions is not None or self.progress_path:
                marks = self._read_further(spark, rows, marks)
            rows = rows.where(F.col("reason").isNull() & F.col("transaction_time").isNotNull()).select(
                *WAITING.names, *(["read"] if reads is not None else []))
            if self.partitions is not None:
                rows = self._release(spark, rows, prior, marks, reads)
            self._count(spark, rows, prior, marks)
        finally:
            batch.unpersist()

    def settle(self, spark: SparkSession) -> None:
        """Count all waiting rows. Call it when the query has stopped and nothing more is to come.

        If the job is resumed all the same, rows read then arrive after those counted here.
        """
        configure(spark)
        prior = self.marks(spark)
        low = prior.low(self.partitions or [])
        rows = self.waiting.read(spark, prior.version)
        rows = rows if low is None else rows.where(F.col("arrival") >= low)
        last = rows.agg(F.max("arrival")).first()[0]
        if last is not None:
            marks = replace(prior, version=prior.version + 1,
                            read_to=dict.fromkeys(self.partitions, last + 1))
            self.waiting.append(marks.version, rows.limit(0), lambda all_rows: all_rows.limit(0))
            self._count(spark, rows, prior, marks)

    def _set_aside(self, batch: DataFrame, batch_id: int) -> None:
        malformed = batch.where(F.col("reason").isNotNull())
        if self.strict and malformed.limit(1).count() > 0:
            raise MalformedInputError(
                f"batch {batch_id}: malformed input, e.g. {malformed.limit(1).collect()[0]}")
        if self.quarantine_path:
            (malformed.select(*self.quarantine_cols)
                      .write.mode("overwrite")
                      .parquet(f"{self.quarantine_path}/run_id={self.run_id}/batch_id={batch_id}"))

    def _read_further(self, spark: SparkSession, rows: DataFrame, marks: Marks) -> Marks:
        """Marks with the latest arrival of each partition in the batch; one row each is collected."""
        found = rows.groupBy("partition").agg(F.max("arrival"), F.count(F.lit(1))).collect()
        read_to = dict(marks.read_to)
        for partition, latest, _ in found:
            read_to[partition] = _newer(read_to.get(partition), latest)
        if self.progress_path:
            (spark.createDataFrame([(marks.batch_id, sum(n for *_, n in found), read_to)], PROGRESS)
                  .coalesce(1).write.mode("overwrite").parquet(f"{self.progress_path}/of={marks.batch_id}"))
        return replace(marks, read_to=read_to)

    def _read_by_read(self, rows: DataFrame, marks: Marks) -> tuple[Marks, DataFrame]:
        """Marks after the last read of the batch, and how far the partitions were after each."""
        reads = stored(read_marks(rows, {p: marks.read_to.get(p) for p in self.partitions}), "read-marks")
        if self.progress_path:
            (reads.select(F.col("read").alias("batch_id"), "arrived", "read_to")
                  .coalesce(1).write.mode("overwrite").parquet(f"{self.progress_path}/of={marks.batch_id}"))
        last = reads.agg(F.max_by("read_to", "read")).first()[0]
        return replace(marks, read_to=marks.read_to if last is None else last), reads

    def _release(self, spark: SparkSession, rows: DataFrame, prior: Marks, marks: Marks,
                 reads: DataFrame | None = None) -> DataFrame:
        """Store the rows that must wait; return those, new or stored, that need not any more.

        With ``reads``, their ``turn`` tells at which read each is let go, and its arrival.
        """
        before, low = prior.low(self.partitions), marks.low(self.partitions)
        arrived = F.lit(False) if low is None else F.col("arrival") < F.lit(low)
        # What was let go earlier lies below the mark of that time.
        held = self.waiting.read(spark, prior.version)
        held = held if before is None else held.where(F.col("arrival") >= before)
        self.waiting.append(marks.version, rows.where(~arrived), lambda all_rows: all_rows.where(~arrived))
        free = rows.where(arrived).unionByName(held.where(arrived), allowMissingColumns=True)
        if reads is None:
            return free
        return with_release(free, reads).select(*WAITING.names, F.struct("release", "arrival").alias("turn"))

    def _count(self, spark: SparkSession, rows: DataFrame, prior: Marks, marks: Marks) -> None:
        """Add ``rows`` to the open sums, write the hours that close, and save the state."""
        rows = rows.persist()
        try:
            n, top, first, last = rows.agg(F.count(F.lit(1)), F.max("transaction_time"),
                                           F.min("arrival"), F.max("arrival")).first()
            together = n > 0 and prior.last_arrival is not None and first <= prior.last_arrival
            if n:
                marks = self._advance(rows, marks, top, last)
            order = "turn" if "turn" in rows.columns else "arrival"
            closures = hour_closures(rows, arrival_col=order, delay_seconds=self.delay_seconds)
            # There are at most as many hours as rows; only a large batch needs them counted.
            closures = F.broadcast(closures) if n <= SMALL_BATCH else small_side(closures)
            marked = mark_late(rows, closures, arrival_col=order)
            late = F.col("late")
            if prior.last_arrival is not None:
                # Earlier rows arrived before these, except for those that share the latest arrival.
                closed = F.when(F.col("arrival") == prior.last_arrival, _time(
                    prior.kept_from(self.delay))).otherwise(_time(prior.edge(self.delay)))
                late = late | F.coalesce(F.col("log_ts") < closed, F.lit(False))
            sums = (marked.where(~late).groupBy("account_id", "log_ts")
                          .agg(wide_total("amount").alias("amount")).persist())
            before, edge = prior.edge(self.delay), marks.edge(self.delay)
            if edge is not None and (edge != before or together):
                # Only the first batch after a start can have been committed before.
                self.table.write_batch(self._closing(spark, sums, prior, edge), self.run_id,
                                       marks.version - 1, is_new=prior is self.saved)
            kept = marks.kept_from(self.delay)
            self.sums.append(marks.version, self._sums_from(sums, kept),
                             lambda all_rows: self._sums_from(all_rows, kept))
            sums.unpersist()
            self._save_marks(spark, marks)
        finally:
            rows.unpersist()

    def _advance(self, rows: DataFrame, marks: Marks, top: dt.datetime, last: int) -> Marks:
        """The marks with ``rows`` added; ``top`` and ``last`` are their latest times."""
        last = _newer(marks.last_arrival, last)
        if self.partitions is not None:
            # Rows that arrive together are let go together: none can follow.
            before = _newer(marks.top, top)
        else:
            before = _newer(marks.top_before_last if marks.last_arrival == last else marks.top,
                            rows.where(F.col("arrival") < last).agg(F.max("transaction_time")).first()[0])
        return replace(marks, top=_newer(marks.top, top), last_arrival=last, top_before_last=before)

    def _closing(self, spark: SparkSession, sums: DataFrame, prior: Marks, edge: dt.datetime) -> DataFrame:
        """Totals of the hours before ``edge`` that were open before, or that ``sums`` still adds to."""
        before, kept = prior.edge(self.delay), prior.kept_from(self.delay)
        known = self.sums.read(spark, prior.version)
        known = known if kept is None else known.where(F.col("log_ts") >= _time(kept))
        new = F.lit(True) if before is None else F.col("added") | (F.col("log_ts") >= _time(before))
        return (known.withColumn("added", F.lit(False))
                .unionByName(sums.withColumn("added", F.lit(True)))
                .where(F.col("log_ts") < _time(edge)).groupBy("account_id", "log_ts")
                .agg(wide_total("amount").cast("bigint").alias("amount"), F.max("added").alias("added"))
                .where(new).drop("added"))


def checkpoint_started(spark: SparkSession, checkpoint: str) -> bool:
    """Whether a streaming query has already run on ``checkpoint``."""
    try:
        return spark.read.text(f"{checkpoint.rstrip('/')}/metadata").limit(1).count() > 0
    except Exception:
        return False


def decoded_message_rows(decoded: DataFrame, *more: str) -> DataFrame:
    """Columns the job needs from decoded messages (see ``decode_messages``), and ``more``.

    The payload is kept (as text) only for malformed messages, which go to the
    quarantine; valid rows travel with their typed fields alone.
    """
    return decoded.select("partition", "offset",
                          F.when(F.col("reason").isNotNull(),
                                 payload_text("value")).alias("value"),
                          "account_id", "amount", "transaction_time", "reason", "append_time", *more)


def start(rows: DataFrame, table: ReportTable, checkpoint: str, run_id: int,
          arrival_col: str = "append_time", available_now: bool = False,
          interval: str = "1 second", quarantine_path: str | None = None,
          quarantine_cols: tuple[str, ...] = ("partition", "offset", "value", "reason"),
          strict: bool = False, query_name: str | None = None,
          partitions: list[int] | None = None,
          progress_path: str | None = None,
          prepare: Callable[[DataFrame], DataFrame] | None = None,
          read_col: str | None = None) -> StreamingQuery:
    """Start a writer run of the report over the streaming ``rows``.

    A fresh checkpoint starts a new run and is refused if ``run_id`` already
    has rows or commits in the table; an existing checkpoint resumes its run
    (offsets, open sums and batch ids continue). ``available_now`` drains what
    is there and stops; otherwise a batch runs every ``interval``. A topic of several
    partitions needs ``partitions``, the list of their numbers.
    """
    spark = rows.sparkSession
    configure(spark)
    if not checkpoint_started(spark, checkpoint) and table.has_run(run_id):
        raise RunExistsError(f"run {run_id} already exists in {table.path}; "
                             "a fresh checkpoint needs a new run id")
    job = HourlyReportJob(table=table, checkpoint=checkpoint, run_id=run_id,
                          arrival_col=arrival_col, quarantine_path=quarantine_path,
                          quarantine_cols=quarantine_cols, strict=strict,
                          partitions=partitions, progress_path=progress_path,
                          prepare=prepare, read_col=read_col)
    writer = (rows.writeStream.foreachBatch(job.process)
                  .option("checkpointLocation", checkpoint))
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=interval)
    return writer.start()


def drain(query: StreamingQuery, timeout_seconds: float | None = None) -> None:
    """Wait for an ``availableNow`` query to finish; raise if it fails.

    A backlog takes as long as it takes; only a caller's own limit stops it.
    """
    if timeout_seconds is None:
        query.awaitTermination()
    elif not query.awaitTermination(timeout_seconds):
        query.stop()
        raise TimeoutError(f"stream {query.name or query.id} did not drain in {timeout_seconds}s")
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def main(argv: list[str] | None = None) -> None:
    """Command-line entry point of the report job.

    Example::

        spark-submit --py-files hourwise.zip hourwise/streaming/report_job.py \\
            --bootstrap broker:9092 --table /shared/reports \\
            --checkpoint /shared/ckpt/report --run-id 1 --checkpointing
    """
    parser = argparse.ArgumentParser(description="Hourly per-account transaction report")
    src = parser.add_mutually_exclusive_group(required=True)
    src.add_argument("--bootstrap", help="Kafka bootstrap servers")
    src.add_argument("--messages-folder", help="folder of message Parquet files")
    parser.add_argument("--messages-table", default=None,
                        help="read only <name>.parquet in the messages folder")
    parser.add_argument("--topic", default="transactions")
    parser.add_argument("--partitions", type=int, default=1, help="partitions of the topic")
    parser.add_argument("--table", required=True, help="report table folder")
    parser.add_argument("--checkpoint", required=True)
    parser.add_argument("--run-id", type=int, required=True)
    parser.add_argument("--checkpointing", action="store_true",
                        help="checkpoint offsets and open sums every second")
    parser.add_argument("--available-now", action="store_true", help="drain and stop")
    parser.add_argument("--quarantine", help="folder for malformed messages")
    parser.add_argument("--strict", action="store_true", help="fail on any malformed message")
    args = parser.parse_args(argv)

    from hourwise.operators.ingest import decode_messages
    from hourwise.sources.messages import folder_stream, kafka_stream

    spark = configure(SparkSession.builder.appName("hourly-report").getOrCreate())
    raw = (kafka_stream(spark, args.bootstrap, args.topic) if args.bootstrap
           else folder_stream(spark, args.messages_folder, args.messages_table))
    rows = decoded_message_rows(decode_messages(raw, empty=True))
    query = start(rows, ReportTable(spark, args.table), args.checkpoint, args.run_id,
                  available_now=args.available_now,
                  interval="1 second" if args.checkpointing else "0 seconds",
                  quarantine_path=args.quarantine, strict=args.strict,
                  partitions=list(range(args.partitions)))
    query.awaitTermination()


if __name__ == "__main__":
    main()
