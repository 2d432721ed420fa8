"""The keyed report table: upserts by batch, merge-on-read snapshots and upkeep.

Layout below the table folder::

    log/run_id=R/batch_id=B/*.parquet       rows written by batch (R, B)
    commits/run_id=R/batch_id=B/*.parquet   its commit record (state, committed_at)

A writer run ``R`` numbers its micro-batches ``B`` from 0. A batch's files are
written first and its commit record after them, so readers that join the log
with completed commits see whole batches only. The current row of a key
``(account_id, log_ts)`` is the one of the greatest committed ``(R, B)``;
writing a batch therefore replaces (upserts) the keys it holds, and retrying a
batch rewrites identical files or is skipped once committed. Compaction writes
the current rows as run 0, batch 0 into a new folder, so any later batch of any
run still wins over it.

Folding compacts the table in place while it is written to::

    folded_rows/fold=N/*.parquet       one row per key, with the batch it came from
    folded_batches/fold=N/*.parquet    the batches it stands for, written last

Readers take the latest complete fold in place of these batches and layer all others on it.

A table may be opened over an existing read-only log and commit log (``base``);
new batches then go to the table's own folder and reads see both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hourwise import schemas
from hourwise.functions.timecols import hour_start
from hourwise.operators.sizing import stored
from hourwise.sources.tables import read_or_empty

KEYS = list(schemas.REPORT_KEYS)
BATCH = ["run_id", "batch_id"]
LOG = schemas.REPORT_LOG.names
FOLDED = T.StructType([*(schemas.REPORT_LOG[name] for name in BATCH), T.StructField("fold", T.LongType())])
COMPLETED = "completed"


class DuplicateKeyError(ValueError):
    """A batch holds a null key or the same key twice."""


class RunExistsError(RuntimeError):
    """A fresh writer run was started with a run id the table already holds."""


def completed_batches(commits: DataFrame) -> DataFrame:
    """(run_id, batch_id) of every batch with a completed commit."""
    return commits.where(F.col("state") == COMPLETED).select(*BATCH).distinct()


def latest_per_key(log: DataFrame) -> DataFrame:
    """Latest row per key by (run_id, batch_id) compared as a pair, run first.

    Retried batches repeat rows identically, so they count once. The amount is
    taken as it is; a later null replaces an earlier value. One shuffle on the
    key with a map-side partial ``max_by``; a key has at most one row per
    batch, so no key group grows with the data.
    """
    order = F.struct("run_id", "batch_id", F.col("amount").isNotNull(), "amount")
    return (log.groupBy(*KEYS)
               .agg(F.max_by("amount", order).alias("amount"))
               .select(*KEYS, "amount"))


def committed_snapshot(log: DataFrame, commits: DataFrame) -> DataFrame:
    """The table as a merge-on-read reader sees it: current committed row per key."""
    visible = log.join(completed_batches(commits), BATCH, "left_semi")
    return latest_per_key(visible)


def latest_written_snapshot(log: DataFrame) -> DataFrame:
    """Latest row per key over everything written, ignoring the commit log."""
    return latest_per_key(log)


def series(snapshot: DataFrame, account_id: int, start, end) -> DataFrame:
    """One account's hourly series in ``[start, end)``: log_ts and amount, nulls kept.

    The filter is on grouping keys, so Catalyst pushes it below the aggregate
    into the Parquet scan.
    """
    return (snapshot.where((F.col("account_id") == F.lit(account_id))
                           & (F.col("log_ts") >= F.lit(start).cast("timestamp_ntz"))
                           & (F.col("log_ts") < F.lit(end).cast("timestamp_ntz")))
                    .select("log_ts", "amount"))


def uncommitted_batches(log: DataFrame, commits: DataFrame) -> DataFrame:
    """Batches with rows in the log but no completed commit: size and distinct keys.

    Committed batches are removed first with a semi-join on the small commit
    log; distinct keys are counted in two aggregation steps, so a large batch
    is spread over many tasks.
    """
    pending = log.join(completed_batches(commits), BATCH, "left_anti")
    per_key = pending.groupBy(*BATCH, *KEYS).agg(F.count(F.lit(1)).alias("n"))
    sizes = per_key.groupBy(*BATCH).agg(F.sum("n").cast("bigint").alias("rows"),
                                        F.count(F.lit(1)).cast("bigint").alias("keys"))
    states = commits.groupBy(*BATCH).agg(F.max("state").alias("state"))
    return (sizes.join(states, BATCH, "left")
                 .select(*BATCH, "state", "rows", "keys"))


def validate_log(log: DataFrame) -> DataFrame:
    """Rows of the stored log that break a rule, with the rule in ``reason``.

    ``not_hour``: log_ts is not a whole UTC hour. ``conflict``: another row of
    the same batch and key has a different amount (two nulls are equal). One
    row per distinct offending row and reason; identical retried rows are not
    faults. Conflicts are found by comparing the least and greatest amount of each
    key, so no key's amounts are gathered in one place.
    """
    rows = log.select(*KEYS, "amount", *BATCH)
    conflicts = (rows.groupBy(*BATCH, *KEYS)
                     .agg(F.min("amount").alias("least"), F.max("amount").alias("greatest"),
                          F.max(F.col("amount").isNull()).alias("has_null"))
                     .where((F.col("least") != F.col("greatest"))
                            | (F.col("has_null") & F.col("least").isNotNull())))
    not_hour = rows.where(hour_start("log_ts") != F.col("log_ts"))
    return (not_hour.withColumn("reason", F.lit("not_hour"))
            .unionByName(rows.join(conflicts, [*BATCH, *KEYS], "left_semi")
                             .withColumn("reason", F.lit("conflict")))
            .distinct())


def run_snapshot_diff(log: DataFrame, commits: DataFrame, run_a: int, run_b: int) -> DataFrame:
    """Keys whose amounts differ between the own snapshots of two writer runs.

    A run's snapshot takes, per key, the row of its greatest completed batch.
    Two nulls are equal; null against a value differs. Keys in one run only
    are not listed. One shuffle on the key.
    """
    visible = (log.where(F.col("run_id").isin(run_a, run_b))
                  .join(completed_batches(commits), BATCH, "left_semi"))

    def pick(run: int):
        in_run = F.col("run_id") == F.lit(run)
        order = F.when(in_run, F.struct("batch_id", F.col("amount").isNotNull(), "amount"))
        return F.max_by(F.struct("amount"), order)

    both = (visible.groupBy(*KEYS)
                   .agg(pick(run_a).alias("a"), pick(run_b).alias("b")))
    return (both.where(F.col("a").isNotNull() & F.col("b").isNotNull()
                       & ~F.col("a.amount").eqNullSafe(F.col("b.amount")))
                .select(*KEYS, F.col("a.amount").alias("amount_a"),
                        F.col("b.amount").alias("amount_b")))


class ReportTable:
    """A keyed report table in ``path``, optionally layered over an existing log.

    ``base_log`` and ``base_commits`` hold rows and commits written elsewhere
    (for instance an older copy of the table); they are read, never changed.
    """

    def __init__(self, spark: SparkSession, path: str,
                 base_log: DataFrame | None = None, base_commits: DataFrame | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.base_log = base_log
        self.base_commits = base_commits

    @property
    def log_path(self) -> str:
        return f"{self.path}/log"

    @property
    def commits_path(self) -> str:
        return f"{self.path}/commits"

    def _own_log(self) -> DataFrame:
        return read_or_empty(self.spark, self.log_path, schemas.REPORT_LOG).select(LOG)

    def _latest_fold(self) -> tuple[int, DataFrame]:
        """Number of the latest complete fold (0 for none) and the batches in it."""
        folds = read_or_empty(self.spark, f"{self.path}/folded_batches", FOLDED)
        latest = folds.agg(F.max("fold")).first()[0] or 0
        return latest, folds.where(F.col("fold") == latest).select(*BATCH)

    def _folded_rows(self, fold: int) -> DataFrame:
        if not fold:
            return self.spark.createDataFrame([], schemas.REPORT_LOG)
        return self.spark.read.schema(schemas.REPORT_LOG).parquet(f"{self.path}/folded_rows/fold={fold}")

    def fold(self, until: str) -> None:
        """Keep one row per key of all batches committed by ``until``, a past time (UTC).

        The writer may go on meanwhile. Each kept row stays with its own batch, so a batch
        that is committed later, even one with a smaller number, takes its right place. Files
        of the folded batches are not read any more and may be removed once no reader uses them.
        """
        last, folded = self._latest_fold()
        at = F.lit(until).cast("timestamp")
        done = completed_batches(self.commits().where(F.col("committed_at") <= at)).union(folded).distinct()
        done = stored(done, "folded-batches")
        order = F.struct(*BATCH, F.col("amount").isNotNull(), "amount")
        rows = (self._folded_rows(last).unionByName(
                    self.log().join(folded, BATCH, "left_anti").join(done, BATCH, "left_semi"))
                .groupBy(*KEYS).agg(F.max_by(F.struct("amount", *BATCH), order).alias("row"))
                .select(*KEYS, "row.*"))
        (rows.select(LOG).repartitionByRange(*KEYS).sortWithinPartitions(*KEYS)
             .write.mode("overwrite").parquet(f"{self.path}/folded_rows/fold={last + 1}"))
        done.write.mode("overwrite").parquet(f"{self.path}/folded_batches/fold={last + 1}")

    def rows_in_use(self) -> DataFrame:
        """Rows that readers may need now or later, each once.

        These are the folded rows and those of all other batches but the failed ones.
        """
        fold, folded = self._latest_fold()
        failed = (self.commits().groupBy(*BATCH)
                  .agg(F.min(F.col("state") == "failed").alias("failed")).where("failed"))
        others = (self.log().join(folded, BATCH, "left_anti").join(failed, BATCH, "left_anti"))
        return self._folded_rows(fold).unionByName(others.distinct()).select(*KEYS, *BATCH, "amount")

    def _own_commits(self) -> DataFrame:
        return read_or_empty(self.spark, self.commits_path, schemas.REPORT_COMMITS).select(
            *[f.name for f in schemas.REPORT_COMMITS.fields])

    def log(self) -> DataFrame:
        """Every row ever written: account_id, log_ts, amount, run_id, batch_id."""
        own = self._own_log()
        if self.base_log is None:
            return own
        return self.base_log.select(*own.columns).unionByName(own)

    def commits(self) -> DataFrame:
        """The commit log: run_id, batch_id, state, committed_at."""
        own = self._own_commits()
        if self.base_commits is None:
            return own
        return self.base_commits.select(*own.columns).unionByName(own)

    def snapshot(self) -> DataFrame:
        """Current committed row per key.

        Commits are listed before the files they name, so a batch that finishes in
        between stays invisible as a whole. Each log is read with its own commits:
        a new commit never shows unrecorded rows of the stored table.
        """
        fold, folded = self._latest_fold()

        def visible(log: DataFrame, commits: DataFrame) -> DataFrame:
            done = completed_batches(commits)
            return log.select(LOG).join(
                done.join(folded, BATCH, "left_anti") if fold else done, BATCH, "left_semi")

        commits = self._own_commits()
        rows = visible(self._own_log(), commits)
        if self.base_log is not None and self.base_commits is not None:
            rows = rows.unionByName(visible(self.base_log, self.base_commits))
        return latest_per_key(rows.unionByName(self._folded_rows(fold)) if fold else rows)

    def next_run_id(self) -> int:
        """One more than the greatest run id in the commit log (1 for a new table)."""
        top = self.commits().agg(F.max("run_id")).collect()[0][0]
        return 1 if top is None else int(top) + 1

    def _base_has(self, frame: DataFrame | None, condition) -> bool:
        return frame is not None and frame.where(condition).limit(1).count() > 0

    def has_run(self, run_id: int) -> bool:
        """Whether this writer holds any row, or any log a commit, of ``run_id``.

        Reads only that run's folders, not the whole table. Rows of the stored table
        without a commit do not count; they stay invisible under any later run.
        """
        in_run = F.col("run_id") == run_id
        own = [read_or_empty(self.spark, f"{root}/run_id={run_id}", schema)
               for root, schema in ((self.commits_path, schemas.REPORT_COMMITS),
                                    (self.log_path, schemas.REPORT))]
        return (any(df.limit(1).count() > 0 for df in own)
                or self._base_has(self.base_commits, in_run))

    def is_committed(self, run_id: int, batch_id: int) -> bool:
        """Whether batch ``(run_id, batch_id)`` has a completed commit.

        Reads only that batch's commit record, so the check costs the same
        however many batches the table holds.
        """
        own = read_or_empty(self.spark, f"{self.commits_path}/run_id={run_id}/batch_id={batch_id}",
                            schemas.REPORT_COMMITS)
        done = F.col("state") == COMPLETED
        return (own.where(done).limit(1).count() > 0
                or self._base_has(self.base_commits,
                                  (F.col("run_id") == run_id) & (F.col("batch_id") == batch_id)
                                  & done))

    def batch_path(self, run_id: int, batch_id: int) -> str:
        return f"{self.log_path}/run_id={run_id}/batch_id={batch_id}"

    def write_batch(self, rows: DataFrame, run_id: int, batch_id: int, is_new: bool = False) -> int:
        """Upsert one batch of report rows as batch ``(run_id, batch_id)``.

        Files are written first and checked on the written copy: a null key or
        a key repeated within the batch refuses the batch (it stays
        uncommitted, so readers never see it). An empty batch is skipped. The
        commit record is written last. A batch already committed is not
        written again, so a retry changes nothing; a caller that knows the batch ``is_new``
        saves that look-up. Returns the rows committed by this call.
        """
        if not is_new and self.is_committed(run_id, batch_id):
            return 0
        target = self.batch_path(run_id, batch_id)
        (rows.select(*KEYS, "amount")
             .write.mode("overwrite").parquet(target))
        written = self.spark.read.schema(schemas.REPORT).parquet(target)
        stats = (written.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("n"))
                        .agg(F.coalesce(F.sum("n"), F.lit(0)).alias("rows"),
                             F.coalesce(F.max("n"), F.lit(0)).alias("most"),
                             F.count_if(F.col("account_id").isNull()
                                        | F.col("log_ts").isNull()).alias("null_keys"))
                        .collect()[0])
        if stats["null_keys"] or stats["most"] > 1:
            raise DuplicateKeyError(
                f"batch ({run_id}, {batch_id}) refused: {stats['null_keys']} null keys, "
                f"a key written {stats['most']} times")
        if stats["rows"] == 0:
            return 0
        self.commit(run_id, batch_id)
        return int(stats["rows"])

    def commit(self, run_id: int, batch_id: int, state: str = COMPLETED) -> None:
        """Record the commit of a batch whose files are written."""
        record = self.spark.range(1).select(
            F.lit(state).alias("state"), F.current_timestamp().alias("committed_at"))
        (record.coalesce(1).write.mode("overwrite")
               .parquet(f"{self.commits_path}/run_id={run_id}/batch_id={batch_id}"))

    def compact_to(self, path: str) -> "ReportTable":
        """Write the current rows into a new table at ``path`` as run 0, batch 0.

        Run it while the writer is stopped, or use ``fold``. The source table is not changed.
        Rows are range-partitioned on the key so each file covers a narrow key
        range and account lookups skip most files.
        """
        target = ReportTable(self.spark, path)
        (self.snapshot()
             .repartitionByRange("account_id", "log_ts")
             .sortWithinPartitions("account_id", "log_ts")
             .write.mode("overwrite").parquet(target.batch_path(0, 0)))
        target.commit(0, 0)
        return target
