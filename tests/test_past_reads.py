"""A topic that was read in many small batches, replayed in a few micro-batches."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from hourwise.operators.ingest import decode_messages
from hourwise.operators.keyed_table import ReportTable
from hourwise.operators.offsets import holdup
from hourwise.plans.streams import run_report
from hourwise.schemas import MESSAGES
from hourwise.session import scratch_dir
from hourwise.sources.tables import stream_table
from hourwise.streaming import report_job
from tests.builders import messages

T = dt.datetime(2000, 1, 1)
# Made-up messages: read, partition, minute of arrival, payload. Arrivals also fall along a partition.
SENT = [(0, 0, 1, "1,1,2000-01-01 01:00:00"), (0, 0, 5, "1,2,2000-01-01 02:00:05"),
        (1, 0, 6, "1,4,2000-01-01 01:30:00"), (1, 0, 2, None), (2, 1, 3, "2,8,2000-01-01 01:40:00"),
        (3, 1, 7, "2,16,2000-01-01 03:30:00"), (3, 0, 4, "3,32,2000-01-01 01:50:00"),
        (5, 0, 9, "3,64,2000-01-01 02:10:00"), (5, 1, 8, "junk"), (6, 1, 9, "1,128,2000-01-01 05:00:00"),
        (6, 0, 12, "1,256,2000-01-01 02:20:00"), (7, 1, 11, "2,512,2000-01-01 06:00:00")]


def replay(spark, steps, by_read=True):
    """Report, progress and messages when the reads of each step come at once."""
    rows = messages(spark, [s[3] for s in SENT], arrivals=[T + dt.timedelta(minutes=s[2]) for s in SENT])
    rows = [(*r.asDict().values(), s[0]) for r, s in zip(rows.collect(), SENT)]
    schema = spark.createDataFrame([], MESSAGES).withColumn("read_no", F.lit(0).cast("bigint")).schema
    sent = spark.createDataFrame(rows, schema).withColumn(
        "partition", F.element_at(F.array(*(F.lit(s[1]) for s in SENT)), (F.col("offset") - 99).cast("int")))
    folder, checkpoint = scratch_dir(spark, "t-topic"), scratch_dir(spark, "t-ckpt")
    table = ReportTable(spark, scratch_dir(spark, "t-report"))
    for n, reads in enumerate(steps):
        sent.where(F.col("read_no").isin(reads)).coalesce(1).write.parquet(f"{folder}/{n}")
        if not by_read and n < len(steps) - 1:
            continue
        decoded = decode_messages(stream_table(spark, folder, None, schema, 1), empty=True)
        run_report(spark, report_job.decoded_message_rows(decoded, "read_no"), table, 1, checkpoint,
                   partitions=[0, 1], progress_path=f"{checkpoint}-progress",
                   read_col="read_no" if by_read else None, last=n == len(steps) - 1)
    progress = spark.read.schema(report_job.PROGRESS).parquet(f"{checkpoint}-progress")
    report = {(r[0], r[1].hour): r[2] for r in table.snapshot().collect()}
    return report, progress, sent


def test_reads_that_come_at_once_count_as_if_each_were_a_micro_batch(spark):
    each, progress, _ = replay(spark, [[0], [1], [2], [3], [5], [6], [7]], by_read=False)
    wanted = sorted((r.arrived, sorted(r.read_to.items())) for r in progress.collect())
    found, progress, sent = replay(spark, [[0, 1, 2], [3, 5, 6, 7]])
    assert found == each and len(found) > 3
    assert sorted(r.batch_id for r in progress.collect()) == [0, 1, 2, 3, 5, 6, 7]
    assert sorted((r.arrived, sorted(r.read_to.items())) for r in progress.collect()) == wanted

    # Read 4 brought no messages but is listed.
    found = holdup(progress, spark.range(8).withColumnRenamed("id", "batch_id"),
                   sent.select(F.col("read_no").alias("batch_id"), "append_time"), [0, 1])
    want, seen = [], []
    for read in range(8):
        new = [s for s in SENT if s[0] == read]
        seen += new
        tops = [max((s[2] for s in seen if s[1] == p), default=None) for p in (0, 1)]
        mark = None if None in tops else min(tops)
        slowest = tops.index(None if mark is None else mark)
        want.append((read, len(new), None if mark is None else T + dt.timedelta(minutes=mark), slowest,
                     sum(mark is None or s[2] >= mark for s in seen)))
    assert [tuple(r) for r in found.orderBy("batch_id").collect()] == want


def test_reads_need_the_partitions(spark):
    with pytest.raises(ValueError):
        report_job.HourlyReportJob(table=None, checkpoint="none", run_id=1, read_col="read_no")
