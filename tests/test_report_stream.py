"""The streaming report job: late data, restarts on every step, run ids, strict mode."""

import datetime as dt

import pytest
from pyspark.sql.types import IntegerType, StructField, StructType

from hourwise.operators.ingest import MalformedInputError
from hourwise.operators.keyed_table import ReportTable, RunExistsError
from hourwise.plans.streams import run_report, topic_rows
from hourwise.session import scratch_dir
from hourwise.schemas import MESSAGES
from hourwise.streaming import native, report_job
from hourwise.streaming.levels import MergedLog
from tests.builders import messages

T_INT = StructType([StructField("n", IntegerType())])
T = dt.datetime(2000, 1, 1)

# Scripted arrivals, one file per step; each step is also a restart.
STEPS = [
    ["1,10,2000-01-01 01:00:00", "1,20,2000-01-01 01:59:59.999", "2,5,2000-01-01 01:30:00"],
    ["1,1,2000-01-01 02:00:04.998"],
    ["1,7,2000-01-01 01:10:00"],
    ["2,2,2000-01-01 02:00:04.999"],
    ["2,3,2000-01-01 02:00:05"],
    ["1,100,2000-01-01 01:20:00"],
    ["1,1000,2000-01-01 01:25:00"],
    ["3,9,2000-01-01 03:00:05"],
]


def snapshot(table):
    return {(r[0], r[1].hour): r[2] for r in table.snapshot().collect()}


def stage(spark, folder, step, payloads, bad=()):
    arrival = T + dt.timedelta(minutes=step)
    df = messages(spark, list(payloads) + list(bad), arrivals=[arrival] * (len(payloads) + len(bad)))
    df.write.parquet(f"{folder}/step={step:02d}")


def test_scripted_steps_with_a_restart_after_each(spark):
    topic = scratch_dir(spark, "t-topic")
    table = ReportTable(spark, scratch_dir(spark, "t-report"))
    checkpoint = scratch_dir(spark, "t-ckpt")
    seen = []
    for step, payloads in enumerate(STEPS):
        stage(spark, topic, step, payloads, bad=["1, 2, 2000-01-01 01:00:00"] if step == 2 else ())
        job = run_report(spark, topic_rows(spark, topic, name=None), table, 1, checkpoint)
        seen.append(snapshot(table))
    assert seen[3] == {}
    assert seen[4] == {(1, 1): 37, (2, 1): 5}
    assert seen[6] == {(1, 1): 37, (2, 1): 5}
    assert seen[7] == {(1, 1): 37, (2, 1): 5, (1, 2): 1, (2, 2): 5}
    open_hours = {(r[0], r[1].hour): r[2] for r in job.open_state(spark).collect()}
    assert open_hours == {(3, 3): 9}
    assert spark.read.parquet(f"{checkpoint}-quarantine").count() == 1
    batches = sorted(r["batch_id"] for r in table.commits().collect())
    assert batches == sorted(set(batches)) and len(batches) == 2


def test_fresh_checkpoint_needs_a_new_run_id(spark):
    topic = scratch_dir(spark, "t-topic")
    stage(spark, topic, 0, ["1,1,2000-01-01 01:00:00", "1,1,2000-01-01 03:00:00"])
    table = ReportTable(spark, scratch_dir(spark, "t-report"))
    run_report(spark, topic_rows(spark, topic, name=None), table, 1, scratch_dir(spark, "t-ckpt"))
    with pytest.raises(RunExistsError):
        report_job.start(topic_rows(spark, topic, name=None), table,
                         scratch_dir(spark, "t-ckpt"), 1, available_now=True)
    run_report(spark, topic_rows(spark, topic, name=None), table, 2, scratch_dir(spark, "t-ckpt"))
    assert snapshot(table) == {(1, 1): 1}


def test_strict_mode_fails_on_a_malformed_payload(spark):
    topic = scratch_dir(spark, "t-topic")
    stage(spark, topic, 0, ["1,1,2000-01-01 01:00:00"], bad=["junk"])
    table = ReportTable(spark, scratch_dir(spark, "t-report"))
    query = report_job.start(topic_rows(spark, topic, name=None), table,
                             scratch_dir(spark, "t-ckpt"), 1, available_now=True, strict=True)
    with pytest.raises(Exception) as err:
        report_job.drain(query, 300)
    assert "malformed" in str(err.value).lower() or isinstance(err.value, MalformedInputError)


@pytest.mark.parametrize("use_sql", [False, True])
def test_native_watermark_stream_drops_rows_of_closed_hours(spark, use_sql):
    topic = scratch_dir(spark, "t-topic")
    table = ReportTable(spark, scratch_dir(spark, "t-report"))
    checkpoint = scratch_dir(spark, "t-ckpt")
    for step, payloads in enumerate(STEPS):
        stage(spark, topic, step, payloads)
        rows = topic_rows(spark, topic, name=None).where("reason is null")
        query = native.start(rows, table, checkpoint, 1, available_now=True, use_sql=use_sql)
        report_job.drain(query, 300)
    assert snapshot(table) == {(1, 1): 37, (2, 1): 5, (1, 2): 1, (2, 2): 5}


def test_crash_between_files_and_commit_is_recovered(spark, monkeypatch):
    topic = scratch_dir(spark, "t-topic")
    for step, payloads in enumerate(STEPS):
        stage(spark, topic, step, payloads)
    clean = ReportTable(spark, scratch_dir(spark, "t-report"))
    run_report(spark, topic_rows(spark, topic, name=None, max_files_per_trigger=2), clean, 1,
               scratch_dir(spark, "t-ckpt"))

    crashed = ReportTable(spark, scratch_dir(spark, "t-report"))
    checkpoint = scratch_dir(spark, "t-ckpt")
    real_commit = ReportTable.commit
    calls = {"n": 0}

    def flaky_commit(self, run_id, batch_id, state="completed"):
        calls["n"] += 1
        if calls["n"] == 2:
            raise RuntimeError("lost the writer after its files were written")
        return real_commit(self, run_id, batch_id, state)

    monkeypatch.setattr(ReportTable, "commit", flaky_commit)
    with pytest.raises(Exception):
        run_report(spark, topic_rows(spark, topic, name=None, max_files_per_trigger=2), crashed,
                   1, checkpoint)
    monkeypatch.setattr(ReportTable, "commit", real_commit)
    run_report(spark, topic_rows(spark, topic, name=None, max_files_per_trigger=2), crashed, 1,
               checkpoint)
    assert snapshot(crashed) == snapshot(clean) == {(1, 1): 37, (2, 1): 5, (1, 2): 1, (2, 2): 5}


def test_rows_arriving_together_never_close_each_others_hour(spark):
    """One arrival group split over two batches counts as one arrival."""
    topic = scratch_dir(spark, "t-topic")
    same = T + dt.timedelta(minutes=1)
    messages(spark, ["1,1,2000-01-01 02:00:05", "1,1,2000-01-01 04:00:00"],
             arrivals=[same, same]).coalesce(1).write.parquet(f"{topic}/a")
    messages(spark, ["2,7,2000-01-01 01:30:00"], arrivals=[same]).write.parquet(f"{topic}/b")
    messages(spark, ["3,9,2000-01-01 01:40:00"],
             arrivals=[same + dt.timedelta(seconds=1)]).write.parquet(f"{topic}/c")
    split = ReportTable(spark, scratch_dir(spark, "t-report"))
    run_report(spark, topic_rows(spark, topic, name=None, max_files_per_trigger=1), split, 1,
               scratch_dir(spark, "t-ckpt"))
    whole = ReportTable(spark, scratch_dir(spark, "t-report"))
    run_report(spark, topic_rows(spark, topic, name=None), whole, 1, scratch_dir(spark, "t-ckpt"))
    assert snapshot(split) == snapshot(whole) == {(2, 1): 7, (1, 2): 1}
    assert len(split.commits().collect()) >= 1


def report(spark, folder, partitions=None):
    """Snapshot and job after draining ``folder``, one micro-batch per file."""
    table = ReportTable(spark, scratch_dir(spark, "t-report"))
    job = run_report(spark, topic_rows(spark, folder, name=None, max_files_per_trigger=1), table, 1,
                     scratch_dir(spark, "t-ckpt"), partitions=partitions)
    return snapshot(table), job


@pytest.mark.parametrize("cut", [[0, 1, 2, 3, 4, 5], [0, 0, 0, 0, 0, 1], [0, 1, 1, 0, 0, 1]])
def test_interleaved_partitions_give_one_report_for_any_cut(spark, cut):
    """A batch may read one partition ahead of another; arrivals still decide what is late."""
    payloads = ["1,1,2000-01-01 01:00:00", "1,2,2000-01-01 02:00:05", "1,4,2000-01-01 01:30:00",
                "2,8,2000-01-01 01:40:00", "2,16,2000-01-01 03:30:00", None]
    # Partition 0 holds the first, second and third message, partition 1 the others.
    minutes, parts = [1, 5, 6, 3, 7, 9], [0, 0, 0, 1, 1, 1]
    rows = messages(spark, payloads, arrivals=[T + dt.timedelta(minutes=m) for m in minutes])
    rows = [row.asDict() | {"partition": p} for row, p in zip(rows.collect(), parts)]
    folder = scratch_dir(spark, "t-topic")
    for n in sorted(set(cut)):
        spark.createDataFrame([r for r, c in zip(rows, cut) if c == n], MESSAGES).coalesce(1).write.parquet(
            f"{folder}/{n}")
    found, job = report(spark, folder, [0, 1])
    assert found == {(1, 1): 1, (2, 1): 8, (1, 2): 2}
    assert [tuple(r)[2] for r in job.open_state(spark).collect()] == [16]


@pytest.mark.parametrize("files", [1, 3])
def test_only_a_final_sum_must_fit_into_64_bits(spark, files):
    top = 2 ** 63 - 1
    payloads = [f"1,{v},2000-01-01 01:00:00" for v in (top, 1, -5)] + ["1,0,2000-01-01 03:00:00"]
    folder = scratch_dir(spark, "t-topic")
    for n in range(files):
        part = payloads[n::files] if files == 1 else payloads[n:n + 1] + payloads[3:][:n == 2]
        messages(spark, part, arrivals=[T + dt.timedelta(minutes=n)] * len(part)).coalesce(1).write.parquet(
            f"{folder}/{n}")
    assert report(spark, folder)[0] == {(1, 1): top - 4}


def test_state_log_writes_what_is_new_and_merges_in_turn(spark):
    log = MergedLog(scratch_dir(spark, "t-log"), T_INT)
    for version in range(1, 12):
        log.append(version, spark.createDataFrame([(version,)], T_INT), lambda rows: rows.where("n != 3"))
        seen = sorted(r[0] for r in log.read(spark, version).collect())
        assert seen == [n for n in range(1, version + 1) if n != 3 or version == 3]
        # The state before stays readable, in case its batch is run again.
        assert log.read(spark, version - 1).count() >= version - 2


def test_scan_lists_every_message_once_across_a_restart(spark):
    from hourwise.plans.streams import scan_messages
    from hourwise.sources.messages import folder_stream

    topic = scratch_dir(spark, "t-topic")
    sink = scratch_dir(spark, "t-scan")
    key = (5).to_bytes(8, "big", signed=True)
    messages(spark, ["a", None, b"\xff1"], keys=[key, None, b"\x01"]).write.parquet(f"{topic}/a")
    first = scan_messages(spark, folder_stream(spark, topic, None), sink, f"{sink}-ckpt").count()
    from pyspark.sql import functions as F

    messages(spark, ["b", "c"]).withColumn("partition", F.lit(1)).write.parquet(f"{topic}/b")
    rows = scan_messages(spark, folder_stream(spark, topic, None), sink, f"{sink}-ckpt").collect()
    assert first == 3 and len(rows) == 5
    got = sorted(((r["partition"], r["offset"], r["key_account"], r["value"]) for r in rows),
                 key=str)
    assert got == sorted([(0, 100, 5, "a"), (0, 101, None, None), (0, 102, None, "\ufffd1"),
                          (1, 100, None, "b"), (1, 101, None, "c")], key=str)


def test_landed_file_keeps_its_byte_order_mark_and_line_numbers(spark):
    import os

    from hourwise.plans.streams import run_landing_report

    folder = scratch_dir(spark, "t-landing")
    local = folder[len("file:"):] if folder.startswith("file:") else folder
    os.makedirs(local)
    # Made-up landed file: a byte-order mark on line 1, a CR line, a blank line.
    with open(os.path.join(local, "a.csv"), "wb") as out:
        out.write("﻿1,5,2000-01-01 01:00:00\n2,6,2000-01-01 01:00:00\r\n  \n"
                  "3,7,2000-01-01 03:00:00\n".encode("utf-8"))
    table = ReportTable(spark, scratch_dir(spark, "t-report"))
    checkpoint = scratch_dir(spark, "t-ckpt")
    run_landing_report(spark, folder, table, 1, checkpoint)
    assert snapshot(table) == {(2, 1): 6}
    bad = spark.read.parquet(f"{checkpoint}-quarantine").collect()
    assert [(r["line_no"], r["value"]) for r in bad] == [(1, "﻿1,5,2000-01-01 01:00:00")]
