"""Upserts, merge-on-read snapshots, compaction and audits of the report table."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from hourwise import schemas
from hourwise.operators import keyed_table as kt
from hourwise.session import scratch_dir

HOUR = dt.datetime(2000, 1, 1, 1, 0, 0)


def batch(spark, pairs, hour=HOUR):
    return spark.createDataFrame([(a, hour, v) for a, v in pairs], schemas.REPORT)


def snap(table):
    return {r["account_id"]: r["amount"] for r in table.snapshot().collect()}


def test_upsert_replaces_and_retries_change_nothing(spark):
    table = kt.ReportTable(spark, scratch_dir(spark, "t-upsert"))
    assert table.write_batch(batch(spark, [(1, 10), (2, 5)]), 1, 9) == 2
    assert snap(table) == {1: 10, 2: 5}
    table.write_batch(batch(spark, [(1, 4), (3, 7)]), 1, 10)
    assert snap(table) == {1: 4, 2: 5, 3: 7}
    assert table.write_batch(batch(spark, [(1, 999)]), 1, 10) == 0
    assert snap(table) == {1: 4, 2: 5, 3: 7}
    table.write_batch(batch(spark, [(2, None)]), 2, 0)
    assert snap(table) == {1: 4, 2: None, 3: 7}
    compacted = table.compact_to(scratch_dir(spark, "t-compacted"))
    assert snap(compacted) == {1: 4, 2: None, 3: 7}
    assert {(r["run_id"], r["batch_id"]) for r in compacted.log().collect()} == {(0, 0)}
    for t in (table, compacted):
        t.write_batch(batch(spark, [(3, 8)]), 2, 1)
    assert snap(compacted) == snap(table) == {1: 4, 2: None, 3: 8}


def test_refuses_null_and_repeated_keys_and_skips_empty(spark):
    table = kt.ReportTable(spark, scratch_dir(spark, "t-refuse"))
    with pytest.raises(kt.DuplicateKeyError):
        table.write_batch(batch(spark, [(1, 1), (1, 2)]), 1, 0)
    with pytest.raises(kt.DuplicateKeyError):
        table.write_batch(batch(spark, [(None, 1)]), 1, 1)
    assert table.write_batch(batch(spark, []), 1, 2) == 0
    assert table.commits().count() == 0
    assert table.snapshot().count() == 0


def test_uncommitted_rows_are_invisible_but_audited(spark):
    log = spark.createDataFrame([
        (1, HOUR, 10, 1, 0), (1, HOUR, 11, 1, 1), (1, HOUR, 11, 1, 1), (2, HOUR, 3, 1, 2),
        (1, HOUR, 12, 2, 0)], schemas.REPORT_LOG)
    commits = spark.createDataFrame([
        (1, 0, "completed", None), (1, 1, "failed", None), (2, 0, "inflight", None)],
        schemas.REPORT_COMMITS)
    committed = {(r[0], r[1]): r[2] for r in kt.committed_snapshot(log, commits).collect()}
    latest = {(r[0], r[1]): r[2] for r in kt.latest_written_snapshot(log).collect()}
    assert committed == {(1, HOUR): 10}
    assert latest == {(1, HOUR): 12, (2, HOUR): 3}
    audit = {(r[0], r[1]): (r[2], r[3], r[4]) for r in kt.uncommitted_batches(log, commits).collect()}
    assert audit == {(1, 1): ("failed", 2, 1), (1, 2): (None, 1, 1), (2, 0): ("inflight", 1, 1)}


def test_validation_and_run_diff(spark):
    odd = HOUR + dt.timedelta(minutes=30)
    log = spark.createDataFrame([
        (1, HOUR, 10, 1, 0), (1, HOUR, 10, 1, 0), (2, HOUR, 1, 1, 0), (2, HOUR, None, 1, 0),
        (3, odd, 5, 1, 0), (1, HOUR, 10, 2, 0), (2, HOUR, 7, 2, 0), (4, HOUR, None, 1, 0),
        (4, HOUR, None, 2, 0)], schemas.REPORT_LOG)
    commits = spark.createDataFrame([(1, 0, "completed", None), (2, 0, "completed", None)],
                                    schemas.REPORT_COMMITS)
    faults = sorted(((r["account_id"], r["amount"], r["reason"])
                     for r in kt.validate_log(log).collect()), key=str)
    assert faults == sorted([(2, 1, "conflict"), (2, None, "conflict"), (3, 5, "not_hour")],
                            key=str)
    diff = {r["account_id"]: (r["amount_a"], r["amount_b"])
            for r in kt.run_snapshot_diff(log, commits, 1, 2).collect()}
    assert set(diff) == {2}
    assert diff[2][1] == 7


def test_series_lookup_pushes_filters_to_the_scan(spark):
    path = scratch_dir(spark, "t-series")
    table = kt.ReportTable(spark, path)
    table.write_batch(batch(spark, [(1, 1), (2, 2)]), 1, 0)
    rows = kt.series(table.snapshot(), 1, "2000-01-01 00:00:00", "2000-01-02 00:00:00").collect()
    assert [(r["log_ts"], r["amount"]) for r in rows] == [(HOUR, 1)]
    plan = table.snapshot().where(F.col("account_id") == 1)
    import contextlib
    import io
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        plan.explain("formatted")
    assert "PushedFilters: [IsNotNull(account_id), EqualTo(account_id,1)]" in out.getvalue()
