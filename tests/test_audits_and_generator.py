"""Topic and landing audits, offsets, and the synthetic generator, against brute force."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from hourwise import schemas
from hourwise.operators import audits
from hourwise.operators.synthetic import generate_transactions
from tests.builders import messages


def test_offset_gaps_inside_and_across_blocks(spark):
    rng = random.Random(7)
    rows, expected = [], []
    for partition in range(3):
        offsets = sorted(rng.sample(range(50, 400), 120))
        rows += [(None, b"x", "t", partition, o, None, None) for o in offsets]
        expected += [(partition, a + 1, b - a - 1) for a, b in zip(offsets, offsets[1:]) if b > a + 1]
    df = spark.createDataFrame(rows, schemas.MESSAGES)
    for block in (7, 64, 1 << 20):
        got = sorted(tuple(r) for r in audits.offset_gaps(df, block=block).collect())
        assert got == sorted(expected)


def test_resend_groups_and_key_mismatch(spark):
    key1 = (1).to_bytes(8, "big", signed=True)
    key2 = (2).to_bytes(8, "big", signed=True)
    same = dt.datetime(2000, 1, 1)
    df = messages(spark, ["1,1,2000-01-01 00:00:00"] * 3 + ["1,1,2000-01-01 00:00:00", None],
                  keys=[key1, key1, key1, key2, key1], timestamps=[same] * 5)
    groups = [tuple(r)[:4] for r in audits.duplicate_resends(df).collect()]
    assert groups == [(1, "1,1,2000-01-01 00:00:00", same, 3)]
    from hourwise.operators.ingest import decode_messages, valid_rows
    mism = audits.key_mismatches(valid_rows(decode_messages(df))).collect()
    assert [(r["key_account"], r["account_id"]) for r in mism] == [(2, 1)]


def test_relanded_files(spark):
    t0 = dt.datetime(2000, 1, 1)
    lines = []
    for path, mtime, content in [("a.csv", 1, ["x", "y"]), ("b.csv", 2, ["x", "y"]),
                                 ("c.csv", 3, ["y", "x"]), ("d.csv", 0, ["x", "y"]),
                                 ("e.csv", 4, ["x"])]:
        lines += [(path, i + 1, v, t0 + dt.timedelta(minutes=mtime)) for i, v in enumerate(content)]
    df = spark.createDataFrame(lines, schemas.LANDING_LINES)
    got = sorted(tuple(r) for r in audits.relanded_files(df).collect())
    assert got == [("a.csv", "d.csv", 2), ("b.csv", "d.csv", 2)]


def test_resume_offsets_fall_back_to_the_least_offset(spark):
    offset_log = spark.createDataFrame([(1, 0, 0, 110), (1, 0, 1, 205), (2, 0, 0, 105),
                                        (2, 1, 0, 120)], schemas.OFFSET_LOG)
    commits = spark.createDataFrame([(1, 0, "completed", None), (2, 0, "completed", None),
                                     (2, 1, "inflight", None)], schemas.REPORT_COMMITS)
    msgs = spark.createDataFrame([(None, b"x", "t", p, o, None, None)
                                  for p, rng in ((0, range(100, 130)), (1, range(200, 210)))
                                  for o in rng], schemas.MESSAGES)
    lag = {r[0]: tuple(r[1:]) for r in audits.consumer_lag(offset_log, commits, msgs).collect()}
    assert lag == {0: (105, 130, 25), 1: (200, 210, 10)}
    assert audits.resume_backlog(offset_log, commits, msgs).count() == 35


@pytest.mark.parametrize("block_rows", [1000, 1 << 20])
def test_generator_matches_its_definition(spark, block_rows):
    import duckdb

    gen = generate_transactions(spark, 10000, block_rows=block_rows, partitions=7)
    rows = sorted(tuple(r) for r in gen.collect())
    assert rows[:3] == [(0, 1, 699, dt.datetime(2000, 1, 1, 1, 0, 0)),
                        (1, 2, 732, dt.datetime(2000, 1, 1, 1, 5, 34)),
                        (2, 3, 506, dt.datetime(2000, 1, 1, 1, 11, 6))]
    expected = duckdb.sql("""
        SELECT id, id % 5 + 1, ('0x' || substr(md5('42:amount:' || id), 1, 8))::BIGINT % 1000,
               TIMESTAMP '2000-01-01 01:00:00' + to_seconds((sum(CASE WHEN id = 0 THEN 0
                 ELSE 301 + ('0x' || substr(md5('42:gap:' || id), 1, 8))::BIGINT % 58 END)
                 OVER (ORDER BY id))::BIGINT)
        FROM range(10000) t(id) ORDER BY id""").fetchall()
    assert rows == [tuple(r) for r in expected]
    per_hour = (gen.groupBy(F.date_trunc("hour", "transaction_time").alias("h")).count()
                   .orderBy("h").collect())
    assert all(10 <= r["count"] <= 12 for r in per_hour[1:-1])


def test_message_folder_keeps_each_account_in_one_bucket(spark):
    from hourwise.operators.export import to_messages, write_messages_to_folder
    from hourwise.session import scratch_dir

    rows = generate_transactions(spark, 5000, accounts=37)
    target = scratch_dir(spark, "t-messages")
    write_messages_to_folder(to_messages(rows), target, task_rows=500)
    written = spark.read.parquet(target)
    assert written.count() == 5000
    per_key = written.groupBy("key").agg(F.countDistinct("bucket").alias("n")).collect()
    assert len(per_key) == 37 and all(r["n"] == 1 for r in per_key)
