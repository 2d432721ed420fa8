"""Tables stored as folders of part files, and reads of the report table while it changes."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from hourwise.operators.keyed_table import ReportTable
from hourwise.operators.windows import total
from hourwise.plans import streams
from hourwise.session import scratch_dir

HOUR = dt.datetime(2026, 2, 3, 5)


def _batch(spark, amount):
    return spark.createDataFrame([(1, HOUR, amount)],
                                 "account_id bigint, log_ts timestamp_ntz, amount bigint")


def test_streams_read_all_part_files_of_a_table(spark, data_dir, tmp_path):
    single = f"{data_dir}/sf0.001"
    messages = spark.read.parquet(f"{single}/messages.parquet")
    messages.repartition(4).write.parquet(f"{tmp_path}/messages.parquet")
    scanned = streams.message_stream_scan(spark, str(tmp_path))
    assert scanned.count() == messages.count() > 0


def test_a_sum_may_pass_64_bits_on_the_way(spark):
    amounts = [2 ** 63 - 1, 1, -5]
    rows = spark.createDataFrame([(a,) for a in amounts], "amount bigint").coalesce(1)
    assert rows.agg(total("amount")).first()[0] == sum(amounts)
    with pytest.raises(Exception, match="OVERFLOW"):
        rows.where("amount > 0").agg(total("amount")).collect()


def test_a_commit_between_the_two_listings_stays_invisible(spark, monkeypatch):
    table = ReportTable(spark, scratch_dir(spark, "listing"))
    table.write_batch(_batch(spark, 1), 1, 0)
    list_log = table._own_log

    def finish_then_list():
        table.write_batch(_batch(spark, 2), 1, 1)
        return list_log()

    monkeypatch.setattr(table, "_own_log", finish_then_list)
    assert [r.amount for r in table.snapshot().collect()] == [1]


def test_unrecorded_rows_stay_invisible_under_the_next_run(spark):
    stored = _batch(spark, 7).select("*", F.lit(4).cast("bigint").alias("run_id"),
                                     F.lit(0).cast("bigint").alias("batch_id"))
    commits = spark.createDataFrame(
        [(3, 0, "completed", None)],
        "run_id bigint, batch_id bigint, state string, committed_at timestamp")
    table = ReportTable(spark, scratch_dir(spark, "unrecorded"), base_log=stored,
                        base_commits=commits)
    assert table.next_run_id() == 4 and not table.has_run(4)
    other = _batch(spark, 9).withColumn("account_id", F.lit(2).cast("bigint"))
    table.write_batch(other, 4, 0)
    assert [(r.account_id, r.amount) for r in table.snapshot().collect()] == [(2, 9)]
