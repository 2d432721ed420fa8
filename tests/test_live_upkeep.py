"""Folding a table that is written to, and landed files that are split over tasks."""

import datetime as dt
import os

from pyspark.sql import functions as F

from hourwise.operators.keyed_table import ReportTable
from hourwise.schemas import REPORT
from hourwise.session import scratch_dir
from hourwise.sources.landing import landed_lines

HOUR = dt.datetime(2000, 1, 1, 1)


def snapshot(table):
    return {row[0]: row[2] for row in table.snapshot().collect()}


def test_folded_table_shows_later_commits_in_their_right_place(spark):
    table = ReportTable(spark, scratch_dir(spark, "t-report"))

    def rows(**amounts):
        return spark.createDataFrame([(int(k[1:]), HOUR, v) for k, v in amounts.items()], REPORT)

    table.write_batch(rows(a1=1, a2=2), 1, 0)
    # This batch is written before the fold but committed after it.
    rows(a1=9, a3=3, a4=4).write.parquet(table.batch_path(1, 1))
    table.write_batch(rows(a1=10, a2=None), 1, 2)
    table.fold("2999-01-01")
    assert snapshot(table) == {1: 10, 2: None}
    assert table.rows_in_use().count() == 5
    table.commit(1, 1)
    assert snapshot(table) == {1: 10, 2: None, 3: 3, 4: 4}
    table.write_batch(rows(a4=5), 1, 3)
    table.fold("2999-01-01")
    assert snapshot(table) == {1: 10, 2: None, 3: 3, 4: 5}
    assert table.rows_in_use().count() == 4
    # Without its files, a folded batch is still seen.
    assert table.log().count() == 8 and table.is_committed(1, 3)


def test_split_files_keep_line_numbers_and_byte_order_mark(spark):
    folder = scratch_dir(spark, "t-landing").removeprefix("file:")
    os.makedirs(folder)
    # Made-up landed files: with and without a mark, a last LF and blank lines.
    texts = {"a.csv": "﻿" + "\n".join(f"{n},é" for n in range(3000)) + "\n", "b.csv": "x\r\n\n\ny",
             "c.csv": "﻿one", "d.csv": "", "e.csv": "\n"}
    for name, text in texts.items():
        with open(f"{folder}/{name}", "w", encoding="utf-8", newline="") as out:
            out.write(text)
    size = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "5000")
    try:
        lines = landed_lines(spark, folder)
        assert lines.where(F.col("path").endswith("a.csv")).rdd.getNumPartitions() > 3
        found = {}
        for row in lines.orderBy("path", "line_no").collect():
            found.setdefault(os.path.basename(row.path), []).append((row.line_no, row.value))
    finally:
        spark.conf.set(size, before)
    for name, text in texts.items():
        want = text.removesuffix("\n").split("\n") if text else []
        assert found.get(name, []) == list(enumerate(want, 1)), name
