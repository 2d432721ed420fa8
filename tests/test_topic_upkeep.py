"""Archiving what the report job has read, and repairing messages with a faulty layout."""

import datetime as dt

import pytest

from hourwise.operators.archiving import TransactionArchive, days_after_copy
from hourwise.operators.layout_repair import corrected_totals, repair_layout
from hourwise.session import scratch_dir
from tests.builders import messages, ts


def ends(spark, offset):
    return spark.createDataFrame([(0, offset)], "partition int, end_offset bigint")


def amounts(rows):
    return sorted(r.amount for r in rows.collect())


def test_each_message_is_archived_once(spark):
    base = spark.createDataFrame([(1, 7, None)], "account_id bigint, amount bigint, transaction_time timestamp_ntz")
    archive = TransactionArchive(spark, scratch_dir(spark, "t-archive"), base)
    # Made-up payloads at offsets 100 to 104; equal ones are separate transactions.
    topic = messages(spark, ["1,1,2000-01-01 00:00:00", "bad", "1,1,2000-01-01 00:00:00",
                             "1,4,2000-01-02 00:00:00", None])
    before = archive.rows()
    added = archive.copy(topic, ends(spark, 103))
    days = {r.tx_date: (r.rows_before, r.rows_added, r.amount) for r in days_after_copy(before, added).collect()}
    assert days == {None: (1, 0, 7), dt.date(2000, 1, 1): (0, 2, 2)}
    assert archive.copy(topic, ends(spark, 103)).isEmpty()
    assert amounts(archive.copy(topic, ends(spark, 105))) == [4]
    assert amounts(archive.rows()) == [1, 1, 4, 7]


def test_a_copy_that_crashed_is_repeated_and_counts_once(spark):
    archive = TransactionArchive(spark, scratch_dir(spark, "t-archive"))
    topic = messages(spark, ["1,1,2000-01-01 00:00:00", "1,2,2000-01-01 00:00:00"])
    # What a crash leaves behind: rows without a record of their offsets.
    archive.copy(topic, ends(spark, 101)).write.parquet(f"{archive.path}/rows/copy=crashed")
    assert amounts(archive.rows()) == [1]
    archive.copy(topic, ends(spark, 102))
    assert amounts(archive.rows()) == [1, 2]


REPAIRS = [
    ("1;5;2000-01-01 10:00:00", (1, 5, "2000-01-01 10:00:00")),
    ("\ufeff 1 ,\t5 , 2000-01-01 10:00:00\r", (1, 5, "2000-01-01 10:00:00")),
    ("١,５,2000-01-01 10:00:0१", (1, 5, "2000-01-01 10:00:01")),
    ("1,,2000-01-01T10:00:00.1239Z", (1, None, "2000-01-01 10:00:00.123")),
    ('"1","-5","2000-01-01T01:00:00+05:30"', (1, -5, "1999-12-31 19:30:00")),
    ("1,5,2000-01-01 10:00:00-18:00", (1, 5, "2000-01-02 04:00:00")),
    ("1,5,2000-01-01 10:00:00+18:01", None),
    ("1,5,2000-01-01 10:00:00 +01:00", None),
    ("1,5,9999-12-31 23:30:00-01:00", None),
    ("1 2,5,2000-01-01 10:00:00", None),
    ("1,5.0,2000-01-01 10:00:00", None),
    ("1,5,2000-02-30T10:00:00", None),
    ("1,5,2000-01-01", None),
    ("", None),
    (b"1;5;2000-01-01 10:00:00\xff", None),
]


def test_only_the_layout_is_repaired(spark):
    found = repair_layout(messages(spark, [payload for payload, _ in REPAIRS])).orderBy("offset").collect()
    for (payload, wanted), row in zip(REPAIRS, found, strict=True):
        got = (row.account_id, row.amount, row.transaction_time) if row.valid else None
        assert got == (wanted and (*wanted[:2], ts(wanted[2]))), payload


@pytest.mark.parametrize("before,repaired,wanted", [
    ([5, None], [1, 1], (2, 5, 7)), ([], [None], (1, None, None)), ([None], [3], (1, None, 3)),
    ([2 ** 63 - 1, 1], [-1], None)])
def test_totals_with_repaired_rows(spark, before, repaired, wanted):
    def rows(values):
        return spark.createDataFrame([(1, v, ts("2000-01-01 10:59:59")) for v in values],
                                     "account_id bigint, amount bigint, transaction_time timestamp_ntz")

    other = rows([9]).selectExpr("account_id + 1 AS account_id", "amount", "transaction_time")
    totals = corrected_totals(rows(before).union(other), rows(repaired))
    if wanted is None:        # the total before the repair is beyond 64 bits
        with pytest.raises(Exception, match="OVERFLOW|OUT_OF_RANGE"):
            totals.collect()
    else:
        assert [tuple(r) for r in totals.collect()] == [(1, ts("2000-01-01 10:00:00"), *wanted)]
