"""Tumbling windows and per-account sums: edges, nulls, duplicates, 64-bit totals."""

import pytest

from hourwise.operators.ingest import transactions_from_messages
from hourwise.operators.windows import hourly_totals, tumble, window_sum
from tests.builders import messages, ts

EDGE_PAYLOADS = [
    "1,10,2000-01-01 01:00:00",
    "1,10,2000-01-01 01:00:00",
    "1,20,2000-01-01 01:59:59.999",
    "1,5,2000-01-01 02:00:00",
    "1,,2000-01-01 02:10:00",
    "2,,2000-01-01 01:30:00",
    "3,2147483647,2000-01-01 13:00:00",
    "3,1,2000-01-01 13:30:00",
    "4,-7,1969-12-31 23:30:00",
]


def test_hourly_totals_edges(spark):
    tx = transactions_from_messages(messages(spark, EDGE_PAYLOADS))
    got = {(r[0], r[1]): r[2] for r in hourly_totals(tx).collect()}
    assert got == {
        (1, ts("2000-01-01 01:00:00")): 40,
        (1, ts("2000-01-01 02:00:00")): 5,
        (2, ts("2000-01-01 01:00:00")): None,
        (3, ts("2000-01-01 13:00:00")): 2147483648,
        (4, ts("1969-12-31 23:00:00")): -7,
    }


def test_window_bounds(spark):
    tx = transactions_from_messages(messages(spark, EDGE_PAYLOADS))
    rows = tumble(tx).collect()
    for r in rows:
        assert r["window_start"] <= r["transaction_time"] < r["window_end"]
        assert (r["window_end"] - r["window_start"]).total_seconds() == 3600
        assert r["window_start"].minute == 0 and r["window_start"].second == 0
    sums = window_sum(tx).collect()
    assert all((r["window_end"] - r["window_start"]).total_seconds() == 3600 for r in sums)


def test_sum_overflow_fails(spark):
    tx = transactions_from_messages(messages(spark, [
        "1,9223372036854775807,2000-01-01 01:00:00", "1,1,2000-01-01 01:10:00"]))
    with pytest.raises(Exception):
        hourly_totals(tx).collect()


def test_same_result_under_any_partitioning(spark):
    tx = transactions_from_messages(messages(spark, EDGE_PAYLOADS * 20))
    one = sorted(map(tuple, hourly_totals(tx.coalesce(1)).collect()), key=str)
    many = sorted(map(tuple, hourly_totals(tx.repartition(7)).collect()), key=str)
    assert one == many


def test_event_values_become_cents_rounded_half_away_from_zero(spark):
    import datetime as dt

    from hourwise.plans.common import events_as_transactions

    events = spark.createDataFrame(
        [(1, dt.datetime(2024, 1, 1, 0, 0, 0, 123456), 7, "buy", 0.125, None),
         (2, dt.datetime(2024, 1, 1, 0, 0, 1), 7, "buy", -0.125, None),
         (3, dt.datetime(2024, 1, 1, 0, 0, 2), 7, "buy", 1.005, None),
         (6, dt.datetime(2024, 1, 1, 0, 0, 2), 7, "buy", 2.675, None),
         (4, dt.datetime(2024, 1, 1, 0, 0, 3), None, "buy", 1.0, None),
         (5, dt.datetime(2024, 1, 1, 0, 0, 4), 8, "buy", None, None)],
        "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double, "
        "props string")
    got = {r["event_id"]: (r["amount"], r["transaction_time"])
           for r in events_as_transactions(events).collect()}
    # 1.005 * 100 is 100.49999999999999 and 2.675 * 100 is exactly 267.5 in doubles.
    assert {k: v[0] for k, v in got.items()} == {1: 13, 2: -13, 3: 100, 5: None, 6: 268}
    assert got[1][1] == dt.datetime(2024, 1, 1, 0, 0, 0, 123000)
