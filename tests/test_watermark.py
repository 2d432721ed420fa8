"""The per-arrival watermark rule, against a row-by-row replay."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hourwise.operators import watermark as wm

DELAY = dt.timedelta(seconds=5)
HOUR = dt.timedelta(hours=1)
T0 = dt.datetime(2000, 1, 1, 0, 0, 0)


def floor_hour(t):
    return t.replace(minute=0, second=0, microsecond=0)


def replay(rows):
    """Row-by-row replay: rows are (account, amount, time, arrival)."""
    late, marks, top = set(), {}, None
    for a in sorted({r[3] for r in rows}):
        group = [i for i, r in enumerate(rows) if r[3] == a]
        marks[a] = None if top is None else top - DELAY
        for i in group:
            if marks[a] is not None and floor_hour(rows[i][2]) + HOUR <= marks[a]:
                late.add(i)
        group_top = max(rows[i][2] for i in group)
        top = group_top if top is None else max(top, group_top)
    final = top - DELAY
    sums = {}
    for i, (account, amount, time, _) in enumerate(rows):
        hour = floor_hour(time)
        if i in late or hour + HOUR > final:
            continue
        if (account, hour) not in sums:
            sums[(account, hour)] = amount
        elif amount is not None:
            prev = sums[(account, hour)]
            sums[(account, hour)] = amount if prev is None else prev + amount
    return sums, sorted((rows[i] for i in late), key=str), marks


def frame(spark, rows):
    return spark.createDataFrame(
        rows, "account_id bigint, amount bigint, transaction_time timestamp_ntz, arrival bigint")


def run(spark, rows):
    df = frame(spark, rows)
    marked = wm.mark_late(df, wm.hour_closures(df, arrival_col="arrival"), arrival_col="arrival")
    report = {(r[0], r[1]): r[2] for r in wm.stream_report(marked).collect()}
    late = sorted(((r["account_id"], r["amount"], r["transaction_time"], r["arrival"])
                   for r in marked.where("late").collect()), key=str)
    marks = {r["arrival"]: r["watermark"]
             for r in wm.arrival_watermarks(df, arrival_col="arrival").collect()}
    return report, late, marks


def test_scripted_late_data(spark):
    def at(h, m, s=0, ms=0):
        return T0 + dt.timedelta(hours=h, minutes=m, seconds=s, milliseconds=ms)

    rows = [
        (1, 10, at(1, 0), 1), (1, 20, at(1, 59, 59, 999), 1), (2, 5, at(1, 30), 1),
        (1, 1, at(2, 0, 4, 998), 2),
        (1, 7, at(1, 10), 3),
        (2, 2, at(2, 0, 4, 999), 4),
        (2, 3, at(2, 0, 5), 5),
        (1, 100, at(1, 20), 6),
        (1, 1000, at(1, 25), 7),
        (3, 9, at(3, 0, 5), 8),
    ]
    report, late, _ = run(spark, rows)
    assert report == {(1, at(1, 0)): 37, (2, at(1, 0)): 5, (1, at(2, 0)): 1, (2, at(2, 0)): 5}
    assert [r[1] for r in late] == [100, 1000]


times = st.integers(min_value=0, max_value=6 * 3600).map(lambda s: T0 + dt.timedelta(seconds=s))
row = st.tuples(st.integers(1, 3), st.one_of(st.none(), st.integers(-50, 50)), times,
                st.integers(0, 12))


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, min_size=1, max_size=40))
def test_matches_row_by_row_replay(spark, rows):
    want_report, want_late, want_marks = replay(rows)
    report, late, marks = run(spark, rows)
    assert report == want_report
    assert late == want_late
    assert marks == want_marks


def replay_partitioned(rows, interval):
    """Row-by-row replay of per-partition periodic watermarks.

    rows are (account, amount, time, arrival_ms, partition); emissions happen at
    multiples of ``interval`` ms and reflect rows that arrived strictly before.
    """
    partitions = sorted({r[4] for r in rows})
    sums, late = {}, []
    final = min(max(r[2] for r in rows if r[4] == p) for p in partitions) - DELAY
    for i, (account, amount, time, arrival, _) in enumerate(rows):
        tick = (arrival // interval) * interval
        tops = [max((r[2] for r in rows if r[4] == p and r[3] < tick), default=None)
                for p in partitions]
        mark = None if None in tops else min(tops) - DELAY
        hour = floor_hour(time)
        if mark is not None and hour + HOUR <= mark:
            late.append(i)
            continue
        if hour + HOUR > final:
            continue
        if (account, hour) not in sums:
            sums[(account, hour)] = amount
        elif amount is not None:
            prev = sums[(account, hour)]
            sums[(account, hour)] = amount if prev is None else prev + amount
    return sums


prow = st.tuples(st.integers(1, 2), st.integers(-50, 50), times, st.integers(0, 3000),
                 st.integers(0, 2))


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(prow, min_size=1, max_size=30))
def test_partitioned_watermarks_match_replay(spark, rows):
    df = spark.createDataFrame(
        rows, "account_id bigint, amount bigint, transaction_time timestamp_ntz, arrival bigint, "
              "partition int").withColumn("append_time", F.timestamp_millis("arrival"))
    parts = sorted({r[4] for r in rows})
    closures = wm.partitioned_hour_closures(df, parts, interval_ms=200)
    got = {(r[0], r[1]): r[2]
           for r in wm.stream_report(wm.mark_late_by_emission(df, closures)).collect()}
    assert got == replay_partitioned(rows, 200)
