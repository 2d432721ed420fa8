"""Jobs whose result SQL cannot state exactly, checked by their defining properties."""

import contextlib
import io
import math
import os

import duckdb
import pytest

from hourwise.plans import arrivals, ingest
from hourwise.plans.common import VALID_MESSAGES_SQL
from tests.helpers import TABLES, assert_same_rows, duckdb_rows, spark_rows

SCALES = os.environ.get("HOURWISE_TEST_SCALES", "sf0.01,odd").split(",")


def _con(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.mark.parametrize("scale", SCALES)
def test_quarantine_is_the_exact_complement_of_valid_rows(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    got = spark_rows(ingest.csv_quarantine(spark, folder).select("partition", "offset"))
    want = duckdb_rows(folder, f"""
        SELECT "partition", "offset" FROM messages WHERE value IS NOT NULL
        EXCEPT ALL SELECT "partition", "offset" FROM ({VALID_MESSAGES_SQL}) v""")
    assert_same_rows(got, want)
    reasons = ingest.csv_quarantine(spark, folder).where("reason is null or reason = ''").count()
    assert reasons == 0


def test_strict_quarantine_fails(spark, data_dir):
    with pytest.raises(Exception):
        ingest.csv_quarantine(spark, os.path.join(data_dir, "sf0.01"), strict=True)


@pytest.mark.parametrize("scale", SCALES)
def test_lateness_profile_counts_exact_and_quantiles_within_rank_bounds(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    got = {r["log_ts"]: r for r in arrivals.lateness_profile(spark, folder).collect()}
    late = {r["log_ts"]: 0 for r in got.values()}
    for r in arrivals.late_rows(spark, folder).collect():
        hour = r["transaction_time"].replace(minute=0, second=0, microsecond=0)
        late[hour] += 1
    delays = {}
    for hour, delay in _con(folder).execute(f"""
            SELECT date_trunc('hour', transaction_time),
                   epoch_ms(append_time) - epoch_ms(transaction_time)
            FROM ({VALID_MESSAGES_SQL}) v""").fetchall():
        delays.setdefault(hour, []).append(delay)
    assert set(got) == set(delays)
    for hour, values in delays.items():
        values.sort()
        n = len(values)
        row = got[hour]
        assert row["rows"] == n and row["late_rows"] == late[hour]
        for q, col in ((0.5, "p50_delay_ms"), (0.99, "p99_delay_ms")):
            lo = min(max(math.floor((q - 0.01) * n), 1), n)
            hi = min(max(math.ceil((q + 0.01) * n), 1), n)
            assert values[lo - 1] <= row[col] <= values[hi - 1]


def test_keyed_message_sink_reads_back_every_sendable_row(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    got = spark_rows(ingest.keyed_message_sink(spark, folder))
    want = duckdb_rows(folder, """
        SELECT unhex(lpad(hex(account_id), 16, '0')),
               encode(concat_ws(',', CAST(account_id AS VARCHAR), coalesce(CAST(amount AS VARCHAR), ''),
                                strftime(transaction_time, '%Y-%m-%d %H:%M:%S'))),
               timezone('UTC', date_trunc('millisecond', CAST(transaction_time AS TIMESTAMP)))
        FROM tx_archive WHERE account_id IS NOT NULL AND transaction_time IS NOT NULL""")
    assert_same_rows(got, want)


def test_report_plan_has_one_shuffle_and_no_python(spark, data_dir):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        ingest.hourly_window_sum(spark, os.path.join(data_dir, "sf0.01")).explain()
    plan = out.getvalue()
    assert plan.count("Exchange hashpartitioning") == 1
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "ReadSchema: struct<value:binary>" in plan


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_snapshot_broadcasts_the_commit_log_and_shuffles_once(spark, data_dir):
    from hourwise.plans import report_table

    plan = _plan(report_table.committed_snapshot(spark, os.path.join(data_dir, "sf0.01")))
    assert "BroadcastHashJoin" in plan and "LeftSemi" in plan
    assert plan.count("Exchange hashpartitioning(account_id") == 1


def test_resend_audit_shuffles_hashes_before_payloads(spark, data_dir):
    from hourwise.plans import audits

    plan = _plan(audits.duplicate_resend_audit(spark, os.path.join(data_dir, "sf0.01")))
    candidates = [line for line in plan.splitlines() if "Scan" in line and "h1#" in line]
    assert candidates and not any("value#" in line for line in candidates)
    # Payloads are shuffled once, above (so after) the join that keeps only candidates.
    assert plan.count("Exchange hashpartitioning") == 1
    assert plan.index("Exchange hashpartitioning") < plan.index("BroadcastHashJoin")


def test_late_marking_broadcasts_the_checked_hour_table(spark, data_dir):
    plan = _plan(arrivals.stream_batch_reconciliation(spark, os.path.join(data_dir, "sf0.01")))
    assert "BroadcastHashJoin" in plan
    assert plan.count("Exchange hashpartitioning") == 1
