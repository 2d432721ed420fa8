"""The change feed and the daily table, on small hand-built logs and by their laws."""

import datetime as dt

from hourwise import schemas
from hourwise.operators import changes
from hourwise.operators.keyed_table import committed_snapshot
from hourwise.plans import changes as jobs
from hourwise.session import scratch_dir
from hourwise.sources.tables import read_table

H1, H2, H3 = (dt.datetime(2026, 3, 1, h) for h in (1, 2, 3))
EARLY, LATE, AFTER = (dt.datetime(2026, 3, d, tzinfo=dt.timezone.utc) for d in (2, 4, 6))


def test_change_feed_lists_only_real_changes(spark):
    log = spark.createDataFrame(
        [(1, H1, 10, 1, 0), (1, H2, None, 1, 0), (1, H3, 5, 1, 0),
         (1, H1, 10, 1, 1), (1, H2, 7, 1, 1), (2, H1, None, 1, 1),
         (1, H3, 99, 1, 2), (1, H3, 98, 1, 3), (1, H3, 97, 0, 9)], schemas.REPORT_LOG)
    commits = spark.createDataFrame(
        [(1, 0, "completed", EARLY), (1, 1, "completed", LATE), (1, 2, "completed", AFTER),
         (1, 3, "failed", None), (0, 9, "completed", LATE)], schemas.REPORT_COMMITS)
    found = changes.change_feed(log, commits, "2026-03-03", "2026-03-05").collect()
    assert sorted(map(tuple, found)) == [(1, H2, "update", 7, None), (2, H1, "insert", None, None)]


def test_refreshed_daily_table_equals_a_full_rebuild(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    log = read_table(spark, folder, "report_log")
    commits = read_table(spark, folder, "report_commits")

    def rebuilt(when):
        known = commits.where(f"committed_at <= timestamp '{when}'")
        return changes.daily_totals(committed_snapshot(log, known))

    def rows(df):
        return sorted(map(str, df.select("account_id", "log_date", "amount", "hours").collect()))

    table = scratch_dir(spark, "days")
    changes.upsert_days(spark, table, rebuilt(jobs.SINCE))
    for _ in range(2):      # a repeated refresh changes nothing
        jobs.daily_rollup_refresh(spark, folder, table=table)
        assert rows(changes.read_days(spark, table)) == rows(rebuilt(jobs.UNTIL))
