"""Every ready-made job equals its reference SQL (DuckDB) on the shared tables."""

import os

import pytest

from hourwise.plans import arrivals, audits, backfills, changes, ingest, report_table, streams, topic
from tests.helpers import assert_same_rows, duckdb_rows, spark_rows

CASES = [
    (ingest.csv_ingest, ingest.CSV_INGEST_SQL),
    (ingest.landing_csv_ingest, ingest.LANDING_CSV_INGEST_SQL),
    (ingest.tumbling_window_assign, ingest.TUMBLING_WINDOW_ASSIGN_SQL),
    (ingest.hourly_window_sum, ingest.HOURLY_WINDOW_SUM_SQL),
    (ingest.csv_export, ingest.CSV_EXPORT_SQL),
    (audits.duplicate_resend_audit, audits.DUPLICATE_RESEND_AUDIT_SQL),
    (audits.key_payload_mismatch, audits.KEY_PAYLOAD_MISMATCH_SQL),
    (audits.offset_gap_audit, audits.OFFSET_GAP_AUDIT_SQL),
    (audits.event_time_disagreement, audits.EVENT_TIME_DISAGREEMENT_SQL),
    (audits.relanded_file_audit, audits.RELANDED_FILE_AUDIT_SQL),
    (audits.resume_backlog, audits.RESUME_BACKLOG_SQL),
    (audits.consumer_lag, audits.CONSUMER_LAG_SQL),
    (report_table.committed_snapshot, report_table.COMMITTED_SNAPSHOT_SQL),
    (report_table.latest_written_snapshot, report_table.LATEST_WRITTEN_SNAPSHOT_SQL),
    (report_table.account_series_lookup, report_table.ACCOUNT_SERIES_LOOKUP_SQL),
    (report_table.uncommitted_batch_audit, report_table.UNCOMMITTED_BATCH_AUDIT_SQL),
    (report_table.report_log_validation, report_table.REPORT_LOG_VALIDATION_SQL),
    (report_table.report_run_diff, report_table.REPORT_RUN_DIFF_SQL),
    (report_table.report_compaction, report_table.REPORT_COMPACTION_SQL),
    (report_table.keyed_upsert, report_table.KEYED_UPSERT_SQL),
    (backfills.hourly_report_backfill, backfills.HOURLY_REPORT_BACKFILL_SQL),
    (backfills.archive_backfill, backfills.ARCHIVE_BACKFILL_SQL),
    (backfills.full_history_report, backfills.FULL_HISTORY_REPORT_SQL),
    (backfills.events_hourly_report, backfills.EVENTS_HOURLY_REPORT_SQL),
    (backfills.account_statement, backfills.ACCOUNT_STATEMENT_SQL),
    (backfills.report_repair, backfills.REPORT_REPAIR_SQL),
    (changes.report_value_history, changes.REPORT_VALUE_HISTORY_SQL),
    (streams.report_live_compaction, streams.REPORT_LIVE_COMPACTION_SQL),
    (topic.topic_archiving, topic.TOPIC_ARCHIVING_SQL),
    (topic.quarantine_repair, topic.QUARANTINE_REPAIR_SQL),
    (arrivals.watermark_close, arrivals.WATERMARK_CLOSE_SQL),
    (arrivals.late_rows, arrivals.LATE_ROWS_SQL),
    (arrivals.watermark_timeline, arrivals.WATERMARK_TIMELINE_SQL),
    (arrivals.stream_batch_reconciliation, arrivals.STREAM_BATCH_RECONCILIATION_SQL),
    (arrivals.watermark_delay_tradeoff, arrivals.WATERMARK_DELAY_TRADEOFF_SQL),
    (changes.report_change_feed, changes.REPORT_CHANGE_FEED_SQL),
    (changes.daily_rollup_refresh, changes.DAILY_ROLLUP_REFRESH_SQL),
    (streams.report_stream_kafka_order, streams.REPORT_STREAM_KAFKA_ORDER_SQL),
    (streams.hourly_report_stream, streams.HOURLY_REPORT_STREAM_SQL),
    (streams.open_window_state, streams.OPEN_WINDOW_STATE_SQL),
    (streams.report_replay, streams.REPORT_REPLAY_SQL),
    (streams.events_closed_stream, streams.EVENTS_CLOSED_STREAM_SQL),
    (streams.message_stream_scan, streams.MESSAGE_STREAM_SCAN_SQL),
]

SCALES = os.environ.get("HOURWISE_TEST_SCALES", "sf0.01,odd").split(",")


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_equals_sql(spark, data_dir, scale, job, sql):
    folder = os.path.join(data_dir, scale)
    assert_same_rows(spark_rows(job(spark, folder)), duckdb_rows(folder, sql))
