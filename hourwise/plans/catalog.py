"""Every ready-made job by name, for the command line."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from hourwise.plans import arrivals, audits, backfills, changes, ingest, report_table, streams, topic

JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    fn.__name__: fn
    for fn in (
        ingest.csv_ingest, ingest.csv_quarantine, ingest.landing_csv_ingest,
        ingest.tumbling_window_assign, ingest.hourly_window_sum, ingest.csv_export,
        ingest.keyed_message_sink,
        audits.duplicate_resend_audit, audits.key_payload_mismatch, audits.offset_gap_audit,
        audits.event_time_disagreement, audits.relanded_file_audit, audits.resume_backlog,
        audits.consumer_lag,
        report_table.committed_snapshot, report_table.latest_written_snapshot,
        report_table.account_series_lookup, report_table.uncommitted_batch_audit,
        report_table.report_log_validation, report_table.report_run_diff,
        report_table.report_compaction, report_table.keyed_upsert,
        backfills.hourly_report_backfill, backfills.archive_backfill,
        backfills.full_history_report, backfills.events_hourly_report,
        backfills.account_statement, backfills.report_repair,
        topic.topic_archiving, topic.quarantine_repair,
        arrivals.watermark_close, arrivals.late_rows, arrivals.lateness_profile,
        arrivals.watermark_timeline, arrivals.stream_batch_reconciliation,
        arrivals.per_partition_watermark_report, arrivals.watermark_delay_tradeoff,
        changes.report_change_feed, changes.daily_rollup_refresh,
        changes.report_value_history, streams.report_live_compaction,
        streams.hourly_report_stream, streams.open_window_state, streams.report_replay,
        streams.events_closed_stream, streams.message_stream_scan,
        streams.native_watermark_report, streams.report_stream_kafka_order,
    )
}
