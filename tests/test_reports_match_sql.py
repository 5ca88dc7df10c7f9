"""Every report equals its reference SQL, run by DuckDB over the same Parquet tables.

Checked on the smallest scale and on the odd tables, whose nulls, repeated rows
and repeated keys exercise the cleaning, first-row-wins and slot-reuse rules.
"""

from __future__ import annotations

import os

import pytest

from clinicflow.jobs import access, access_sql
from clinicflow.jobs import appointment_sql as asql
from clinicflow.jobs import appointments as appt
from clinicflow.jobs import feed_sql as fsql
from clinicflow.jobs import feeds as feed
from clinicflow.jobs import ingest
from clinicflow.jobs import ingest_sql as isql
from tests.oracle import diff, duckdb_for

REPORTS = {
    "appointment_detail": (appt.appointment_detail, asql.APPOINTMENT_DETAIL_SQL),
    "reschedule_labels": (appt.reschedule_labels, asql.RESCHEDULE_LABELS_SQL),
    "daily_summary": (appt.daily_summary, asql.DAILY_SUMMARY_SQL),
    "nightly_appointment_report": (appt.nightly_appointment_report,
                                   asql.NIGHTLY_APPOINTMENT_REPORT_SQL),
    "open_slots_report": (appt.open_slots_report, asql.OPEN_SLOTS_SQL),
    "unmapped_services_report": (appt.unmapped_services_report, asql.UNMAPPED_SERVICES_SQL),
    "visit_type_error_report": (appt.visit_type_error_report, asql.VISIT_TYPE_ERRORS_SQL),
    "strict_history_run": (appt.strict_history_run, asql.STRICT_HISTORY_RUN_SQL),
    "summary_backfill_by_month": (appt.summary_backfill_by_month,
                                  asql.SUMMARY_BACKFILL_BY_MONTH_SQL),
    "single_payer_summary": (appt.single_payer_summary, asql.SINGLE_PAYER_SUMMARY_SQL),
    "summary_with_checks": (appt.summary_with_checks, asql.SUMMARY_WITH_CHECKS_SQL),
    "mean_waits": (appt.mean_waits, asql.MEAN_WAITS_SQL),
    "assigned_check": (appt.assigned_check, asql.ASSIGNED_CHECK_SQL),
    "attended_check": (appt.attended_check, asql.ATTENDED_CHECK_SQL),
    "reported_hours": (appt.reported_hours, asql.REPORTED_HOURS_SQL),
    "title_case_values": (appt.title_case_values, asql.TITLE_CASE_VALUES_SQL),
    "service_keys": (appt.service_keys, asql.SERVICE_KEYS_SQL),
    "duration_minutes": (appt.duration_minutes, asql.DURATION_MINUTES_SQL),
    "date_parse_audit": (appt.date_parse_audit, asql.DATE_PARSE_AUDIT_SQL),
    "wait_days": (appt.wait_days, asql.WAIT_DAYS_SQL),
    "agenda_enrichment": (appt.agenda_enrichment, asql.AGENDA_ENRICHMENT_SQL),
    "service_lookup": (appt.service_lookup, asql.SERVICE_LOOKUP_SQL),
    "ordered_detail_export": (appt.ordered_detail_export, asql.ORDERED_DETAIL_EXPORT_SQL),
    "preferred_date_parse": (appt.preferred_date_parse, asql.PREFERRED_DATE_PARSE_SQL),
    "summary_reconciliation": (appt.summary_reconciliation, asql.SUMMARY_RECONCILIATION_SQL),
    "catalog_first_wins": (appt.catalog_first_wins, asql.CATALOG_FIRST_WINS_SQL),
    "agenda_repeated_ids": (appt.agenda_repeated_ids, asql.AGENDA_REPEATED_IDS_SQL),
    "assigned_counts": (appt.assigned_counts, asql.ASSIGNED_COUNTS_SQL),
    "status_counts": (appt.status_counts, asql.STATUS_COUNTS_SQL),
    "reschedule_counts": (appt.reschedule_counts, asql.RESCHEDULE_COUNTS_SQL),
    "attended_visit_counts": (appt.attended_visit_counts, asql.ATTENDED_VISIT_COUNTS_SQL),
    "attended_affiliation_counts": (appt.attended_affiliation_counts,
                                    asql.ATTENDED_AFFILIATION_COUNTS_SQL),
    "visit_counts": (appt.visit_counts, asql.VISIT_COUNTS_SQL),
    "wait_day_sums": (appt.wait_day_sums, asql.WAIT_DAY_SUMS_SQL),
    "attended_assignment_counts": (appt.attended_assignment_counts,
                                   asql.ATTENDED_ASSIGNMENT_COUNTS_SQL),
    "effective_slots": (appt.effective_slots, asql.EFFECTIVE_SLOTS_SQL),
    "payer_wait_percentiles": (appt.payer_wait_percentiles, asql.PAYER_WAIT_PERCENTILES_SQL),
    "slot_churn_by_doctor_day": (appt.slot_churn_by_doctor_day,
                                 asql.SLOT_CHURN_BY_DOCTOR_DAY_SQL),
    "day_windows": (feed.day_windows, fsql.DAY_WINDOWS_SQL),
    "month_windows": (feed.month_windows, fsql.MONTH_WINDOWS_SQL),
    "period_keys": (feed.period_keys, fsql.PERIOD_KEYS_SQL),
    "year_days": (feed.year_days, fsql.YEAR_DAYS_SQL),
    "resolved_windows": (feed.resolved_windows, fsql.RESOLVED_WINDOWS_SQL),
    "period_labels": (feed.period_labels, fsql.PERIOD_LABELS_SQL),
    "feed_run_backfill": (feed.feed_run_backfill, fsql.FEED_RUN_BACKFILL_SQL),
    "record_lateness_profile": (feed.record_lateness_profile,
                                fsql.RECORD_LATENESS_PROFILE_SQL),
    "stale_extract_rerun": (feed.stale_extract_rerun, fsql.STALE_EXTRACT_RERUN_SQL),
    "nightly_schedule_run": (feed.nightly_schedule_run, fsql.NIGHTLY_SCHEDULE_RUN_SQL),
    "feed_run_gaps": (feed.feed_run_gaps, fsql.FEED_RUN_GAPS_SQL),
    "day_feed_extract": (feed.day_feed_extract, fsql.DAY_FEED_EXTRACT_SQL),
    "month_feed_extract": (feed.month_feed_extract, fsql.MONTH_FEED_EXTRACT_SQL),
    "readmission_lookback_extract": (feed.readmission_lookback_extract,
                                     fsql.READMISSION_LOOKBACK_EXTRACT_SQL),
    "year_feed_extract": (feed.year_feed_extract, fsql.YEAR_FEED_EXTRACT_SQL),
    "snapshot_feed_extract": (feed.snapshot_feed_extract, fsql.SNAPSHOT_FEED_EXTRACT_SQL),
    "publish_extract_by_period": (feed.publish_extract_by_period,
                                  fsql.PUBLISH_EXTRACT_BY_PERIOD_SQL),
    "truncate_long_text": (feed.truncate_long_text, fsql.TRUNCATE_LONG_TEXT_SQL),
    "csv_extract_roundtrip": (feed.csv_extract_roundtrip, fsql.CSV_EXTRACT_ROUNDTRIP_SQL),
    "booking_file_ingest": (ingest.booking_file_ingest, isql.BOOKING_FILE_INGEST_SQL),
    "booking_line_quarantine": (ingest.booking_line_quarantine,
                                isql.BOOKING_LINE_QUARANTINE_SQL),
    "landed_booking_batches": (ingest.landed_booking_batches, isql.LANDED_BOOKING_BATCHES_SQL),
    "booking_history_load": (ingest.booking_history_load, isql.BOOKING_HISTORY_LOAD_SQL),
    "restated_daily_reports": (ingest.restated_daily_reports, isql.RESTATED_DAILY_REPORTS_SQL),
    "waiting_list_by_day": (access.waiting_list_by_day, access_sql.WAITING_LIST_BY_DAY_SQL),
    "slot_capacity_use": (access.slot_capacity_use, access_sql.SLOT_CAPACITY_USE_SQL),
    "care_delay_after_cancellation": (access.care_delay_after_cancellation,
        access_sql.CARE_DELAY_AFTER_CANCELLATION_SQL),
    "preferred_date_waits": (access.preferred_date_waits, access_sql.PREFERRED_DATE_WAITS_SQL),
    "catalog_gap_suggestions": (access.catalog_gap_suggestions,
                                access_sql.CATALOG_GAP_SUGGESTIONS_SQL),
    "extract_disagreements": (access.extract_disagreements, access_sql.EXTRACT_DISAGREEMENTS_SQL),
}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_dir):
    path = os.path.join(data_dir, request.param)
    return path, duckdb_for(path)


@pytest.mark.parametrize("name", sorted(REPORTS))
def test_report_matches_sql(spark, tables, name):
    path, con = tables
    job, sql = REPORTS[name]
    problem = diff(job(spark, path), con, sql)
    assert problem is None, f"{name}: {problem}"
