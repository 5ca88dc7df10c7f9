"""Reference SQL (DuckDB dialect) for the feed-window and extract reports."""

from __future__ import annotations

from clinicflow import schemas as S
from clinicflow.jobs.appointment_sql import STRICT_HISTORY_RUN_SQL

RUNS = ("(SELECT r.*, f.* EXCLUDE (feed_id) FROM extract_runs r JOIN feed_specs f "
        "USING (feed_id) WHERE r.as_of IS NOT NULL)")
DAY_RUNS = (f"(SELECT * FROM {RUNS} WHERE start_day IS NOT NULL AND end_day IS NOT NULL "
            "AND add_day IS NOT NULL)")

DAY_WINDOWS_SQL = (
    "SELECT run_id, feed_id, (as_of + start_day)::DATE AS start_date, "
    "(as_of + end_day)::DATE AS end_date, (as_of + end_day + add_day)::DATE AS add_date "
    f"FROM {DAY_RUNS}")

MONTH_WINDOWS_SQL = (
    "SELECT run_id, feed_id, date_trunc('month', as_of + start_day)::DATE AS start_monthly, "
    "last_day(as_of + end_day)::DATE AS end_monthly, "
    "(last_day(as_of + end_day) + 1)::DATE AS add_monthly "
    f"FROM {DAY_RUNS}")

PERIOD_KEYS_SQL = (
    "SELECT run_id, strftime(as_of + start_day, '%Y%m') AS year_month, "
    f"strftime(as_of + start_day, '%Y') AS year FROM {DAY_RUNS}")

YEAR_DAYS_SQL = (
    "SELECT run_id, (as_of - date_trunc('year', as_of + start_day)::DATE)::INTEGER "
    f"AS year_days FROM {DAY_RUNS}")

_W_START = ("CASE WHEN kind = 'month' THEN date_trunc('month', as_of + start_day)::DATE "
            "ELSE (as_of + start_day)::DATE END")
_W_END = ("CASE WHEN kind = 'month' THEN last_day(as_of + end_day)::DATE "
          "ELSE (as_of + end_day)::DATE END")
_W_ADD = ("CASE WHEN kind = 'month' THEN (last_day(as_of + end_day) + 1)::DATE "
          "ELSE (as_of + end_day + add_day)::DATE END")

RESOLVED_WINDOWS_SQL = (
    f"SELECT run_id, kind, {_W_START} AS window_start, {_W_END} AS window_end, "
    f"{_W_ADD} AS window_add FROM {DAY_RUNS}")

_ANY_START = (f"CASE WHEN kind = 'year' THEN make_date(year, 1, 1) "
              f"WHEN kind = 'snapshot' THEN NULL ELSE {_W_START} END")
_ANY_END = (f"CASE WHEN kind = 'year' THEN make_date(year, 12, 31) "
            f"WHEN kind = 'snapshot' THEN NULL ELSE {_W_END} END")
_LABEL = ("CASE label_kind "
          "WHEN 'range' THEN name || '_' || strftime(w_start, '%Y%m%d') || '_' || "
          "strftime(w_end, '%Y%m%d') "
          "WHEN 'month' THEN name || '_' || strftime(as_of + start_day, '%Y%m') "
          "WHEN 'year' THEN name || '_' || CAST(year AS VARCHAR) "
          "WHEN 'bare' THEN name END")
RUN_WINDOWS = f"(SELECT *, {_ANY_START} AS w_start, {_ANY_END} AS w_end FROM {RUNS})"

PERIOD_LABELS_SQL = f"SELECT run_id, feed_id, {_LABEL} AS period_label FROM {RUN_WINDOWS}"

FEED_RUN_BACKFILL_SQL = (
    f"WITH w AS (SELECT * FROM {RUN_WINDOWS} WHERE source_table = 'source_records') "
    "SELECT w.run_id, w.feed_id, w.name, w.w_start AS window_start, w.w_end AS window_end, "
    f"{_LABEL.replace('name', 'w.name')} AS period_label, "
    "(SELECT count(*) FROM source_records s WHERE s.feed_id = w.feed_id AND "
    "(w.kind = 'snapshot' OR s.record_date BETWEEN w.w_start AND w.w_end))::BIGINT AS rows "
    "FROM w")


def latest_run(feed_name: str) -> str:
    """The latest logged run date of a feed, the default as-of date of its job."""
    return ("(SELECT max(as_of) FROM extract_runs WHERE feed_id = "
            f"(SELECT feed_id FROM feed_specs WHERE name = '{feed_name}'))")


_RECORD_COLS = ", ".join(S.SOURCE_RECORD_COLUMNS)


def _truncated_cols() -> str:
    cols = []
    for f in S.SOURCE_RECORDS_SCHEMA.fields:
        if f.dataType.typeName() == "string":
            cols.append(f"CASE WHEN length({f.name}) > 1000 THEN substring({f.name}, 1, 1000) "
                        f"|| '...[TRUNCADO]' ELSE {f.name} END AS {f.name}")
        else:
            cols.append(f.name)
    return ", ".join(cols)


TRUNCATED_COLUMNS = _truncated_cols()

TRUNCATE_LONG_TEXT_SQL = f"SELECT {TRUNCATED_COLUMNS} FROM source_records"


def _feed_extract(feed: str, start: str, end: str, label: str, truncate: bool) -> str:
    cols = TRUNCATED_COLUMNS if truncate else _RECORD_COLS
    return (f"SELECT {cols}, {label} AS period_label FROM source_records WHERE feed_id = "
            f"(SELECT feed_id FROM feed_specs WHERE name = '{feed}') AND record_date "
            f"BETWEEN {start} AND {end}")


_CFU = latest_run("clinical_form_usage")
DAY_FEED_EXTRACT_SQL = _feed_extract(
    "clinical_form_usage", f"({_CFU} - 1)", f"({_CFU} - 1)",
    f"'clinical_form_usage_' || strftime({_CFU} - 1, '%Y%m%d') || '_' || "
    f"strftime({_CFU} - 1, '%Y%m%d')", True)

_IC = latest_run("inpatient_consults")
MONTH_FEED_EXTRACT_SQL = _feed_extract(
    "inpatient_consults", f"date_trunc('month', {_IC} - 1)::DATE", f"last_day({_IC} - 1)",
    f"'inpatient_consults_' || strftime(date_trunc('month', {_IC} - 1), '%Y%m%d') || '_' || "
    f"strftime(last_day({_IC} - 1), '%Y%m%d')", True)

_RA = latest_run("readmissions")
READMISSION_LOOKBACK_EXTRACT_SQL = _feed_extract(
    "readmissions", f"date_trunc('month', {_RA} - 15)::DATE", f"last_day({_RA} - 1)",
    f"'readmissions_' || strftime(date_trunc('month', {_RA} - 15), '%Y%m%d') || '_' || "
    f"strftime(last_day({_RA} - 1), '%Y%m%d')", True)

YEAR_FEED_EXTRACT_SQL = (
    f"SELECT {_RECORD_COLS}, 'contract_obligations_' || CAST(f.year AS VARCHAR) AS period_label "
    "FROM source_records s JOIN feed_specs f USING (feed_id) "
    "WHERE f.name = 'contract_obligations' AND s.record_date BETWEEN make_date(f.year, 1, 1) "
    "AND make_date(f.year, 12, 31)")

SNAPSHOT_FEED_EXTRACT_SQL = (
    f"SELECT {_RECORD_COLS}, 'pharmacy_inventory' AS period_label FROM source_records "
    "WHERE feed_id = (SELECT feed_id FROM feed_specs WHERE name = 'pharmacy_inventory')")

PUBLISH_EXTRACT_BY_PERIOD_SQL = (
    f"SELECT {', '.join('s.' + c for c in S.SOURCE_RECORD_COLUMNS)}, f.name AS feed_name, "
    "strftime(s.record_date, '%Y%m') AS period FROM source_records s "
    "LEFT JOIN feed_specs f USING (feed_id)")

CSV_EXTRACT_ROUNDTRIP_SQL = f"SELECT {_RECORD_COLS} FROM source_records"

WORKBOOK_IMPORT_VALUES_SQL = f"SELECT {_RECORD_COLS} FROM source_records"

RECORD_LATENESS_PROFILE_SQL = (
    "SELECT feed_id, strftime(record_date, '%Y%m') AS period, count(*)::BIGINT AS rows, "
    + ", ".join(f"count(*) FILTER (WHERE CAST(recorded_at AS DATE) - record_date > {d})::BIGINT "
                f"AS late_{d}d" for d in (1, 7, 30))
    + ", max(CAST(recorded_at AS DATE) - record_date) AS max_late_days "
    "FROM source_records WHERE record_date IS NOT NULL GROUP BY 1, 2")

FEED_RUN_GAPS_SQL = (
    "WITH dated AS (SELECT * FROM extract_runs WHERE as_of IS NOT NULL), "
    "nights AS (SELECT feed_id, "
    "CAST(unnest(generate_series(min(as_of), max(as_of), INTERVAL 1 DAY)) AS DATE) AS d "
    "FROM dated GROUP BY feed_id) "
    "SELECT n.feed_id, f.name, n.d AS missing_date FROM nights n "
    "LEFT JOIN feed_specs f USING (feed_id) "
    "WHERE NOT EXISTS (SELECT 1 FROM dated r WHERE r.feed_id = n.feed_id AND r.as_of = n.d "
    "AND r.outcome IN ('ok', 'manual'))")

STALE_EXTRACT_RERUN_SQL = (
    f"WITH w AS (SELECT *, {_LABEL} AS period_label FROM {RUN_WINDOWS} "
    "WHERE source_table = 'source_records' AND outcome <> 'failed' "
    "QUALIFY row_number() OVER (PARTITION BY feed_id, period_label "
    "ORDER BY started_at DESC, run_id DESC) = 1), "
    "counted AS (SELECT w.feed_id, w.period_label, w.run_id AS last_run_id, "
    "count(*) FILTER (WHERE s.recorded_at <= w.started_at) AS published_rows, "
    "count(s.record_id) AS current_rows FROM w LEFT JOIN source_records s "
    "ON s.feed_id = w.feed_id AND (w.kind = 'snapshot' OR s.record_date BETWEEN w.w_start AND w.w_end) "
    "GROUP BY 1, 2, 3) "
    "SELECT *, current_rows - published_rows AS missing_rows, current_rows > published_rows AS stale "
    "FROM counted")


_LONG_VALUES = " + ".join(
    f"coalesce((length({c}) > 1000)::INT, 0)"
    for c in ("site", "service", "document_code", "patient_id", "description", "observations"))

# One night's results: every feed on source_records, and the appointment report of the day before.
NIGHTLY_SCHEDULE_RUN_SQL = f"""
WITH night AS (SELECT max(as_of) AS as_of FROM extract_runs),
feeds AS (SELECT f.*, night.as_of FROM feed_specs f, night WHERE source_table = 'source_records'),
windows AS (SELECT *, {_ANY_START} AS w_start, {_ANY_END} AS w_end FROM feeds),
labelled AS (SELECT *, {_LABEL} AS period_label FROM windows)
SELECT l.as_of, l.feed_id, l.name, l.period_label, l.period_label || '.' || l.file_ext AS file_name,
       count(s.record_id) AS source_rows,
       coalesce(sum(CASE WHEN l.truncate THEN {_LONG_VALUES} END), 0) AS cut_values,
       'published' AS outcome
FROM labelled l LEFT JOIN source_records s
  ON s.feed_id = l.feed_id AND (l.kind = 'snapshot' OR s.record_date BETWEEN l.w_start AND l.w_end)
GROUP BY ALL
UNION ALL
SELECT night.as_of, NULL, 'Consulta_pivote', label, label || '.xlsx', coalesce(bookings_rows, 0), 0,
       coalesce(outcome, 'published')
FROM (SELECT as_of, 'Consulta_pivote_' || strftime(as_of - 1, '%Y%m%d') || '_'
             || strftime(as_of - 1, '%Y%m%d') AS label FROM night) night
LEFT JOIN ({STRICT_HISTORY_RUN_SQL}) judged ON judged.as_of = night.as_of"""
