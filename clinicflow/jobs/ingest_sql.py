"""Reference SQL (DuckDB) for the landed booking file reports.

Each constant states what its report returns, over views named after the
tables; tests run it next to the Spark job and compare the rows.
"""

from __future__ import annotations

from clinicflow import schemas as S
from clinicflow.jobs.appointment_sql import dmy, with_summary
from clinicflow.operators.landing import EXPECTED_HEADER

DISTINCT_LINES = (
    "(SELECT batch_id, line_no, min(landed_at) AS landed_at, "
    "arg_min(file_name, landed_at) AS file_name, arg_min(line, landed_at) AS line "
    "FROM booking_feed_lines GROUP BY batch_id, line_no)")

# every field follows a comma once the line has one in front
SPLIT = """regexp_extract_all(',' || line, ',([^",]*(?:"[^"]*(?:"|$)[^",]*)*)', 1)"""

FIELDED_LINES = (
    f"(SELECT *, {SPLIT} AS fields, len({SPLIT})::INT AS field_count "
    f"FROM {DISTINCT_LINES} WHERE line_no > 1)")


def _unquote(x: str) -> str:
    value = (f"CASE WHEN length({x}) >= 2 AND starts_with({x}, '\"') AND ends_with({x}, '\"') "
             f"THEN replace({x}[2:length({x}) - 1], '\"\"', '\"') ELSE {x} END")
    return f"nullif({value}, '')"


PARSED_LINES_SQL = (
    "SELECT batch_id, line_no, file_name, landed_at, "
    + ", ".join(f"{_unquote(f'fields[{i + 1}]')} AS {c}"
                for i, c in enumerate(S.BOOKING_COLUMNS))
    + f" FROM {FIELDED_LINES} WHERE field_count = {len(S.BOOKING_COLUMNS)}")

BOOKING_FILE_INGEST_SQL = PARSED_LINES_SQL

BOOKING_LINE_QUARANTINE_SQL = (
    "SELECT batch_id, line_no, file_name, landed_at, field_count, line "
    f"FROM {FIELDED_LINES} WHERE field_count <> {len(S.BOOKING_COLUMNS)}")

LANDED_BOOKING_BATCHES_SQL = (
    "SELECT batch_id, min(file_name) AS file_name, min(landed_at) AS first_landed_at, "
    "count(DISTINCT landed_at) AS landings, "
    "count(DISTINCT CASE WHEN line_no > 1 THEN line_no END) AS data_lines, "
    "coalesce(bool_or(CASE WHEN line_no = 1 THEN "
    "lower(CASE WHEN starts_with(line, chr(65279)) THEN line[2:] ELSE line END) = "
    f"'{EXPECTED_HEADER.lower()}' END), false) AS header_ok "
    "FROM booking_feed_lines GROUP BY batch_id")

BOOKING_HISTORY_LOAD_SQL = f"""
WITH deliveries AS (
  SELECT batch_id, min(file_name) AS file_name, max(landed_at) AS landed_at,
         bool_or(line_no = 1 AND len({SPLIT}) = {len(S.BOOKING_COLUMNS)}) AS sound
  FROM booking_archive_lines GROUP BY 1),
last AS (
  SELECT batch_id FROM deliveries WHERE sound
  QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY landed_at DESC, batch_id DESC) = 1),
lines AS (
  SELECT DISTINCT 'archive' AS source, batch_id, line_no, file_name, line
  FROM booking_archive_lines WHERE batch_id IN (FROM last)
  UNION ALL SELECT 'nightly', batch_id, line_no, file_name, line FROM {DISTINCT_LINES}),
fielded AS (SELECT *, {SPLIT} AS fields FROM lines WHERE line_no > 1)
SELECT source, batch_id, line_no, file_name, """ + ", ".join(
    f"{_unquote(f'fields[{i + 1}]')} AS {c}" for i, c in enumerate(S.BOOKING_COLUMNS)
) + f" FROM fielded WHERE len(fields) = {len(S.BOOKING_COLUMNS)}"

_VALUES = [c for c in S.SUMMARY_COLUMNS if c not in S.GRAIN_NAMES]
_DIFFERING = ", ".join(f"CASE WHEN n.{c} IS DISTINCT FROM f.{c} THEN '{c}' END" for c in _VALUES)

# The summary of all landed lines against that of the lines that had landed by the next day.
RESTATED_DAILY_REPORTS_SQL = f"""
WITH landed AS ({BOOKING_FILE_INGEST_SQL}),
early AS (SELECT * FROM landed WHERE landed_at::DATE <= {dmy('appt_date')} + 1),
n AS ({with_summary('SELECT * FROM summary', bookings='landed')}),
f AS ({with_summary('SELECT * FROM summary', bookings='early')})
SELECT {', '.join(f'n.{c}' for c in S.GRAIN_NAMES)},
       CASE WHEN f.Fecha IS NULL THEN 'new' ELSE 'changed' END AS change,
       CASE WHEN f.Fecha IS NOT NULL THEN concat_ws(',', {_DIFFERING}) END AS differing,
       f.Programado AS Programado_before, n.Programado AS Programado_now,
       f.Reales AS Reales_before, n.Reales AS Reales_now
FROM n LEFT JOIN f ON {' AND '.join(f'n.{c} = f.{c}' for c in S.GRAIN_NAMES)}
WHERE f.Fecha IS NULL OR concat_ws(',', {_DIFFERING}) <> ''"""
