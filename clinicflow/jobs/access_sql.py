"""Reference SQL (DuckDB) for the reports on access to care and on the two extracts."""

from __future__ import annotations

from clinicflow.jobs.appointment_sql import dmy, norm, title, with_detail
from clinicflow.operators.access import SHARED_COLUMNS

SLOT_CAPACITY_USE_SQL = f"""
WITH slots AS (
  SELECT site, specialty, doctor, {dmy('appt_date')} AS day, appt_time,
         bool_or(coalesce({title('status')} = 'Atendida', false)) AS attended,
         bool_or(booked_date IS NOT NULL) AS booked
  FROM agenda WHERE {dmy('appt_date')} IS NOT NULL GROUP BY ALL)
SELECT site, specialty, strftime(day, '%Y%m') AS period, count(*) AS slots,
       count(*) FILTER (WHERE attended) AS attended_slots,
       count(*) FILTER (WHERE NOT attended AND booked) AS lost_slots,
       count(*) FILTER (WHERE NOT attended AND NOT booked) AS unbooked_slots,
       count(*) FILTER (WHERE attended) / count(*) AS use_rate
FROM slots GROUP BY 1, 2, 3"""

CARE_DELAY_AFTER_CANCELLATION_SQL = f"""
WITH dated AS (
  SELECT appointment_id, patient_id, specialty, {dmy('appt_date')} AS appt_date,
         {title('status')} AS status
  FROM bookings WHERE patient_id IS NOT NULL AND {dmy('appt_date')} IS NOT NULL),
following AS (
  SELECT lost.patient_id, lost.specialty, lost.appt_date, min(seen.appt_date) AS attended_date
  FROM (SELECT DISTINCT patient_id, specialty, appt_date FROM dated) lost
  JOIN dated seen ON seen.patient_id = lost.patient_id AND seen.specialty = lost.specialty
                 AND seen.appt_date >= lost.appt_date AND seen.status = 'Atendida'
  GROUP BY ALL)
SELECT appointment_id, patient_id, specialty, appt_date, status, attended_date,
       attended_date - appt_date AS delay_days
FROM dated LEFT JOIN following USING (patient_id, specialty, appt_date)
WHERE status IN ('Cancelada', 'Incumplida')"""

PREFERRED_DATE_WAITS_SQL = with_detail(f"""
SELECT site, report_specialty, strftime(appt_date, '%Y%m') AS period, count(*) AS appointments,
       count({dmy('preferred_date')}) AS with_preference,
       avg(appt_date - {dmy('preferred_date')}) AS mean_days_from_preferred,
       avg(wait_days) FILTER (WHERE {dmy('preferred_date')} IS NOT NULL) AS mean_wait_days
FROM detail WHERE appt_date IS NOT NULL GROUP BY 1, 2, 3""")


def _value_sets(table: str) -> str:
    sets = ", ".join(f"list_sort(list(DISTINCT coalesce('=' || {c}, 'null'))) AS {c}"
                     for c in SHARED_COLUMNS)
    return (f"(SELECT appointment_id, count(*) AS n, {sets} FROM {table} "
            "WHERE appointment_id IS NOT NULL GROUP BY 1)")


_DIFFERING = "concat_ws(',', " + ", ".join(
    f"CASE WHEN b.{c} <> a.{c} THEN '{c}' END" for c in SHARED_COLUMNS) + ")"

EXTRACT_DISAGREEMENTS_SQL = f"""
SELECT * FROM (
  SELECT appointment_id, coalesce(b.n, 0) AS bookings_rows, coalesce(a.n, 0) AS agenda_rows,
         CASE WHEN a.n IS NULL THEN 'missing in agenda' WHEN b.n IS NULL THEN 'missing in bookings'
              WHEN {_DIFFERING} <> '' THEN 'different' END AS issue,
         CASE WHEN a.n IS NOT NULL AND b.n IS NOT NULL THEN {_DIFFERING} END AS differing
  FROM {_value_sets('bookings')} b FULL JOIN {_value_sets('agenda')} a USING (appointment_id))
WHERE issue IS NOT NULL"""


WAITING_LIST_BY_DAY_SQL = f"""
WITH waits AS (
  SELECT site, specialty, {dmy('booked_date')} AS booked_on, {dmy('appt_date')} AS due_on
  FROM bookings WHERE {dmy('booked_date')} < {dmy('appt_date')}),
days AS (SELECT site, specialty, booked_on AS day FROM waits
         UNION SELECT site, specialty, due_on FROM waits)
SELECT d.site, d.specialty, d.day, count(*) FILTER (WHERE booked_on = day) AS booked,
       count(*) FILTER (WHERE due_on = day) AS due,
       count(*) FILTER (WHERE booked_on <= day AND day < due_on) AS waiting,
       avg(day - booked_on) FILTER (WHERE booked_on <= day AND day < due_on) AS mean_days_waited
FROM days d JOIN waits w ON w.site IS NOT DISTINCT FROM d.site
                        AND w.specialty IS NOT DISTINCT FROM d.specialty
GROUP BY 1, 2, 3"""

# DuckDB measures edit distance in bytes.  Normalized services are in lower case, so each accented
# letter can stand as an upper-case one of a single byte without changing the distance.
_ONE_BYTE = "translate({x}, 'áéíóúüñ', 'AEIOUWN')"

CATALOG_GAP_SUGGESTIONS_SQL = with_detail(f"""
, lost AS (
  SELECT service, specialty, count(*) AS lost_rows FROM detail
  WHERE payer IS NOT NULL AND appt_date IS NOT NULL AND site IS NOT NULL
    AND NOT EXISTS (FROM cat1 WHERE service_key IS NOT DISTINCT FROM detail.service)
  GROUP BY 1, 2),
first_rows AS (
  SELECT {norm('service')} AS suggested_service, min(row_ordinal) AS row_ordinal
  FROM service_catalog WHERE service IS NOT NULL GROUP BY 1),
options AS (
  SELECT DISTINCT b.specialty, f.*, c.report_specialty, c.report_service, c.care_type
  FROM bookings b JOIN first_rows f ON {norm('b.service')} = f.suggested_service
  JOIN service_catalog c USING (row_ordinal)),
ranked AS (
  SELECT lost.*, suggested_service, levenshtein({_ONE_BYTE.format(x='service')},
           {_ONE_BYTE.format(x='suggested_service')})::INTEGER AS distance,
         row_ordinal, report_specialty, report_service, care_type
  FROM lost LEFT JOIN options ON lost.service IS NOT NULL
                             AND options.specialty IS NOT DISTINCT FROM lost.specialty)
SELECT service, specialty, lost_rows, suggested_service, distance, report_specialty,
       report_service, care_type
FROM ranked QUALIFY row_number() OVER (PARTITION BY service, specialty
                                       ORDER BY distance, row_ordinal) = 1""")
