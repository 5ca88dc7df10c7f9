"""Reference SQL (DuckDB dialect) for the appointment reports.

Each constant states, over tables registered as views under their own names, what
one report returns.  It is written independently of the Spark plans, step by step
(separate aggregates and left joins for the summary), and serves as a test oracle.
"""

from __future__ import annotations

from clinicflow import schemas as S
from clinicflow.functions.text import EDGE_SPACE_PATTERN, WORD_RUNS_PATTERN

DUCKDB_TITLE = (
    "array_to_string(list_transform(regexp_extract_all({x}, '" + WORD_RUNS_PATTERN + "'), "
    "lambda w: CASE WHEN regexp_matches(w, '^\\pL') THEN upper(substring(w, 1, 1)) || "
    "lower(substring(w, 2)) ELSE w END), '')"
)
DUCKDB_STRIP = "regexp_replace({x}, '" + EDGE_SPACE_PATTERN + "', '', 'g')"
DUCKDB_DATE = ("(CASE WHEN regexp_full_match({x}, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') "
               "THEN try_strptime({x}, '%d/%m/%Y')::DATE END)")
DUCKDB_DURATION_OK = (
    "(regexp_full_match({x}, '([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})') "
    "AND TRY_CAST(regexp_extract({x}, '([0-9]{1,2}):', 1) AS INT) <= 23 "
    "AND TRY_CAST(regexp_extract({x}, ':([0-9]{1,2}):', 1) AS INT) <= 59 "
    "AND TRY_CAST(regexp_extract({x}, ':([0-9]{1,2})$', 1) AS INT) <= 59)"
)
DUCKDB_MINUTES = (
    "(CASE WHEN " + DUCKDB_DURATION_OK + " THEN TRY_CAST(regexp_extract({x}, '([0-9]{1,2}):', 1) AS INT)"
    " * 60 + TRY_CAST(regexp_extract({x}, ':([0-9]{1,2}):', 1) AS INT) END)"
)
DUCKDB_ID_VALUE = ("(CASE WHEN regexp_full_match({x}, '[0-9]{1,38}') "
                   "THEN CAST({x} AS DECIMAL(38,0)) END)")


def title(x: str) -> str:
    return DUCKDB_TITLE.replace("{x}", x)


def strip(x: str) -> str:
    return DUCKDB_STRIP.replace("{x}", x)


def norm(x: str) -> str:
    return strip(f"lower({x})")


def dmy(x: str) -> str:
    return DUCKDB_DATE.replace("{x}", x)


def minutes(x: str) -> str:
    return DUCKDB_MINUTES.replace("{x}", x)


def duration_ok(x: str) -> str:
    return DUCKDB_DURATION_OK.replace("{x}", x)


def id_value(x: str) -> str:
    return DUCKDB_ID_VALUE.replace("{x}", x)


def _cols(names, prefix="") -> str:
    return ", ".join(prefix + n for n in names)


def _tiebreak() -> list[str]:
    rest = [c for c in S.AUDIT_COLUMNS + ["wait_days"]
            if c not in S.SLOT_KEYS and c != "appointment_id" and c not in S.LABEL_TIEBREAK]
    return S.LABEL_TIEBREAK + rest


def detail_ctes(bookings: str = "bookings", agenda: str = "agenda") -> str:
    """CTEs up to ``looked`` (audit stage), ``filled`` and ``detail`` (typed dates)."""
    booking_select = ", ".join(
        title(c) + f" AS {c}" if c in ("status", "visit_type", "affiliation") else c
        for c in S.BOOKING_COLUMNS)
    slot_select = ", ".join(c if c in S.OPEN_SLOT_COLUMNS else f"NULL::VARCHAR AS {c}"
                            for c in S.BOOKING_COLUMNS)
    looked_select = ", ".join(
        f"{norm('e.service')} AS service" if c == "service"
        else f"{minutes('e.duration')} AS duration" if c == "duration"
        else f"e.{c}" for c in S.BOOKING_COLUMNS + S.AGENDA_ATTRIBUTES)
    dated_select = ", ".join(
        f"{dmy(c)} AS {c}" if c in S.DMY_DATE_COLUMNS else c for c in S.AUDIT_COLUMNS)
    order = ", ".join(f"{c} ASC NULLS LAST" for c in _tiebreak())
    return f"""
b AS (SELECT {booking_select} FROM {bookings}),
slots AS (SELECT {_cols(S.OPEN_SLOT_COLUMNS)} FROM {agenda}
          WHERE booked_date IS NULL OR {strip('booked_date')} = ''),
combined AS (SELECT * FROM b UNION ALL SELECT {slot_select} FROM slots),
attrs AS (SELECT appointment_id AS a_id, {title('assignment_type')} AS assignment_type,
                 nationality, neighbourhood_code, neighbourhood, district_code, district
          FROM {agenda} WHERE appointment_id IS NOT NULL),
enriched AS (SELECT combined.*, {_cols(S.AGENDA_ATTRIBUTES, 'attrs.')}
             FROM combined LEFT JOIN attrs ON combined.appointment_id = attrs.a_id),
cat_ranked AS (SELECT {norm('service')} AS service_key, report_specialty, report_service,
                      care_type,
                      row_number() OVER (PARTITION BY {norm('service')}
                                         ORDER BY row_ordinal) AS rn
               FROM service_catalog),
cat1 AS (SELECT * FROM cat_ranked WHERE rn = 1),
looked AS (SELECT {looked_select}, cat1.report_specialty, cat1.report_service, cat1.care_type
           FROM enriched e LEFT JOIN cat1
             ON {norm('e.service')} IS NOT DISTINCT FROM cat1.service_key),
filled AS (SELECT * REPLACE (coalesce(report_specialty, service) AS report_specialty,
                             coalesce(report_service, service) AS report_service)
           FROM looked),
dated AS (SELECT {dated_select} FROM filled),
waited AS (SELECT *, (appt_date - booked_date)::INTEGER AS wait_days FROM dated),
ordered AS (SELECT *,
              (site IS NOT NULL AND specialty IS NOT NULL AND doctor IS NOT NULL
               AND appt_date IS NOT NULL AND appt_time IS NOT NULL) AS complete_slot,
              lag(status) OVER w AS prev_status,
              row_number() OVER w AS slot_pos
            FROM waited
            WINDOW w AS (PARTITION BY site, specialty, doctor, appt_date, appt_time
                         ORDER BY {id_value('appointment_id')} ASC NULLS LAST,
                                  appointment_id ASC NULLS LAST, {order})),
detail AS (SELECT {_cols(S.AUDIT_COLUMNS)}, wait_days,
             CASE WHEN NOT complete_slot OR slot_pos = 1 THEN status
                  WHEN prev_status = 'Cancelada' THEN 'Reprogramada'
                  WHEN status = 'Cancelada' THEN 'No Reprogramada'
                  ELSE status END AS reschedule
           FROM ordered)"""


def _fmt(c: str) -> str:
    return f"strftime({c}, '%d/%m/%Y') AS {c}"


def detail_text_select() -> str:
    return ", ".join(_fmt(c) if c in S.DMY_DATE_COLUMNS else c for c in S.DETAIL_COLUMNS)


GRAIN_NOT_NULL = " AND ".join(f"{k} IS NOT NULL" for k in S.GRAIN_KEYS)
GRAIN = ", ".join(S.GRAIN_KEYS)


def _pivot(name: str, column: str, values: list[str], where: str = "") -> str:
    cols = ", ".join(
        f"(count(*) FILTER (WHERE {column} = '{v}'))::BIGINT AS {v.lower().replace(' ', '_')}"
        for v in values)
    extra = f" AND {where}" if where else ""
    return (f"{name} AS (SELECT {GRAIN}, {cols} FROM detail WHERE {GRAIN_NOT_NULL} "
            f"AND {column} IS NOT NULL{extra} GROUP BY {GRAIN})")


def measure_ctes() -> str:
    """The eight per-grain measure tables, each its own aggregate."""
    sums = ", ".join(
        f"coalesce(sum(wait_days) FILTER (WHERE visit_type = '{v}'), 0)::BIGINT AS "
        f"{v.lower().replace(' ', '_')}" for v in S.VISIT_VALUES)
    return ",\n".join([
        f"assigned AS (SELECT {GRAIN}, count(*)::BIGINT AS assigned FROM detail "
        f"WHERE {GRAIN_NOT_NULL} GROUP BY {GRAIN})",
        _pivot("status_m", "status", S.STATUS_VALUES),
        _pivot("resched_m", "reschedule", S.RESCHEDULE_VALUES),
        _pivot("att_visit_m", "visit_type", S.VISIT_VALUES, "status = 'Atendida'"),
        _pivot("att_aff_m", "affiliation", S.AFFILIATION_VALUES, "status = 'Atendida'"),
        _pivot("visit_m", "visit_type", S.VISIT_VALUES),
        f"wait_m AS (SELECT {GRAIN}, {sums} FROM detail WHERE {GRAIN_NOT_NULL} "
        f"AND visit_type IS NOT NULL GROUP BY {GRAIN})",
        _pivot("att_assign_m", "assignment_type", S.ASSIGNMENT_VALUES, "status = 'Atendida'"),
    ])


def summary_cte() -> str:
    using = f"USING ({GRAIN})"
    return f"""summary AS (
  SELECT payer AS Responsable, appt_date AS Fecha, care_type AS Tipo, site AS Sede,
         report_service AS Nieto,
         assigned AS Programado,
         assigned - resched_m.no_reprogramada - resched_m.reprogramada - att_assign_m.extra
           - status_m.inatencion AS Reales,
         assigned AS Asignadas, resched_m.reprogramada AS Reprogramada,
         status_m.cancelada AS Cancelada, status_m.inatencion AS Inatencion,
         status_m.incumplida AS Inasistencia,
         att_visit_m.primer_vez AS Primer_Vez, att_visit_m.control AS Control,
         att_aff_m.vinculado AS Vinculado, att_aff_m.subsidiado AS Subsidiado,
         att_aff_m.contributivo AS Contributivo, att_aff_m.otro AS Otro,
         visit_m.primer_vez AS asig_primer_vez, wait_m.primer_vez AS dias_primer_vez,
         visit_m.control AS asig_control, wait_m.control AS dias_control
  FROM assigned
  LEFT JOIN status_m {using} LEFT JOIN resched_m {using} LEFT JOIN att_visit_m {using}
  LEFT JOIN att_aff_m {using} LEFT JOIN visit_m {using} LEFT JOIN wait_m {using}
  LEFT JOIN att_assign_m {using})"""


def with_detail(tail: str, bookings: str = "bookings", agenda: str = "agenda") -> str:
    return f"WITH {detail_ctes(bookings, agenda)}\n{tail}"


def with_summary(tail: str, bookings: str = "bookings", agenda: str = "agenda") -> str:
    return (f"WITH {detail_ctes(bookings, agenda)},\n{measure_ctes()},\n{summary_cte()}\n"
            f"{tail}")


SUMMARY_SELECT = ", ".join(S.SUMMARY_COLUMNS)

APPOINTMENT_DETAIL_SQL = with_detail(f"SELECT {detail_text_select()} FROM detail")

RESCHEDULE_LABELS_SQL = with_detail(
    "SELECT appointment_id, site, specialty, doctor, appt_date, appt_time, status, reschedule "
    "FROM detail")

DAILY_SUMMARY_SQL = with_summary(f"SELECT {SUMMARY_SELECT} FROM summary")

OPEN_SLOTS_SQL = (f"SELECT {_cols(S.OPEN_SLOT_COLUMNS)} FROM agenda "
                  f"WHERE booked_date IS NULL OR {strip('booked_date')} = ''")

UNMAPPED_SERVICES_SQL = with_detail(
    f"SELECT {_cols(S.AUDIT_COLUMNS)} FROM looked WHERE report_specialty IS NULL "
    "OR report_service IS NULL OR care_type IS NULL")

VISIT_TYPE_ERRORS_SQL = with_detail(
    f"SELECT {_cols(S.AUDIT_COLUMNS)} FROM filled WHERE visit_type = 'Remision' "
    "OR (visit_type IS NULL AND patient_id IS NOT NULL)")

TOP_PAYER_SQL = ("(SELECT payer FROM bookings WHERE payer IS NOT NULL GROUP BY payer "
                 "ORDER BY count(*) DESC, payer LIMIT 1)")

SINGLE_PAYER_SUMMARY_SQL = (
    "WITH " + f"pb AS (SELECT * FROM bookings WHERE payer = {TOP_PAYER_SQL}),\n"
    f"pa AS (SELECT * FROM agenda WHERE payer = {TOP_PAYER_SQL}),\n"
    + detail_ctes("pb", "pa") + ",\n" + measure_ctes() + ",\n" + summary_cte()
    + f"\nSELECT {SUMMARY_SELECT} FROM summary")

_MEAN_PV = ("CASE WHEN asig_primer_vez = 0 THEN 0.0 "
            "ELSE dias_primer_vez::DOUBLE / asig_primer_vez END")
_MEAN_C = "CASE WHEN asig_control = 0 THEN 0.0 ELSE dias_control::DOUBLE / asig_control END"
_VAL1 = ("CASE WHEN asig_primer_vez + asig_control = Asignadas THEN 'Ok' ELSE 'Error' END")
_VAL2 = ("CASE WHEN Vinculado + Subsidiado + Contributivo + Otro = Primer_Vez + Control "
         "THEN 'Ok' ELSE 'Error' END")
_KEYS = ", ".join(S.GRAIN_NAMES)

SUMMARY_WITH_CHECKS_SQL = with_summary(
    f"SELECT {', '.join(S.SUMMARY_COLUMNS[:18])}, Asignadas / 3.0 AS horas_inf, "
    f"asig_primer_vez, dias_primer_vez, {_MEAN_PV} AS mean_wait_primer_vez, "
    f"asig_control, dias_control, {_MEAN_C} AS mean_wait_control, "
    f"{_VAL1} AS val1, {_VAL2} AS val2 FROM summary")

MEAN_WAITS_SQL = with_summary(
    f"SELECT {_KEYS}, {_MEAN_PV} AS mean_wait_primer_vez, {_MEAN_C} AS mean_wait_control "
    "FROM summary")
ASSIGNED_CHECK_SQL = with_summary(f"SELECT {_KEYS}, {_VAL1} AS val1 FROM summary")
ATTENDED_CHECK_SQL = with_summary(f"SELECT {_KEYS}, {_VAL2} AS val2 FROM summary")
REPORTED_HOURS_SQL = with_summary(
    f"SELECT {_KEYS}, Asignadas, Asignadas / 3.0 AS horas_inf FROM summary")

ASSIGNED_COUNTS_SQL = with_summary(f"SELECT {GRAIN}, assigned FROM assigned")
STATUS_COUNTS_SQL = with_summary(
    f"SELECT {GRAIN}, atendida, cancelada, inatencion, incumplida FROM status_m")
RESCHEDULE_COUNTS_SQL = with_summary(
    f"SELECT {GRAIN}, atendida, cancelada, inatencion, incumplida, no_reprogramada, "
    "reprogramada FROM resched_m")
ATTENDED_VISIT_COUNTS_SQL = with_summary(
    f"SELECT {GRAIN}, control, primer_vez, remision FROM att_visit_m")
ATTENDED_AFFILIATION_COUNTS_SQL = with_summary(
    f"SELECT {GRAIN}, contributivo, otro, subsidiado, vinculado FROM att_aff_m")
VISIT_COUNTS_SQL = with_summary(f"SELECT {GRAIN}, control, primer_vez, remision FROM visit_m")
WAIT_DAY_SUMS_SQL = with_summary(f"SELECT {GRAIN}, control, primer_vez, remision FROM wait_m")
ATTENDED_ASSIGNMENT_COUNTS_SQL = with_summary(
    f"SELECT {GRAIN}, extra, normal FROM att_assign_m")
EFFECTIVE_SLOTS_SQL = with_summary(
    "SELECT Responsable AS payer, Fecha AS appt_date, Tipo AS care_type, Sede AS site, "
    "Nieto AS report_service, Asignadas AS assigned, Reales AS reales FROM summary")

SUMMARY_RECONCILIATION_SQL = with_summary(
    "SELECT d.appt_date, d.detail_rows, s.summary_assigned, "
    "coalesce(d.detail_rows = s.summary_assigned, false) AS balanced FROM "
    f"(SELECT appt_date, count(*)::BIGINT AS detail_rows FROM detail WHERE {GRAIN_NOT_NULL} "
    "GROUP BY appt_date) d LEFT JOIN "
    "(SELECT Fecha AS appt_date, sum(Asignadas)::BIGINT AS summary_assigned FROM summary "
    "GROUP BY Fecha) s USING (appt_date)")

ORDERED_DETAIL_EXPORT_SQL = with_detail(
    f"SELECT {detail_text_select()}, row_number() OVER (ORDER BY site ASC NULLS LAST, "
    "specialty ASC NULLS LAST, doctor ASC NULLS LAST, appt_date ASC NULLS LAST, "
    f"appt_time ASC NULLS LAST, {id_value('appointment_id')} ASC NULLS LAST, "
    "appointment_id ASC NULLS LAST, "
    + ", ".join(f"{c} ASC NULLS LAST" for c in S.DETAIL_COLUMNS
                if c not in S.SLOT_KEYS + ["appointment_id"])
    + ") AS export_position FROM detail")

TITLE_CASE_VALUES_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS source_table, '{c}' AS column, {c} AS raw, {title(c)} AS titled, "
    f"count(*)::BIGINT AS rows FROM {t} GROUP BY {c}"
    for t, c in [("bookings", "status"), ("bookings", "visit_type"),
                 ("bookings", "affiliation"), ("agenda", "status"), ("agenda", "visit_type"),
                 ("agenda", "assignment_type")])

SERVICE_KEYS_SQL = (
    "WITH v AS (SELECT service AS raw, count(*)::BIGINT AS rows FROM "
    "(SELECT service FROM bookings UNION ALL SELECT service FROM agenda) GROUP BY service), "
    f"k AS (SELECT DISTINCT {norm('service')} AS key FROM service_catalog) "
    f"SELECT raw, {norm('raw')} AS service_key, rows, "
    f"EXISTS (SELECT 1 FROM k WHERE k.key IS NOT DISTINCT FROM {norm('raw')}) AS mapped FROM v")

DURATION_MINUTES_SQL = (
    "WITH v AS (SELECT duration AS raw, count(*)::BIGINT AS rows FROM "
    "(SELECT duration FROM bookings UNION ALL SELECT duration FROM agenda) GROUP BY duration) "
    f"SELECT raw, {minutes('raw')} AS minutes, coalesce({duration_ok('raw')}, false) AS valid, "
    "rows FROM v")

DATE_PARSE_AUDIT_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS source_table, appointment_id, '{c}' AS column, {c} AS raw FROM {t} "
    f"WHERE {c} IS NOT NULL AND {dmy(c)} IS NULL"
    for t in ("bookings", "agenda") for c in S.DMY_DATE_COLUMNS)

WAIT_DAYS_SQL = (
    f"SELECT appointment_id, {dmy('booked_date')} AS booked_date, {dmy('appt_date')} AS "
    f"appt_date, ({dmy('appt_date')} - {dmy('booked_date')})::INTEGER AS wait_days "
    "FROM bookings")

AGENDA_ENRICHMENT_SQL = (
    f"SELECT {_cols(S.BOOKING_COLUMNS, 'b.')}, {title('a.assignment_type')} AS assignment_type, "
    "a.nationality, a.neighbourhood_code, a.neighbourhood, a.district_code, a.district "
    "FROM bookings b LEFT JOIN (SELECT * FROM agenda WHERE appointment_id IS NOT NULL) a "
    "ON b.appointment_id = a.appointment_id")

SERVICE_LOOKUP_SQL = (
    f"WITH c AS (SELECT {norm('service')} AS key, report_specialty, report_service, care_type, "
    f"row_number() OVER (PARTITION BY {norm('service')} ORDER BY row_ordinal) AS rn "
    "FROM service_catalog) "
    f"SELECT b.appointment_id, b.service, {norm('b.service')} AS service_key, "
    f"coalesce(c.report_specialty, {norm('b.service')}) AS report_specialty, "
    f"coalesce(c.report_service, {norm('b.service')}) AS report_service, c.care_type "
    f"FROM bookings b LEFT JOIN (SELECT * FROM c WHERE rn = 1) c "
    f"ON {norm('b.service')} IS NOT DISTINCT FROM c.key")

PREFERRED_DATE_PARSE_SQL = (
    "SELECT appointment_id, preferred_date AS preferred_date_raw, "
    f"{dmy('preferred_date')} AS preferred_date, "
    f"strftime({dmy('preferred_date')}, '%d/%m/%Y') AS preferred_date_text FROM bookings")

CATALOG_FIRST_WINS_SQL = (
    f"SELECT service, report_specialty, report_service, care_type, row_ordinal FROM "
    f"(SELECT {norm('service')} AS service, report_specialty, report_service, care_type, "
    "row_ordinal::BIGINT AS row_ordinal, row_number() OVER (PARTITION BY "
    f"{norm('service')} ORDER BY row_ordinal) AS rn FROM service_catalog) WHERE rn = 1")

AGENDA_REPEATED_IDS_SQL = (
    "SELECT appointment_id, count(*)::BIGINT AS agenda_rows, "
    f"count(DISTINCT ({_cols(S.AGENDA_COLUMNS)}))::BIGINT AS distinct_rows, "
    f"count(DISTINCT {title('assignment_type')})::BIGINT AS assignment_types "
    "FROM agenda WHERE appointment_id IS NOT NULL GROUP BY appointment_id HAVING count(*) > 1")


NIGHTLY_AS_OF = ("(SELECT max(as_of) FROM extract_runs WHERE feed_id = "
                 "(SELECT feed_id FROM feed_specs WHERE name = 'appointment_bookings'))")
_NIGHT = f"({NIGHTLY_AS_OF} - 1)"

NIGHTLY_APPOINTMENT_REPORT_SQL = (
    f"WITH nb AS (SELECT * FROM bookings WHERE {dmy('appt_date')} = {_NIGHT}),\n"
    f"na AS (SELECT * FROM agenda WHERE {dmy('appt_date')} = {_NIGHT}),\n"
    + detail_ctes("nb", "na") + ",\n" + measure_ctes() + ",\n" + summary_cte()
    + f"\nSELECT {SUMMARY_SELECT}, 'Consulta_pivote_' || strftime({_NIGHT}, '%Y%m%d') || '_' "
    f"|| strftime({_NIGHT}, '%Y%m%d') AS period_label FROM summary")

SUMMARY_BACKFILL_BY_MONTH_SQL = with_summary(
    f"SELECT {SUMMARY_SELECT}, strftime(Fecha, '%Y%m') AS period FROM summary")

SLOT_CHURN_BY_DOCTOR_DAY_SQL = with_detail(
    "SELECT site, specialty, doctor, appt_date, count(DISTINCT appt_time) AS times, "
    "count(*) AS rows, count(*) FILTER (WHERE status = 'Cancelada') AS cancelled, "
    "count(*) FILTER (WHERE reschedule = 'Reprogramada') AS rebooked, "
    "count(*) FILTER (WHERE reschedule = 'No Reprogramada') AS not_rebooked FROM detail "
    "WHERE site IS NOT NULL AND specialty IS NOT NULL AND doctor IS NOT NULL "
    "AND appt_date IS NOT NULL AND appt_time IS NOT NULL GROUP BY 1, 2, 3, 4")

PAYER_WAIT_PERCENTILES_SQL = with_detail(
    "SELECT payer, strftime(appt_date, '%Y%m') AS period, count(*) AS first_visits, "
    "quantile_cont(wait_days::DOUBLE, 0.5) AS median_wait_days, "
    "quantile_cont(wait_days::DOUBLE, 0.9) AS p90_wait_days FROM detail "
    f"WHERE {GRAIN_NOT_NULL} AND visit_type = 'Primer Vez' GROUP BY 1, 2")

# Values that strict parsing of one night's report stops on: dates and durations of bookings, and
# durations of open slots.
STRICT_HISTORY_RUN_SQL = f"""
WITH rows AS (
    SELECT {dmy('appt_date')} AS day, 1 AS booking, 0 AS slot,
           (booked_date IS NOT NULL AND {dmy('booked_date')} IS NULL)::INT
           + (birth_date IS NOT NULL AND {dmy('birth_date')} IS NULL)::INT
           + (duration IS NOT NULL AND NOT coalesce({duration_ok('duration')}, false))::INT AS bad
    FROM bookings
    UNION ALL
    SELECT {dmy('appt_date')}, 0, free::INT,
           (free AND duration IS NOT NULL AND NOT coalesce({duration_ok('duration')}, false))::INT
    FROM (SELECT *, booked_date IS NULL OR {strip('booked_date')} = '' AS free FROM agenda)
), nights AS (
    SELECT day, sum(booking) AS bookings_rows, sum(slot) AS open_slots, sum(bad) AS malformed_values
    FROM rows WHERE day IS NOT NULL GROUP BY day
), published AS (
    SELECT Fecha AS day, count(*) AS n FROM ({DAILY_SUMMARY_SQL}) GROUP BY Fecha
)
SELECT day + 1 AS as_of, bookings_rows, open_slots, malformed_values,
       CASE WHEN malformed_values > 0 THEN 'stopped' ELSE 'published' END AS outcome,
       CASE WHEN malformed_values > 0 THEN 0 ELSE coalesce(n, 0) END AS summary_rows
FROM nights LEFT JOIN published USING (day)"""
