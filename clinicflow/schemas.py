"""Column layouts, category values and Spark schemas of the appointment extracts.

Extract files carry their own (Spanish) headers; columns are bound by position to
the English names below.  Category values are data and stay in Spanish.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 37 columns of the bookings extract, in file order.
BOOKING_COLUMNS = [
    "appointment_id", "booked_date", "payer_id", "payer", "specialty_code", "specialty",
    "appt_date", "appt_time", "visit_type", "preferred_date", "admin_unit", "site",
    "doctor_id", "doctor", "status", "duration", "clerk_id", "user_group", "admission_id",
    "patient_surname1", "patient_surname2", "patient_name", "birth_date", "age",
    "patient_id", "patient_id_type", "phone", "sex", "service", "specialty2",
    "validation_type", "appointment_kind", "affiliation", "source_wait_inst",
    "source_wait_user", "procedure_code", "cma_code",
]

# The 42 columns of the agenda (calendar) extract, in file order.
AGENDA_COLUMNS = [
    "source", "appointment_id", "booked_date", "member_card", "payer_id", "payer",
    "billing_concept", "procedure_code", "specialty_code", "specialty", "appt_date",
    "appt_time", "visit_type", "preferred_date", "admin_unit", "site", "doctor_id", "doctor",
    "status", "duration", "clerk_id", "clerk_name", "clerk_surname1", "clerk_surname2",
    "admission_id", "patient_surname1", "patient_surname2", "patient_name", "birth_date",
    "patient_id", "patient_id_type", "nationality", "phone", "sex", "neighbourhood_code",
    "neighbourhood", "district_code", "district", "service", "regime", "user_group",
    "assignment_type",
]

# The 4 columns of the service catalog sheet, in sheet order; readers add row_ordinal.
CATALOG_COLUMNS = ["service", "report_specialty", "report_service", "care_type"]
CATALOG_FIELDS = ["report_specialty", "report_service", "care_type"]

# Calendar columns an open (unbooked) agenda entry keeps.
OPEN_SLOT_COLUMNS = [
    "procedure_code", "specialty_code", "specialty", "admin_unit", "site", "doctor_id",
    "doctor", "duration", "service",
]

# Attributes that only the agenda knows, added to bookings by appointment id.
AGENDA_ATTRIBUTES = [
    "assignment_type", "nationality", "neighbourhood_code", "neighbourhood",
    "district_code", "district",
]

# The 46 columns of the audit outputs: bookings, agenda attributes, catalog fields.
AUDIT_COLUMNS = BOOKING_COLUMNS + AGENDA_ATTRIBUTES + CATALOG_FIELDS

# The 48 columns of the appointment detail.
DETAIL_COLUMNS = AUDIT_COLUMNS + ["wait_days", "reschedule"]

# A slot is one doctor's time on one day at one site and specialty.
SLOT_KEYS = ["site", "specialty", "doctor", "appt_date", "appt_time"]

# The grain of the daily summary, and its output names.
GRAIN_KEYS = ["payer", "appt_date", "care_type", "site", "report_service"]
GRAIN_NAMES = ["Responsable", "Fecha", "Tipo", "Sede", "Nieto"]

# Within a slot, rows tied on appointment id are ordered by these columns first, then
# by all others: status, then every column the daily summary reads.  Rows tied on
# these are alike for the summary, so it can be labelled from these columns alone.
LABEL_TIEBREAK = ["status", "payer", "care_type", "report_service", "visit_type",
                  "affiliation", "assignment_type", "wait_days"]

# The detail columns the daily summary needs, labels included.
SUMMARY_INPUT_COLUMNS = ["appointment_id"] + SLOT_KEYS + LABEL_TIEBREAK

# Dates written as day/month/year text in the extracts.
DMY_DATE_COLUMNS = ["booked_date", "appt_date", "birth_date"]

# Category values, compared exactly after title-casing.
ATTENDED = "Atendida"
CANCELLED = "Cancelada"
NOT_SEEN = "Inatencion"
NO_SHOW = "Incumplida"
RESCHEDULED = "Reprogramada"
NOT_RESCHEDULED = "No Reprogramada"
STATUS_VALUES = ["Atendida", "Cancelada", "Inatencion", "Incumplida"]
RESCHEDULE_VALUES = STATUS_VALUES + ["No Reprogramada", "Reprogramada"]
VISIT_VALUES = ["Control", "Primer Vez", "Remision"]
AFFILIATION_VALUES = ["Contributivo", "Otro", "Subsidiado", "Vinculado"]
ASSIGNMENT_VALUES = ["Extra", "Normal"]
REFERRAL = "Remision"
FIRST_VISIT = "Primer Vez"
FOLLOW_UP = "Control"
OVERBOOKED = "Extra"

# The daily summary's 22 columns, in report order.
SUMMARY_COLUMNS = GRAIN_NAMES + [
    "Programado", "Reales", "Asignadas", "Reprogramada", "Cancelada", "Inatencion",
    "Inasistencia", "Primer_Vez", "Control", "Vinculado", "Subsidiado", "Contributivo",
    "Otro", "asig_primer_vez", "dias_primer_vez", "asig_control", "dias_control",
]


def string_schema(names: list[str]) -> T.StructType:
    """All-text schema, as the exporting system writes appointment extracts."""
    return T.StructType([T.StructField(n, T.StringType(), True) for n in names])


BOOKINGS_SCHEMA = string_schema(BOOKING_COLUMNS)
AGENDA_SCHEMA = string_schema(AGENDA_COLUMNS)

CATALOG_SCHEMA = T.StructType(
    [T.StructField(n, T.StringType(), True) for n in CATALOG_COLUMNS]
    + [T.StructField("row_ordinal", T.LongType(), True)]
)

SOURCE_RECORDS_SCHEMA = T.StructType([
    T.StructField("record_id", T.LongType(), True),
    T.StructField("feed_id", T.LongType(), True),
    T.StructField("record_date", T.DateType(), True),
    T.StructField("recorded_at", T.TimestampNTZType(), True),
    T.StructField("site", T.StringType(), True),
    T.StructField("service", T.StringType(), True),
    T.StructField("document_code", T.StringType(), True),
    T.StructField("patient_id", T.StringType(), True),
    T.StructField("description", T.StringType(), True),
    T.StructField("observations", T.StringType(), True),
    T.StructField("quantity", T.IntegerType(), True),
    T.StructField("unit_value", T.DoubleType(), True),
])
SOURCE_RECORD_COLUMNS = SOURCE_RECORDS_SCHEMA.fieldNames()

FEED_SPECS_SCHEMA = T.StructType([
    T.StructField("feed_id", T.LongType(), True),
    T.StructField("name", T.StringType(), True),
    T.StructField("kind", T.StringType(), True),
    T.StructField("start_day", T.IntegerType(), True),
    T.StructField("end_day", T.IntegerType(), True),
    T.StructField("add_day", T.IntegerType(), True),
    T.StructField("year", T.IntegerType(), True),
    T.StructField("truncate", T.BooleanType(), True),
    T.StructField("file_ext", T.StringType(), True),
    T.StructField("source_table", T.StringType(), True),
    T.StructField("date_column", T.StringType(), True),
    T.StructField("label_kind", T.StringType(), True),
    T.StructField("folder", T.StringType(), True),
])
