"""A small report worked out by hand: detail, audits and summary, without reference SQL."""

from __future__ import annotations

import datetime as dt

import pytest

from clinicflow import schemas as S
from clinicflow.operators.appointments import build_stages
from clinicflow.operators.summary import daily_summary, daily_summary_unfused

# made up for the test: id, day, time, booked, status, visit type, affiliation, assignment
ROWS = [
    ("1", "05/03", "08:00", "01/03", "CANCELADA", "CONTROL", "SUBSIDIADO", "NORMAL"),
    ("2", "05/03", "08:00", "04/03", "ATENDIDA", "PRIMER VEZ", "SUBSIDIADO", "NORMAL"),
    ("3", "05/03", "08:20", "28/02", "ATENDIDA", "CONTROL", "CONTRIBUTIVO", "EXTRA"),
    ("4", "05/03", "08:20", "02/03", "CANCELADA", "CONTROL", "OTRO", "NORMAL"),
    ("5", "05/03", "08:40", "05/03", "INATENCION", "REMISION", "VINCULADO", "NORMAL"),
    ("6", "05/03", "09:00", "03/03", "INCUMPLIDA", None, "SUBSIDIADO", "NORMAL"),
    ("7", "06/03", "08:00", "01/03", "CANCELADA", "PRIMER VEZ", "SUBSIDIADO", "NORMAL"),
    ("8", "06/03", "09:00", "07/03", "CANCELADA", "CONTROL", "SUBSIDIADO", "NORMAL"),
    ("9", "06/03", "09:00", "06/03", "ATENDIDA", "CONTROL", "SUBSIDIADO", "NORMAL"),
]
LABELS = {"1": (4, "Cancelada"), "2": (1, "Reprogramada"), "3": (6, "Atendida"),
          "4": (3, "No Reprogramada"), "5": (0, "Inatencion"), "6": (2, "Incumplida"),
          "7": (5, "Cancelada"), "8": (-1, "Cancelada"), "9": (0, "Atendida"), None: (None, None)}


def _stages(spark, duration="00:20:00", **options):
    def row(columns, **values):
        return tuple(values.get(c) for c in columns)

    bookings, agenda = [], []
    for i, day, time, booked, status, visit, affiliation, assignment in ROWS:
        late = i in ("8", "9")
        values = dict(
            appointment_id=i, appt_date=f"{day}/2024", appt_time=time, booked_date=f"{booked}/2024",
            status=status, visit_type=visit, affiliation=affiliation, assignment_type=assignment,
            payer="EPS A", site="NORTE", specialty="MG", duration=duration, patient_id="p",
            preferred_date="5/3/2024", doctor=None if late else "DR 1",
            service="Optometria" if late else " Medicina General ")
        bookings.append(row(S.BOOKING_COLUMNS, **values))
        agenda.append(row(S.AGENDA_COLUMNS, **values))
    agenda.append(row(S.AGENDA_COLUMNS, service="Medicina General", duration="00:20:00"))
    catalog = [("MEDICINA GENERAL", "Med General", "MG", "Consulta", 2),
               ("medicina general ", "Dup", "DUP", "Dup", 3)]
    return build_stages(spark.createDataFrame(bookings, S.BOOKINGS_SCHEMA),
                        spark.createDataFrame(agenda, S.AGENDA_SCHEMA),
                        spark.createDataFrame(catalog, S.CATALOG_SCHEMA), **options)


def test_detail_audits_and_summary(spark):
    stages = _stages(spark)
    detail = stages.appointment_detail().collect()
    assert len(detail) == 10 and stages.open_slots.count() == 1
    assert {r.appointment_id: (r.wait_days, r.reschedule) for r in detail} == LABELS
    assert {r.appointment_id for r in stages.unmapped_services().collect()} == {"8", "9"}
    assert {r.appointment_id for r in stages.visit_type_errors().collect()} == {"5", "6"}
    summary = {r.Fecha: tuple(r)[5:] for r in daily_summary(stages.summary_rows).collect()}
    assert summary == {
        dt.date(2024, 3, 5): (6, 2, 6, 1, 2, 1, 1, 1, 1, 0, 1, 1, 0, 1, 1, 3, 13),
        dt.date(2024, 3, 6): (1, None, 1, 0, 1, 0, 0, *[None] * 6, 1, 5, 0, 0)}
    unfused = daily_summary_unfused(stages.summary_rows)
    assert {r.Fecha: tuple(r)[5:] for r in unfused.collect()} == summary


def test_preferred_dates_are_written_back_as_text(spark):
    rows = _stages(spark, parse_preferred=True).appointment_detail()
    assert {r[0] for r in rows.where("appointment_id = '1'").select("preferred_date").collect()} == {
        "05/03/2024"}


def test_strict_mode_stops_on_a_malformed_duration(spark):
    assert _stages(spark, duration="20 min").detail.count() == 10
    with pytest.raises(Exception, match="malformed"):
        _stages(spark, duration="20 min", strict=True).detail.collect()
