"""Offers of open slots equal a plain search that tries every waiting patient for every slot."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from clinicflow import schemas as S
from clinicflow.jobs.access import earlier_slot_offers
from clinicflow.operators import offers
from clinicflow.sources.tables import read_agenda, read_bookings


def search(slots, patients):
    """The rule as stated: slots in order, each to the first of the patients who can take it."""
    found, served = [], set()
    for s in sorted(slots, key=lambda s: (s.appt_date, s.appt_time is None, s.appt_time or "",
                                          s.doctor is None, s.doctor or "")):
        fits = [p for p in patients if p not in served and p.site == s.site
                and p.specialty == s.specialty and p.booked_date < s.appt_date < p.appt_date]
        if fits:
            best = min(fits, key=lambda p: (p.booked_date, p.appointment_id, p.appt_date))
            served.add(best)
            found.append((s.site, s.specialty, s.doctor, s.appt_date, s.appt_time,
                          best.appointment_id, best.appt_date, (best.appt_date - s.appt_date).days))
    return found


def ordered(rows):
    return sorted(map(tuple, rows), key=repr)


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_stored_tables(spark, data_dir, tables):
    path = os.path.join(data_dir, tables)
    slots = offers.unbooked_slots(read_agenda(spark, path)).collect()
    patients = offers.attended_appointments(read_bookings(spark, path)).collect()
    result = earlier_slot_offers(spark, path).collect()
    assert result and ordered(result) == ordered(search(slots, patients))


def rows(spark, columns, *values):
    """A table of text columns that are null where a row names no value."""
    schema = ", ".join(f"{c} string" for c in columns)
    return spark.createDataFrame([tuple(v.get(c) for c in columns) for v in values], schema)


def test_worked_example(spark):
    """Rows are made up for the test: the longest-waiting patient who can still gain gets a slot."""
    clinic = {"site": "NORTE", "specialty": "UROLOGIA", "doctor": "D1", "appt_time": "08:00"}
    agenda = rows(spark, S.AGENDA_COLUMNS,
                  {**clinic, "appt_date": "10/01/2025"}, {**clinic, "appt_date": "10/1/2025"},
                  {**clinic, "appt_date": "11/01/2025"},
                  {**clinic, "appt_date": "12/01/2025"},
                  {**clinic, "appt_date": "12/01/2025", "booked_date": "ND"},
                  {**clinic, "appt_date": "31/02/2025"})
    seen = {**clinic, "status": "ATENDIDA"}
    bookings = rows(spark, S.BOOKING_COLUMNS,
                    {**seen, "appointment_id": "9", "booked_date": "02/01/2025", "appt_date": "20/01/2025"},
                    {**seen, "appointment_id": "9", "booked_date": "02/01/2025", "appt_date": "20/01/2025"},
                    {**seen, "appointment_id": "10", "booked_date": "02/01/2025", "appt_date": "11/01/2025"},
                    {**seen, "appointment_id": "1", "booked_date": "11/01/2025", "appt_date": "30/01/2025"},
                    {**seen, "appointment_id": "2", "booked_date": "01/01/2025", "appt_date": "10/01/2025"},
                    {**seen, "booked_date": "01/01/2025", "appt_date": "30/01/2025"})
    result = offers.earlier_slot_offers(agenda, bookings).collect()
    assert ordered((r.slot_date, r.appointment_id, r.days_gained) for r in result) == ordered([
        (dt.date(2025, 1, 10), "10", 1), (dt.date(2025, 1, 11), "9", 9)])
    assert offers.earlier_slot_offers(agenda.limit(0), bookings).count() == 0
