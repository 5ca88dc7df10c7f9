"""Earlier appointments: open calendar slots offered to patients who already wait for a later one."""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicflow import schemas as S
from clinicflow.functions.dates import parse_dmy
from clinicflow.functions.text import title_case

CLINIC = ["site", "specialty"]
OFFER_SCHEMA = ("site string, specialty string, doctor string, slot_day int, slot_time string, "
                "appointment_id string, due_day int")


def unbooked_slots(agenda: DataFrame) -> DataFrame:
    """Distinct slots with a valid date that no agenda row shows as booked."""
    rows = agenda.withColumn("appt_date", parse_dmy("appt_date")).where("appt_date is not null")
    slots = rows.groupBy(*S.SLOT_KEYS).agg(F.count("booked_date").alias("booked"))
    return slots.where("booked = 0").select(*S.SLOT_KEYS)


def attended_appointments(bookings: DataFrame) -> DataFrame:
    """Distinct attended appointments with an id and valid dates."""
    rows = bookings.where(title_case("status") == S.ATTENDED).select(
        "appointment_id", *CLINIC, parse_dmy("booked_date").alias("booked_date"),
        parse_dmy("appt_date").alias("appt_date"))
    return rows.dropna(subset=["appointment_id", "booked_date", "appt_date"]).distinct()


def _give_away(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Walk through the events of each clinic in order of time and give every slot away.

    ``waiting`` is a heap of (booking day, id, due day).  Patients whose appointment has passed
    are dropped when they come up, and all at once whenever the heap has doubled, so it
    holds about as many patients as wait at one time.
    """
    clinic, waiting, limit = None, [], 0
    for batch in batches:
        offers = []
        for site, specialty, day, is_slot, time, doctor, appointment, due in zip(
                *(batch[c].tolist() for c in batch.columns)):
            if (site, specialty) != clinic:
                clinic, waiting, limit = (site, specialty), [], 1024
            if not is_slot:
                heapq.heappush(waiting, (day, appointment, due))
                if len(waiting) > limit:
                    waiting = [w for w in waiting if w[2] > day]
                    heapq.heapify(waiting)
                    limit = max(1024, 2 * len(waiting))
                continue
            while waiting and waiting[0][2] <= day:
                heapq.heappop(waiting)
            if waiting:
                _, appointment, due = heapq.heappop(waiting)
                offers.append((site, specialty, doctor, day, time, appointment, due))
        yield pd.DataFrame(offers, columns=["site", "specialty", "doctor", "slot_day", "slot_time",
                                            "appointment_id", "due_day"])


def earlier_slot_offers(agenda: DataFrame, bookings: DataFrame) -> DataFrame:
    """Every open slot that a waiting patient could have taken, with the days it would have saved.

    Within a site and specialty, slots are given away by date, time and doctor.  Each goes to
    the patient booked first among those booked before the slot's day and due after it; ties go
    to the smaller appointment id, then to the earlier appointment.  Nobody gets two slots for
    one appointment, and the slot that a patient gives up is not offered again.

    Who gets a slot depends on all earlier slots of the same clinic, so one task walks through
    one clinic.  It reads sorted rows as a stream and remembers only the patients who wait.
    """
    none = F.lit(None).cast("string")
    slots = unbooked_slots(agenda).select(
        *CLINIC, F.unix_date("appt_date").alias("day"), F.lit(True).alias("is_slot"),
        F.col("appt_time").alias("time"), "doctor", none.alias("appointment_id"),
        F.lit(0).alias("due"))
    patients = attended_appointments(bookings).where("booked_date < appt_date").select(
        *CLINIC, F.unix_date("booked_date"), F.lit(False), none, none, "appointment_id",
        F.unix_date("appt_date"))
    # On a day, slots come before the patients who are booked on it.
    events = slots.union(patients).repartition(*CLINIC).sortWithinPartitions(
        *CLINIC, "day", F.desc("is_slot"), F.asc_nulls_last("time"), F.asc_nulls_last("doctor"))
    offers = events.mapInPandas(_give_away, OFFER_SCHEMA)
    return offers.select(
        *CLINIC, "doctor", F.date_from_unix_date("slot_day").alias("slot_date"), "slot_time",
        "appointment_id", F.date_from_unix_date("due_day").alias("appt_date"),
        (F.col("due_day") - F.col("slot_day")).alias("days_gained"))
