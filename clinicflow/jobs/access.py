"""Reports on access to care and on the two extracts, each taking (spark, tables_dir).

Reference SQL for each report is in :mod:`clinicflow.jobs.access_sql`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from clinicflow.operators import access, audits, no_shows, offers
from clinicflow.operators.appointments import build_stages
from clinicflow.session import run_folder
from clinicflow.sources.tables import read_agenda, read_appointment_inputs, read_bookings


def slot_capacity_use(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar slots attended, lost and never booked, per site, specialty and month."""
    return access.slot_capacity_use(read_agenda(spark, tables_dir))


def care_delay_after_cancellation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When patients were next attended after a cancelled or missed appointment."""
    return access.care_delay_after_cancellation(read_bookings(spark, tables_dir))


def preferred_date_waits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far appointments fall from the dates patients asked for.

    Writes the appointment detail with its preferred dates to a fresh folder and reports on it.
    """
    stages = build_stages(*read_appointment_inputs(spark, tables_dir), parse_preferred=True)
    detail = stages.appointment_detail()
    path = run_folder(spark, "appointments/preferred_dates")
    detail.write.parquet(path)
    return access.preferred_date_waits(spark.read.schema(detail.schema).parquet(path))


def extract_disagreements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Appointments on which the bookings and the agenda extract disagree."""
    return access.extract_disagreements(read_bookings(spark, tables_dir),
                                        read_agenda(spark, tables_dir))


def waiting_list_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Booked patients waiting on each day, per site and specialty."""
    return access.waiting_list(read_bookings(spark, tables_dir))


def catalog_gap_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Services missing from the catalog, the appointments lost by them, and a likely match."""
    bookings, agenda, catalog = read_appointment_inputs(spark, tables_dir)
    return audits.catalog_gap_suggestions(build_stages(bookings, agenda, catalog).booked,
                                          bookings, catalog)


def earlier_slot_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Slots nobody booked, each matched with a patient who was waiting for a later appointment."""
    return offers.earlier_slot_offers(read_agenda(spark, tables_dir),
                                      read_bookings(spark, tables_dir))


def no_show_risk(spark: SparkSession, tables_dir: str,
                 cutoff: dt.date = dt.date(2026, 1, 1)) -> DataFrame:
    """How likely each appointment from ``cutoff`` on is missed, learned from the earlier ones."""
    return no_shows.no_show_risk(read_bookings(spark, tables_dir), cutoff)
