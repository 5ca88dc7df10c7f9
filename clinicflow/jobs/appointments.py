"""Appointment reports, one function per report, each taking (spark, tables_dir).

``tables_dir`` holds the stored extracts (``bookings``, ``agenda``,
``service_catalog``).  Every report reads whole tables; the detail pipeline is in
:mod:`clinicflow.operators.appointments` and the measures in
:mod:`clinicflow.operators.summary`.  Reference SQL for each report is in
:mod:`clinicflow.jobs.appointment_sql`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicflow import schemas as S
from clinicflow.operators import appointments as appt
from clinicflow.operators import audits
from clinicflow.operators import summary as summ
from clinicflow.operators.feeds import feed_by_name
from clinicflow.plans import appointments as plan
from clinicflow.plans import strict_history
from clinicflow.session import dataset_root, run_folder
from clinicflow.sources.csv_files import write_ordered_csv
from clinicflow.sources.extracts import (read_catalog_workbook, read_delivered_extract,
                                         read_extract_file)
from clinicflow.sources.publish import publish_table
from clinicflow.sources.tables import (read_agenda, read_appointment_inputs, read_bookings,
                                       read_catalog, read_table)


def _stages(spark: SparkSession, tables_dir: str, **options) -> appt.AppointmentStages:
    bookings, agenda, catalog = read_appointment_inputs(spark, tables_dir)
    return appt.build_stages(bookings, agenda, catalog, **options)


def _published(spark: SparkSession, tables_dir: str, name: str, report: DataFrame) -> DataFrame:
    """Write a report of whole extracts as a table, replacing an earlier run's, and return its rows."""
    return publish_table(report, f"{dataset_root(spark, tables_dir)}/appointments/{name}")


def top_payer(bookings: DataFrame) -> str | None:
    """The payer with the most bookings (ties by name): the default for one-payer checks."""
    row = (bookings.where(F.col("payer").isNotNull()).groupBy("payer").count()
                   .orderBy(F.desc("count"), F.asc("payer")).first())
    return row["payer"] if row else None


def appointment_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 48-column appointment detail, dates written back as dd/MM/yyyy, as a published table."""
    return _published(spark, tables_dir, "appointment_detail",
                      _stages(spark, tables_dir).appointment_detail())


def reschedule_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each detail row's slot, status and reschedule label.

    Rows with equal ids are ordered by status first, so no other column can change a label and
    none is read for one.
    """
    d = _stages(spark, tables_dir).labelled(["appointment_id", *S.SLOT_KEYS, "status"])
    return d.select("appointment_id", "site", "specialty", "doctor", "appt_date", "appt_time",
                    "status", "reschedule")


def daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flagship report: per payer, date, care type, site and service."""
    return summ.daily_summary(_stages(spark, tables_dir).summary_rows)


def open_slots_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Agenda entries that nobody booked, raw, as a published table."""
    return _published(spark, tables_dir, "open_slots", appt.open_slots(read_agenda(spark, tables_dir)))


def unmapped_services_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detail rows whose service found no complete catalog row, as a published table."""
    return _published(spark, tables_dir, "unmapped_services",
                      _stages(spark, tables_dir).unmapped_services())


def visit_type_error_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detail rows with a referral, or no visit type for an identified patient, as a published table."""
    return _published(spark, tables_dir, "visit_type_errors",
                      _stages(spark, tables_dir).visit_type_errors())


def single_payer_summary(spark: SparkSession, tables_dir: str,
                         payer: str | None = None) -> DataFrame:
    """The daily summary with both extracts cut to one payer (default: the largest)."""
    bookings, agenda, catalog = read_appointment_inputs(spark, tables_dir)
    payer = payer if payer is not None else top_payer(bookings)
    stages = appt.build_stages(bookings, agenda, catalog, payer=payer)
    return summ.daily_summary(stages.summary_rows)


def summary_with_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily summary with reported hours, mean waits and reconciliation flags."""
    return summ.summary_with_checks(daily_summary(spark, tables_dir))


def mean_waits(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = daily_summary(spark, tables_dir)
    return s.select(*S.GRAIN_NAMES,
                    summ.mean_wait(s["dias_primer_vez"], s["asig_primer_vez"])
                    .alias("mean_wait_primer_vez"),
                    summ.mean_wait(s["dias_control"], s["asig_control"])
                    .alias("mean_wait_control"))


def assigned_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = daily_summary(spark, tables_dir)
    return s.select(*S.GRAIN_NAMES, summ.check_assigned(s).alias("val1"))


def attended_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = daily_summary(spark, tables_dir)
    return s.select(*S.GRAIN_NAMES, summ.check_attended(s).alias("val2"))


def reported_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = daily_summary(spark, tables_dir)
    return s.select(*S.GRAIN_NAMES, "Asignadas", summ.reported_hours(s).alias("horas_inf"))


def assigned_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per grain."""
    return summ.assigned_counts(_stages(spark, tables_dir).dated)


def status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per grain by status."""
    return summ.status_counts(_stages(spark, tables_dir).dated)


def reschedule_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per grain by reschedule label."""
    return summ.reschedule_counts(_stages(spark, tables_dir).summary_rows)


def attended_visit_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attended rows per grain by visit type."""
    return summ.attended_visit_counts(_stages(spark, tables_dir).dated)


def attended_affiliation_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attended rows per grain by affiliation."""
    return summ.attended_affiliation_counts(_stages(spark, tables_dir).dated)


def visit_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All rows per grain by visit type."""
    return summ.visit_counts(_stages(spark, tables_dir).dated)


def wait_day_sums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Waiting days per grain by visit type."""
    return summ.wait_day_sums(_stages(spark, tables_dir).dated)


def attended_assignment_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attended rows per grain by assignment type."""
    return summ.attended_assignment_counts(_stages(spark, tables_dir).dated)


def effective_slots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Effective appointments per grain."""
    return summ.effective_slots(_stages(spark, tables_dir).summary_rows)


def summary_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per date: do the summary's assigned counts add up to the detail rows?"""
    rows = _stages(spark, tables_dir).summary_rows
    return summ.summary_reconciliation(rows, summ.daily_summary(rows))


def ordered_detail_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The detail in slot order with its export position, also written as CSV files in that order."""
    ordered = appt.ordered_export(spark, _stages(spark, tables_dir))
    write_ordered_csv(ordered, "export_position",
                      f"{dataset_root(spark, tables_dir)}/appointments/ordered_detail.csv")
    return ordered


def title_case_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.title_case_values(read_bookings(spark, tables_dir),
                                    read_agenda(spark, tables_dir))


def service_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.service_keys(*read_appointment_inputs(spark, tables_dir))


def duration_minutes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.duration_profile(read_bookings(spark, tables_dir),
                                   read_agenda(spark, tables_dir))


def date_parse_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every date text that is no valid date, set aside in a table of its own."""
    return _published(spark, tables_dir, "malformed_dates", audits.date_parse_audit(
        read_bookings(spark, tables_dir), read_agenda(spark, tables_dir)))


def wait_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each booking's wait in calendar days from booking to appointment."""
    from clinicflow.functions.dates import parse_dmy, wait_days as days
    b = read_bookings(spark, tables_dir)
    booked, when = parse_dmy("booked_date"), parse_dmy("appt_date")
    return b.select("appointment_id", booked.alias("booked_date"), when.alias("appt_date"),
                    days(when, booked).alias("wait_days"))


def agenda_enrichment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw bookings with the six agenda attributes joined by appointment id."""
    bookings = read_bookings(spark, tables_dir)
    attrs = appt.agenda_attributes(appt.clean_agenda(read_agenda(spark, tables_dir)))
    return appt.enrich_from_agenda(bookings, attrs).select(
        *S.BOOKING_COLUMNS, *S.AGENDA_ATTRIBUTES)


def service_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each booking's normalized service and its (filled) catalog fields."""
    b = read_bookings(spark, tables_dir).select(
        "appointment_id", "service", F.col("service").alias("_raw_service"))
    looked = appt.fill_from_service(appt.lookup_service(b, read_catalog(spark, tables_dir)))
    return looked.select("appointment_id", F.col("_raw_service").alias("service"),
                         F.col("service").alias("service_key"), *S.CATALOG_FIELDS)


def preferred_date_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    return appt.preferred_dates(read_bookings(spark, tables_dir))


def catalog_first_wins(spark: SparkSession, tables_dir: str) -> DataFrame:
    return appt.catalog_first(read_catalog(spark, tables_dir))


def agenda_repeated_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.agenda_repeated_ids(read_agenda(spark, tables_dir))


def nightly_appointment_report(spark: SparkSession, tables_dir: str,
                               as_of=None) -> DataFrame:
    """Tonight's appointment run (default: the latest logged run date of the bookings feed).

    Returns the published summary of the run with its period label.
    """
    bookings, agenda, catalog = read_appointment_inputs(spark, tables_dir)
    if as_of is None:
        feed = feed_by_name(read_table(spark, tables_dir, "feed_specs"), "appointment_bookings")
        as_of = (read_table(spark, tables_dir, "extract_runs")
                 .where(F.col("feed_id") == feed.feed_id).agg(F.max("as_of")).first()[0])
    run = plan.nightly_appointment_report(spark, bookings, agenda, catalog, as_of,
                                          dataset_root(spark, tables_dir), strict=False)
    return run.published.select(*S.SUMMARY_COLUMNS, "period_label")


def strict_history_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the report of every day in strict mode; shows which nights malformed values stop."""
    return strict_history.strict_history_run(spark, *read_appointment_inputs(spark, tables_dir),
                                             dataset_root(spark, tables_dir))


def summary_backfill_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole-history daily summary, published by month and read back."""
    bookings, agenda, catalog = read_appointment_inputs(spark, tables_dir)
    path = f"{dataset_root(spark, tables_dir)}/appointments/summary_by_month"
    return plan.summary_backfill_by_month(spark, bookings, agenda, catalog, path)


def _stored_once(rows: DataFrame, folder: str, name: str) -> DataFrame:
    """A delivered extract as a table of this run: its file is read once, however often its rows are."""
    return publish_table(rows, f"{folder}/{name}")


def summary_of_extract_files(spark: SparkSession, extracts_dir: str,
                             tables_dir: str) -> DataFrame:
    """The daily summary of bookings and agenda extracts delivered as files.

    Each extract is read from ``<name>.csv`` when it exists, else ``<name>.xlsx``
    (never both); the service catalog comes from the stored tables.
    """
    folder = run_folder(spark, "appointments/delivered")
    bookings, agenda = (
        _stored_once(read_extract_file(spark, extracts_dir, name, schema), folder, name)
        for name, schema in (("bookings", S.BOOKINGS_SCHEMA), ("agenda", S.AGENDA_SCHEMA)))
    stages = appt.build_stages(bookings, agenda, read_catalog(spark, tables_dir))
    return summ.daily_summary(stages.summary_rows)


def report_of_delivered_files(spark: SparkSession, extracts_dir: str) -> DataFrame:
    """The appointment report of extract files as they arrive, under headings of any kind.

    The folder holds ``bookings`` and ``agenda``, each as ``.csv`` or ``.xlsx``, and the service
    catalog as ``service_catalog.xlsx``.  The detail, the open slots, both audits and the summary
    are written to a fresh folder of this run; returns the summary.
    """
    folder = run_folder(spark, "appointments/delivered")
    bookings, agenda = (
        _stored_once(read_delivered_extract(spark, extracts_dir, name, schema), folder, name)
        for name, schema in (("bookings", S.BOOKINGS_SCHEMA), ("agenda", S.AGENDA_SCHEMA)))
    catalog = _stored_once(read_catalog_workbook(spark, f"{extracts_dir}/service_catalog.xlsx"),
                           folder, "service_catalog")
    stages = appt.build_stages(bookings, agenda, catalog)
    plan.write_detail_and_audits(stages, folder)
    summary = summ.daily_summary(stages.summary_rows)
    summary.write.parquet(f"{folder}/daily_summary")
    return spark.read.schema(summary.schema).parquet(f"{folder}/daily_summary")


def payer_wait_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median and 90th percentile waiting days of first visits, per payer and month."""
    return summ.payer_wait_percentiles(_stages(spark, tables_dir).dated)


def slot_churn_by_doctor_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per site, specialty, doctor and day: times, rows, cancellations and rebookings.

    Slots are labelled from the slot keys, id and status alone, which is all the
    counts depend on, so the scans read only those columns.
    """
    stages = _stages(spark, tables_dir)
    labelled = appt.label_reschedules(stages.dated.select(*summ.CHURN_INPUT_COLUMNS))
    return summ.slot_churn(labelled)
