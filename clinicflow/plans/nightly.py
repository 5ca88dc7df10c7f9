"""The whole night for one date: every feed's extract and the appointment report.

Each result is published under its period label and written as its exchange file.  Running the
night again replaces both, so a run that broke off is simply started once more.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicflow import schemas as S
from clinicflow.functions.text import long_values
from clinicflow.operators.feeds import Feed, all_feeds, resolve
from clinicflow.operators.tables import bind_columns
from clinicflow.plans import extracts as ex
from clinicflow.plans.appointments import (SUMMARY_NAME, appointment_window,
                                           nightly_appointment_report)
from clinicflow.plans.strict_history import checked_rows, judge_nights
from clinicflow.session import run_folder
from clinicflow.sources.extracts import extract_dmy_range
from clinicflow.sources.workbooks import replace_workbooks, write_empty_workbook

RESULT_SCHEMA = ("as_of date, feed_id long, name string, period_label string, file_name string, "
                 "source_rows long, cut_values long, outcome string")


def run_feed(spark: SparkSession, feed: Feed, records: DataFrame, as_of: dt.date, root: str) -> tuple:
    """Run one feed and report its source rows and the text values that were cut."""
    window = resolve(feed, as_of)
    if feed.name in ex.REPORTS:
        ex.run_report(spark, feed, {"source_records": records}, ex.REPORTS[feed.name], as_of, root)
    else:
        ex.run_extract(spark, feed, records, as_of, root)
    source = ex.select_window(records, feed, window)
    cut = long_values(source) if feed.truncate else F.lit(0)
    n, cut = source.agg(F.count("*"), F.sum(cut)).first()
    return (as_of, feed.feed_id, feed.name, window.label, f"{window.label}.{feed.file_ext}", n,
            int(cut or 0), "published")


def run_appointment_report(spark: SparkSession, bookings: DataFrame, agenda: DataFrame,
                           catalog: DataFrame, as_of: dt.date, root: str) -> tuple:
    """Run the strict appointment report; a malformed value leaves the earlier result as it is."""
    start, end = appointment_window(as_of)
    label = f"{SUMMARY_NAME}_{start:%Y%m%d}_{end:%Y%m%d}"
    day = [extract_dmy_range(bind_columns(df, columns), "appt_date", start, end)
           for df, columns in ((bookings, S.BOOKING_COLUMNS), (agenda, S.AGENDA_COLUMNS))]
    night = judge_nights(checked_rows(*day)).first()
    outcome = night["outcome"] if night else "published"
    if outcome == "published":
        run = nightly_appointment_report(spark, bookings, agenda, catalog, as_of, root)
        folder = f"{root}/appointments/{SUMMARY_NAME}_files"
        written = replace_workbooks(run.published, folder, "period_label",
                                    run_folder(spark, "appointments/written_workbooks"))
        if written.isEmpty():
            write_empty_workbook(f"{folder}/{label}.xlsx", S.SUMMARY_COLUMNS)
    return (as_of, None, SUMMARY_NAME, label, f"{label}.xlsx", night["bookings_rows"] if night else 0, 0,
            outcome)


def nightly_schedule_run(spark: SparkSession, feeds: DataFrame, records: DataFrame, bookings: DataFrame,
                         agenda: DataFrame, catalog: DataFrame, as_of: dt.date, root: str) -> DataFrame:
    """Run every result of one night; returns one row for each.

    Feeds go in order of their id, which takes the pharmacy's inventory after its consumption.
    """
    results = [run_feed(spark, feed, records, as_of, root) for feed in all_feeds(feeds)
               if feed.source_table == "source_records"]
    results.append(run_appointment_report(spark, bookings, agenda, catalog, as_of, root))
    return spark.createDataFrame(results, RESULT_SCHEMA)
