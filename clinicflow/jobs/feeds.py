"""Feed-window and extract reports, one function per report, each taking (spark, tables_dir).

``tables_dir`` holds ``feed_specs``, ``extract_runs`` and ``source_records``.
Published results go under the session's output root, in a folder of their own
per tables folder, so runs over different data never share a published table.
"""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicflow import schemas as S
from clinicflow.functions.text import truncate_strings
from clinicflow.operators import feeds as fd
from clinicflow.operators import reruns
from clinicflow.operators.tables import broadcast_if_small
from clinicflow.plans import extracts as ex
from clinicflow.plans import nightly
from clinicflow.session import dataset_root, run_folder
from clinicflow.sources.csv_files import read_csv, write_csv
from clinicflow.sources.publish import publish_by_period, published_schema, read_published
from clinicflow.sources.tables import read_appointment_inputs, read_table
from clinicflow.sources.workbooks import read_workbooks, write_workbooks


def _runs(spark, tables_dir):
    return read_table(spark, tables_dir, "extract_runs")


def _feeds(spark, tables_dir):
    return read_table(spark, tables_dir, "feed_specs")


def _records(spark, tables_dir):
    return read_table(spark, tables_dir, "source_records")


def latest_run_date(runs: DataFrame, feed: fd.Feed) -> dt.date:
    """The latest logged run date of a feed: tonight's run, by default."""
    return runs.where(F.col("feed_id") == feed.feed_id).agg(F.max("as_of")).first()[0]


def day_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fd.day_windows(_runs(spark, tables_dir), _feeds(spark, tables_dir))


def month_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fd.month_windows(_runs(spark, tables_dir), _feeds(spark, tables_dir))


def period_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fd.period_keys(_runs(spark, tables_dir), _feeds(spark, tables_dir))


def year_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fd.year_days(_runs(spark, tables_dir), _feeds(spark, tables_dir))


def resolved_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fd.resolved_windows(_runs(spark, tables_dir), _feeds(spark, tables_dir))


def period_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fd.period_labels(_runs(spark, tables_dir), _feeds(spark, tables_dir))


def feed_run_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fd.feed_run_backfill(_runs(spark, tables_dir), _feeds(spark, tables_dir),
                                _records(spark, tables_dir))


def _feed_run(spark: SparkSession, tables_dir: str, name: str,
              as_of: dt.date | None = None) -> DataFrame:
    feed = fd.feed_by_name(_feeds(spark, tables_dir), name)
    if as_of is None and feed.kind in ("day", "month"):
        as_of = latest_run_date(_runs(spark, tables_dir), feed)
    return ex.run_extract(spark, feed, _records(spark, tables_dir), as_of,
                          dataset_root(spark, tables_dir))


def day_feed_extract(spark: SparkSession, tables_dir: str, feed: str = "clinical_form_usage",
                     as_of: dt.date | None = None) -> DataFrame:
    """Yesterday's records of a day feed, long text cut, published under its range name."""
    return _feed_run(spark, tables_dir, feed, as_of)


def month_feed_extract(spark: SparkSession, tables_dir: str, feed: str = "inpatient_consults",
                       as_of: dt.date | None = None) -> DataFrame:
    """Whole months of a month feed's records, published under the feed's name."""
    return _feed_run(spark, tables_dir, feed, as_of)


def readmission_lookback_extract(spark: SparkSession, tables_dir: str,
                                 as_of: dt.date | None = None) -> DataFrame:
    """The readmissions extract, looking fifteen days back."""
    return _feed_run(spark, tables_dir, "readmissions", as_of)


def year_feed_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The contract obligations of the feed's year, untruncated."""
    return _feed_run(spark, tables_dir, "contract_obligations")


def snapshot_feed_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pharmacy inventory in full, under the bare feed name."""
    consumption = fd.feed_by_name(_feeds(spark, tables_dir), "pharmacy_consumption")
    root = dataset_root(spark, tables_dir)
    # the inventory snapshot runs after the same night's consumption extract
    as_of = latest_run_date(_runs(spark, tables_dir), consumption)
    ex.run_extract(spark, consumption, _records(spark, tables_dir), as_of, root)
    return _feed_run(spark, tables_dir, "pharmacy_inventory")


def production_report_run(spark: SparkSession, tables_dir: str,
                          as_of: dt.date | None = None) -> DataFrame:
    """The monthly production report: extract the month, summarize, publish by month key."""
    feed = fd.feed_by_name(_feeds(spark, tables_dir), "production_by_diagnosis")
    as_of = as_of or latest_run_date(_runs(spark, tables_dir), feed)
    return ex.run_report(spark, feed, {"source_records": _records(spark, tables_dir)},
                         ex.REPORTS[feed.name], as_of, dataset_root(spark, tables_dir))


def _records_with_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    feeds = _feeds(spark, tables_dir).select("feed_id", F.col("name").alias("feed_name"))
    records = _records(spark, tables_dir)
    return records.join(broadcast_if_small(feeds), "feed_id", "left").select(
        *S.SOURCE_RECORD_COLUMNS, "feed_name",
        F.date_format("record_date", "yyyyMM").alias("period"))


def publish_extract_by_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All source records published by feed and month, replaceable period by period."""
    rows = _records_with_periods(spark, tables_dir)
    path = f"{dataset_root(spark, tables_dir)}/records_by_period"
    publish_by_period(rows, path, ["feed_name", "period"], covers_all=True)
    return read_published(spark, path, published_schema(rows, ["feed_name", "period"]))


def truncate_long_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every source record with text over 1000 characters cut and marked."""
    return truncate_strings(_records(spark, tables_dir))


def csv_extract_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source records written as a CSV folder and read back with their schema."""
    path = f"{dataset_root(spark, tables_dir)}/csv/source_records.csv"
    write_csv(_records(spark, tables_dir).select(*S.SOURCE_RECORD_COLUMNS), path)
    return read_csv(spark, path, S.SOURCE_RECORDS_SCHEMA)


def workbook_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One workbook (or more) per feed and month of source records; returns the manifest."""
    folder = run_folder(spark, "workbooks/source_records")
    manifest = write_workbooks(_records_with_periods(spark, tables_dir), folder,
                               by=["feed_name", "period"], columns=S.SOURCE_RECORD_COLUMNS)
    return manifest.select("feed_name", "period", "part", "rows", "file_name")


def workbook_import(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The workbooks written from source records, read back into one table."""
    folder = run_folder(spark, "workbooks/source_records")
    write_workbooks(_records_with_periods(spark, tables_dir), folder,
                    by=["feed_name", "period"], columns=S.SOURCE_RECORD_COLUMNS)
    return read_workbooks(spark, folder, S.SOURCE_RECORDS_SCHEMA)


def record_lateness_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed and month, how many records arrived 1, 7 and 30 days late, and the worst delay."""
    return fd.record_lateness(_records(spark, tables_dir))


def feed_run_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed, the nights with no finished or backfilled run, for planning backfills."""
    return fd.run_gaps(_runs(spark, tables_dir), _feeds(spark, tables_dir))


def stale_extract_rerun(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find published extracts that miss late records, and publish those again.

    Returns every published label as it stood before; labels that miss nothing stay untouched.
    Exchange files are renewed with the published results.
    """
    feeds, records = _feeds(spark, tables_dir), _records(spark, tables_dir)
    last = reruns.last_runs(_runs(spark, tables_dir), feeds)
    report = reruns.stale_labels(records, last)
    path = run_folder(spark, "feeds/stale_labels")
    report.write.parquet(path)
    report = spark.read.schema(report.schema).parquet(path)

    stale = report.where("stale")
    again = reruns.records_of_labels(
        records, last.join(broadcast_if_small(stale), reruns.LABEL, "left_semi"))
    labels = defaultdict(list)  # one label for each period of a feed
    for row in stale.select("feed_id", "period_label").collect():
        labels[row["feed_id"]].append(row["period_label"])
    for feed in fd.all_feeds(feeds):
        if feed.feed_id in labels:
            ex.run_labels_again(feed, again.where(F.col("feed_id") == feed.feed_id).drop("started_at"),
                                labels[feed.feed_id], dataset_root(spark, tables_dir))
    return report


def nightly_schedule_run(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """The whole night of one date (default: the latest logged run date), ready to be run again."""
    as_of = as_of or _runs(spark, tables_dir).agg(F.max("as_of")).first()[0]
    return nightly.nightly_schedule_run(
        spark, _feeds(spark, tables_dir), _records(spark, tables_dir),
        *read_appointment_inputs(spark, tables_dir), as_of, dataset_root(spark, tables_dir))
