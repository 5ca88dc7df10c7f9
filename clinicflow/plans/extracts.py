"""Nightly feed runs: window, extract, cut long text, publish under the period label.

``run_extract`` serves the plain extract feeds (day, month, year and snapshot
kinds); ``run_report`` serves feeds whose extracts feed a report transform before
publishing.  Every run replaces the published result of its label and nothing
else, and also writes the exchange file its feed asks for (CSV or workbooks).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicflow.functions.text import truncate_strings
from clinicflow.operators.feeds import Feed, Window, resolve
from clinicflow.session import run_folder
from clinicflow.sources.csv_files import write_csv
from clinicflow.sources.extracts import extract_range, extract_snapshot
from clinicflow.sources.publish import (publish_by_period, publish_label, published_schema,
                                        read_published)
from clinicflow.sources.workbooks import replace_workbooks, write_empty_workbook


def select_window(source: DataFrame, feed: Feed, window: Window,
                  feed_column: str | None = "feed_id") -> DataFrame:
    """The source rows of one feed run, as they are."""
    rows = source.where(F.col(feed_column) == feed.feed_id) if feed_column else source
    if feed.kind == "snapshot":
        return extract_snapshot(rows)
    return extract_range(rows, feed.date_column or "record_date", window.start, window.end)


def extract_feed(source: DataFrame, feed: Feed, window: Window,
                 feed_column: str | None = "feed_id") -> DataFrame:
    """The source rows of one feed run, long text cut when the feed asks for it."""
    rows = select_window(source, feed, window, feed_column)
    if feed.truncate:
        rows = truncate_strings(rows)
    return rows.withColumn("period_label", F.lit(window.label))


def published_path(root: str, feed: Feed) -> str:
    return f"{root.rstrip('/')}/{feed.folder}/{feed.name}"


def files_path(root: str, feed: Feed) -> str:
    """Folder of a feed's exchange files, one for each period label."""
    return f"{published_path(root, feed)}_files"


def export_files(published: DataFrame, feed: Feed, root: str, labels: Sequence[str]) -> None:
    """Write the exchange file of each label from its published rows, replacing an earlier one.

    Workbooks of all labels are written by one job.  A CSV file is a folder of part files, and a
    label without rows gets a file with headings only.
    """
    spark, folder = published.sparkSession, files_path(root, feed)
    rows = published.where(F.col("period_label").isin(list(labels)))
    columns = [c for c in published.columns if c != "period_label"]
    if feed.file_ext == "csv":
        for label in labels:
            write_csv(rows.where(F.col("period_label") == label).select(*columns),
                      f"{folder}/{label}.csv")
        return
    written = replace_workbooks(rows, folder, "period_label", run_folder(spark, "feeds/written_workbooks"))
    for label in set(labels) - {r["period_label"] for r in written.select("period_label").collect()}:
        write_empty_workbook(f"{folder}/{label}.xlsx", columns)


def run_extract(spark: SparkSession, feed: Feed, source: DataFrame, as_of: dt.date | None,
                root: str, write_file: bool = True) -> DataFrame:
    """One night of a plain extract feed; returns the published rows read back."""
    window = resolve(feed, as_of)
    rows = extract_feed(source, feed, window)
    published = publish_label(rows, published_path(root, feed), window.label)
    if write_file:
        export_files(published, feed, root, [window.label])
    return published


def run_report(spark: SparkSession, feed: Feed, sources: Mapping[str, DataFrame],
               transform: Callable[..., DataFrame], as_of: dt.date, root: str) -> DataFrame:
    """One night of a report feed: extract every source, transform, publish, write its file."""
    window = resolve(feed, as_of)
    extracts = [extract_feed(df, feed, window).drop("period_label") for df in sources.values()]
    result = transform(*extracts).withColumn("period_label", F.lit(window.label))
    published = publish_label(result, published_path(root, feed), window.label)
    export_files(published, feed, root, [window.label])
    return published


def run_labels_again(feed: Feed, rows: DataFrame, labels: Sequence[str], root: str) -> None:
    """Publish several labels of a feed again from their source rows, and renew their files.

    ``rows`` holds the present source rows with the ``period_label`` they belong to.  A report feed
    publishes what its report makes of each label's rows, as its nightly run does.
    """
    if feed.name in REPORTS:
        rows = REPORTS[feed.name](rows, by=["period_label"])
    elif feed.truncate:
        rows = truncate_strings(rows)
    path = published_path(root, feed)
    publish_by_period(rows, path, ["period_label"], covered=[(label,) for label in labels])
    schema = published_schema(rows, ["period_label"])
    export_files(read_published(rows.sparkSession, path, schema), feed, root, labels)


def production_summary(records: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Production report transform: records, quantity and value per site, service and code.

    With ``by``, the records of several runs are reported apart.
    """
    value = F.col("quantity").cast("double") * F.col("unit_value")
    return (records.groupBy(*by, "site", "service", "document_code")
                   .agg(F.count(F.lit(1)).alias("records"),
                        F.sum("quantity").cast("bigint").alias("quantity"),
                        F.sum(value).alias("value"),
                        F.min("record_date").alias("first_date"),
                        F.max("record_date").alias("last_date")))


#: Feeds that publish a report on their records instead of the records.
REPORTS = {"production_by_diagnosis": production_summary}
