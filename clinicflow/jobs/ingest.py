"""Landed booking files, one function per report, each taking (spark, tables_dir).

``tables_dir`` holds ``booking_feed_lines``: the raw lines of nightly booking
files.  Parsed rows and quarantined lines are published under the dataset's
output root, partitioned by ``batch_id``; a replayed batch replaces its own
partition, so landing a file twice never duplicates its rows.
"""

from __future__ import annotations

import warnings
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clinicflow import schemas as S
from clinicflow.operators import history, landing
from clinicflow.plans import restatements
from clinicflow.session import dataset_root
from clinicflow.sources.publish import (publish_by_period, publish_table, published_schema,
                                        read_published)
from clinicflow.sources.tables import read_agenda, read_catalog, read_table

INGEST_COLUMNS = ["batch_id", "line_no", "file_name", "landed_at"] + S.BOOKING_COLUMNS
QUARANTINE_COLUMNS = ["batch_id", "line_no", "file_name", "landed_at", "field_count", "line"]
HISTORY_COLUMNS = ["source", "batch_id", "line_no", "file_name"] + S.BOOKING_COLUMNS


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "booking_feed_lines")


def _publish_by_batch(df: DataFrame, path: str, columns: list[str]) -> DataFrame:
    """Replace each batch's partition with ``df``'s rows, clear batches without any, and read
    the table back."""
    publish_by_period(df, path, ["batch_id"], covers_all=True)
    data = [f for f in df.schema.fields if f.name != "batch_id"]
    schema = T.StructType(data + [T.StructField("batch_id", T.LongType(), True)])
    return df.sparkSession.read.schema(schema).parquet(path).select(*columns)


def booking_file_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed lines parsed into the 37 bookings columns, each line once, by batch.

    Fields are bound by position.  Lines with another number of fields are set aside in the
    quarantine table.  Files whose header names other columns may have values in the wrong ones:
    they are listed in the table ``unexpected_headers``, and a warning gives their number.
    """
    lines, root = _lines(spark, tables_dir), f"{dataset_root(spark, tables_dir)}/landing"
    odd = publish_table(landing.unexpected_headers(lines), f"{root}/unexpected_headers").count()
    if odd:
        warnings.warn(f"{odd} landed files with unexpected headers, see {root}/unexpected_headers",
                      stacklevel=2)
    parsed, quarantined = landing.parse_landed_lines(lines)
    _publish_by_batch(quarantined, f"{root}/quarantine", QUARANTINE_COLUMNS)
    return _publish_by_batch(parsed, f"{root}/bookings", INGEST_COLUMNS)


def booking_line_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed data lines that do not split into exactly 37 fields."""
    _, quarantined = landing.parse_landed_lines(_lines(spark, tables_dir))
    path = f"{dataset_root(spark, tables_dir)}/landing/quarantine"
    return _publish_by_batch(quarantined, path, QUARANTINE_COLUMNS)


def landed_booking_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The register of landed booking files: one row per batch."""
    return landing.landed_batches(_lines(spark, tables_dir))


def booking_history_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole booking history: the last sound delivery of each archive, and all nightly files.

    Rows are published by source and file, so a file delivered again replaces its earlier rows.
    Lines with a wrong number of fields, and archive deliveries whose heading has one, are set
    aside in tables of their own.
    """
    archive = read_table(spark, tables_dir, "booking_archive_lines")
    deliveries = history.archive_deliveries(archive)
    by_source = history.history_lines(archive, deliveries, _lines(spark, tables_dir))

    def every(part) -> DataFrame:
        return reduce(DataFrame.unionByName, [
            part(lines).withColumn("source", F.lit(name)) for name, lines in by_source.items()])

    root, keys = f"{dataset_root(spark, tables_dir)}/landing/history", ["source", "file_name"]
    rows = every(landing.parsed_bookings)
    publish_by_period(rows, f"{root}/bookings", keys, covers_all=True)
    publish_by_period(every(landing.quarantined_lines), f"{root}/quarantine", keys, covers_all=True)
    publish_by_period(deliveries.where("not sound"), f"{root}/rejected_deliveries", ["file_name"],
                      covers_all=True)
    return read_published(spark, f"{root}/bookings", published_schema(rows, keys)).select(
        *HISTORY_COLUMNS)


def restated_daily_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published daily summaries that late lines have made wrong; those days are published again."""
    landed, _ = landing.parse_landed_lines(_lines(spark, tables_dir))
    return restatements.restate_daily_reports(
        spark, landed, read_agenda(spark, tables_dir), read_catalog(spark, tables_dir),
        dataset_root(spark, tables_dir))
