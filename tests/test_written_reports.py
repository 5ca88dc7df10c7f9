"""Reports leave the files and quarantine tables that later work reads."""

from __future__ import annotations

import csv
import glob
from collections import Counter

import pytest

from clinicflow.jobs import appointments, ingest
from clinicflow.session import dataset_root


@pytest.fixture(scope="module")
def tables(data_dir):
    return f"{data_dir}/odd"


@pytest.mark.parametrize("job, name", [
    (appointments.open_slots_report, "open_slots"),
    (appointments.unmapped_services_report, "unmapped_services"),
    (appointments.visit_type_error_report, "visit_type_errors"),
    (appointments.appointment_detail, "appointment_detail"),
    (appointments.date_parse_audit, "malformed_dates")])
def test_reports_are_written_once_however_often_they_run(spark, tables, job, name):
    job(spark, tables)
    rows = Counter(job(spark, tables).collect())
    written = spark.read.parquet(f"{dataset_root(spark, tables)}/appointments/{name}")
    assert rows and Counter(written.collect()) == rows


def test_ordered_files_read_by_name_give_every_position(spark, tables):
    for _ in range(2):
        ordered = appointments.ordered_detail_export(spark, tables)
    folder = f"{dataset_root(spark, tables)}/appointments/ordered_detail.csv".removeprefix("file:")
    rows = []
    for path in sorted(glob.glob(f"{folder}/*/*.csv")):
        with open(path, newline="", encoding="utf-8") as file:
            rows += [(int(r["export_position"]), r["site"], r["appt_date"]) for r in csv.DictReader(file)]
    assert len(glob.glob(f"{folder}/*")) > 1
    assert [r[0] for r in rows] == list(range(1, len(rows) + 1))
    want = ordered.select("export_position", "site", "appt_date").orderBy("export_position").collect()
    assert rows == [(r[0], r[1] or "", r[2] or "") for r in want]


def test_ingest_sets_malformed_lines_aside(spark, tables):
    parsed = ingest.booking_file_ingest(spark, tables).count()
    aside = spark.read.parquet(f"{dataset_root(spark, tables)}/landing/quarantine")
    lines = spark.read.parquet(f"{tables}/booking_feed_lines.parquet").where("line_no > 1")
    assert aside.count() and parsed + aside.count() == lines.select("batch_id", "line_no").distinct().count()
