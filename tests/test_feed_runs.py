"""Feed runs leave their published result and exchange file in step, however often they run."""

from __future__ import annotations

import datetime as dt
import os
import tracemalloc
from collections import Counter

import pyarrow as pa
import pytest

from clinicflow import schemas as S
from clinicflow.jobs import feeds as jobs
from clinicflow.operators.feeds import feed_by_name, resolve
from clinicflow.plans import extracts as ex
from clinicflow.session import dataset_root, run_folder
from clinicflow.sources.workbooks import WorkbookWriter, decode_workbook, read_workbooks

NIGHT = dt.date(2025, 3, 15)


@pytest.fixture()
def tables(spark, data_dir):
    """A few records of a report feed and a plain one, made up for the test, and their runs."""
    folder = run_folder(spark, "feed-run-test")
    specs = spark.read.parquet(f"{data_dir}/sf0.001/feed_specs.parquet")
    specs.write.parquet(f"{folder}/feed_specs.parquet")
    return folder


def _write(spark, folder, feeds, records):
    runs = [(i, feed.feed_id, NIGHT, dt.datetime(2025, 3, 15, 2), 1, "ok") for i, feed in enumerate(feeds)]
    schema = "run_id long, feed_id long, as_of date, started_at timestamp_ntz, attempt int, outcome string"
    spark.createDataFrame(runs, schema).write.mode("overwrite").parquet(f"{folder}/extract_runs.parquet")
    rows = [(i, feed.feed_id, day, at, "N", "s", "c", "p", "x" * 1500, None, 2, 1.5)
            for i, (feed, day, at) in enumerate(records)]
    spark.createDataFrame(rows, S.SOURCE_RECORDS_SCHEMA).write.mode("overwrite").parquet(
        f"{folder}/source_records.parquet")


def test_late_records_renew_reports_and_their_files(spark, tables):
    specs = spark.read.parquet(f"{tables}/feed_specs.parquet")
    report, plain = (feed_by_name(specs, x) for x in ("production_by_diagnosis", "clinical_form_usage"))
    day, early = dt.date(2025, 3, 14), dt.datetime(2025, 3, 14, 9)
    records = [(report, day, early), (plain, day, early)]
    _write(spark, tables, [report, plain], records)
    jobs.production_report_run(spark, tables)
    jobs.day_feed_extract(spark, tables, plain.name)
    root = dataset_root(spark, tables)

    def state(feed):
        label = resolve(feed, NIGHT).label
        files = [x for x in os.listdir(ex.files_path(root, feed).removeprefix("file:")) if x[0] not in "._"]
        assert files == [f"{label}.xlsx"]
        published = spark.read.parquet(ex.published_path(root, feed))
        data = published.drop("period_label")
        book = read_workbooks(spark, f"{ex.files_path(root, feed)}/{label}.xlsx", data.schema)
        assert Counter(book.drop("file_name", "row_ordinal").collect()) == Counter(data.collect())
        return published.columns, published.collect()

    columns, before = state(report)
    assert [r.records for r in before] == [1] and len(state(plain)[1]) == 1
    late = dt.datetime(2025, 3, 16, 9)
    _write(spark, tables, [report, plain], [*records, (report, day, late), (plain, day, late)])
    assert all(r.stale for r in jobs.stale_extract_rerun(spark, tables).collect())
    assert state(report)[0] == columns and [r.records for r in state(report)[1]] == [2]
    assert sorted(len(r.description) for r in state(plain)[1]) == [1013, 1013]


def test_a_second_night_changes_nothing(spark, data_dir):
    tables = f"{data_dir}/odd"
    first, again = (jobs.nightly_schedule_run(spark, tables).collect() for _ in range(2))
    assert first == again and len({r.file_name for r in first}) == len(first)
    specs = spark.read.parquet(f"{tables}/feed_specs.parquet")
    for row in first:
        if row.feed_id is not None:
            folder = ex.files_path(dataset_root(spark, tables), feed_by_name(specs, row.name))
            assert os.listdir(folder.removeprefix("file:")).count(row.file_name) == 1


def test_long_sheets_need_little_memory():
    rows, path = 40_000, os.path.join(run_folder_for_files(), "long.xlsx")
    batch = pa.record_batch({"text": ["some text"] * 1000, "n": list(range(1000))})
    tracemalloc.start()
    with open(path, "wb") as out:
        book = WorkbookWriter(out, batch.schema)
        for _ in range(rows // 1000):
            book.write(batch)
        book.close()
    with open(path, "rb") as file:
        schema = S.string_schema(["text", "n"])
        assert sum(1 for _ in decode_workbook(file, schema)) == rows
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 4_000_000


def run_folder_for_files() -> str:
    import tempfile

    return tempfile.mkdtemp(prefix="clinicflow-test-")
