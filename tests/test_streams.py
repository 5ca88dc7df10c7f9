"""Stream refresh: late rows replace their period whole, and a restart counts nothing twice."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from collections import Counter

from clinicflow import schemas as S
from clinicflow.streaming import refresh


def _record(record_id, feed_id, day, at):
    return (record_id, feed_id, day, at, "site", "svc", "doc", None, "d", None, 1, 2.0)


def _drain(spark, incoming, root):
    stream = (spark.readStream.schema(S.SOURCE_RECORDS_SCHEMA)
              .option("maxFilesPerTrigger", 1).parquet(incoming))
    refresh.refresh_monthly_extracts(stream, root, f"{root}/_checkpoint").awaitTermination()


def _totals(spark, root):
    rows = refresh.period_totals(refresh.read_monthly_extracts(spark, root)).collect()
    return {(r.feed_id, r.period): (r.rows, r.last_recorded_at) for r in rows}


def test_monthly_extracts_follow_late_rows_across_a_restart(spark):
    root = tempfile.mkdtemp(prefix="clinicflow-stream-")
    incoming = os.path.join(root, "incoming")
    jan, feb = dt.date(2025, 1, 15), dt.date(2025, 2, 3)
    t = dt.datetime
    first = [_record(1, 1, jan, t(2025, 1, 16)), _record(2, 1, feb, t(2025, 2, 4)),
             _record(3, 2, None, t(2025, 2, 5))]
    # a late January row, an exact repeat and a row of a new feed
    second = [_record(4, 1, jan, t(2025, 3, 1)), _record(4, 1, jan, t(2025, 3, 1)),
              _record(5, 3, feb, t(2025, 3, 2))]
    spark.createDataFrame(first, S.SOURCE_RECORDS_SCHEMA).write.mode("append").parquet(incoming)
    _drain(spark, incoming, root)
    assert _totals(spark, root) == {(1, "202501"): (1, t(2025, 1, 16)),
                                    (1, "202502"): (1, t(2025, 2, 4)),
                                    (2, None): (1, t(2025, 2, 5))}
    spark.createDataFrame(second, S.SOURCE_RECORDS_SCHEMA).write.mode("append").parquet(incoming)
    _drain(spark, incoming, root)
    _drain(spark, incoming, root)  # nothing new: a second restart changes nothing
    want = Counter()
    for r in first + second:
        want[(r[1], r[2].strftime("%Y%m") if r[2] else None)] += 1
    got = _totals(spark, root)
    assert {k: v[0] for k, v in got.items()} == dict(want)
    assert got[(1, "202501")] == (3, t(2025, 3, 1))


def test_landed_lines_take_a_folder_for_each_batch_not_for_each_day(spark):
    root = tempfile.mkdtemp(prefix="clinicflow-stream-")
    incoming = os.path.join(root, "incoming")
    # made-up bookings of ten days in each of two files, and a late line of an earlier day
    def line(number, day):
        values = {"appointment_id": str(number), "booked_date": "01/01/2025", "payer": "P",
                  "appt_date": f"{day:02d}/02/2025", "appt_time": "08:00", "site": "S",
                  "specialty": "E", "doctor": f"D{number}", "status": "ATENDIDA", "service": "X",
                  "visit_type": "CONTROL", "affiliation": "OTRO", "duration": "00:20:00"}
        return ",".join(values.get(c, "") for c in S.BOOKING_COLUMNS)

    def land(batch_id, days):
        rows = [(batch_id, f"f{batch_id}", dt.datetime(2025, 1, batch_id), n + 2,
                 line(100 * batch_id + n, day)) for n, day in enumerate(days)]
        spark.createDataFrame(rows, schema).write.mode("append").parquet(incoming)

    schema = "batch_id long, file_name string, landed_at timestamp_ntz, line_no int, line string"
    agenda = spark.createDataFrame([], S.string_schema(S.AGENDA_COLUMNS))
    catalog = spark.createDataFrame([("X", "E", "X", "C", 1)], "service string, report_specialty "
                                    "string, report_service string, care_type string, row_ordinal long")

    def drain():
        stream = spark.readStream.schema(schema).parquet(incoming)
        refresh.refresh_daily_summary(stream, agenda, catalog, root,
                                      f"{root}/_checkpoint").awaitTermination()

    land(1, range(1, 11))
    land(2, range(1, 11))
    drain()
    land(3, [4])
    drain()
    folders = [folder for folder, _, files in os.walk(f"{root}/lines")
               if any(f.endswith(".parquet") for f in files)]
    assert len(folders) == 3
    counts = {r.Fecha.day: r.Asignadas for r in refresh.read_refreshed_summary(spark, root).collect()}
    assert counts == {day: 3 if day == 4 else 2 for day in range(1, 11)}
