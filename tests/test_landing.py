"""Landed CSV lines split like Python's csv module; malformed lines are set aside."""

from __future__ import annotations

import csv
import io

from pyspark.sql import functions as F

from clinicflow import schemas as S
from clinicflow.operators import landing


def _python_fields(line):
    return next(csv.reader(io.StringIO(line)))


def test_split_and_unquote_match_csv_module(spark):
    # made-up lines with quoted commas, doubled quotes, edge spaces and blanks
    lines = ['a,b,c', '"x, y",2,"say ""hi"""', ',,', '" padded ",z,', 'one', '"",x,""']
    df = spark.createDataFrame([(v,) for v in lines], "line string")
    fields = landing.split_fields("line")
    got = df.select(F.transform(fields, landing.unquote).alias("f")).collect()
    for line, row in zip(lines, got):
        # blank fields, quoted or not, are null
        assert row.f == [None if v == "" else v for v in _python_fields(line)], line


def test_parse_sets_aside_wrong_widths_and_drops_replays(spark):
    header = ",".join(S.BOOKING_COLUMNS)
    good = ",".join(str(i) for i in range(len(S.BOOKING_COLUMNS)))
    short = ",".join(str(i) for i in range(len(S.BOOKING_COLUMNS) - 2))
    rows = [(1, "f1.csv", "2025-01-01 01:00:00", 1, header),
            (1, "f1.csv", "2025-01-01 01:00:00", 2, good),
            (1, "f1.csv", "2025-01-01 01:00:00", 3, short),
            # the same batch landing again later, and a line landing twice at once
            (1, "f1.csv", "2025-01-02 01:00:00", 1, header),
            (1, "f1.csv", "2025-01-02 01:00:00", 2, good),
            (1, "f1.csv", "2025-01-02 01:00:00", 3, short),
            (1, "f1.csv", "2025-01-02 01:00:00", 3, short)]
    lines = spark.createDataFrame(rows, "batch_id bigint, file_name string, landed_at string, "
                                        "line_no int, line string").withColumn(
        "landed_at", F.to_timestamp("landed_at"))
    parsed, quarantined = landing.parse_landed_lines(lines)
    assert parsed.count() == 1
    q = quarantined.collect()
    assert len(q) == 1 and q[0]["field_count"] == len(S.BOOKING_COLUMNS) - 2


def test_quotes_inside_and_long_fields_lose_no_text(spark):
    long = '"' + "x, " * 40_000 + '""' * 5_000 + '"'
    lines = {'ab"c,d"e,2': ['ab"c,d"e', "2"], '"abc"def,2': ['"abc"def', "2"],
             'a,"b,c': ["a", '"b,c'], f"{long},z": [long, "z"]}
    df = spark.createDataFrame([(v,) for v in lines], "line string")
    got = {r.line: r.fields for r in df.select("line", landing.split_fields("line").alias("fields"))
           .collect()}
    assert got == lines


def test_headers_with_other_names_are_found(spark):
    rows = [(1, "a.csv", 1, ",".join(S.BOOKING_COLUMNS)), (2, "b.csv", 1, "id,when"),
            (2, "b.csv", 2, "1,2")]
    lines = spark.createDataFrame(rows, "batch_id long, file_name string, line_no int, line string")
    assert [tuple(r) for r in landing.unexpected_headers(lines).collect()] == [(2, "b.csv")]
