"""CSV and workbook files: exact round trips, part numbering and the extract-file choice."""

from __future__ import annotations

import datetime as dt
import glob
import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T
from clinicflow.sources.workbooks import (DATA_ROW_LIMIT, WorkbookReader, decode_workbook,
                                          read_workbooks, with_place, write_workbooks)

SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("txt", T.StringType()),
    T.StructField("day", T.DateType()),
    T.StructField("at", T.TimestampNTZType()),
    T.StructField("n", T.IntegerType()),
    T.StructField("x", T.DoubleType()),
])

# made-up values: commas, quotes, tabs, line breaks, edge spaces, text outside the
# basic plane, XML-special characters, long text and nulls
ODD_ROWS = [
    (1, 'a, "quoted" value', dt.date(2025, 1, 31), dt.datetime(2025, 1, 31, 23, 59, 58), 3, 1.5),
    (2, "tab\there\nnew line", None, None, None, None),
    (3, "  edge spaces  ", dt.date(2024, 2, 29), dt.datetime(2024, 2, 29, 0, 0, 1), -7, -0.25),
    (4, "emoji \U0001F600 ñ é <&> ]]>", dt.date(2026, 6, 30), dt.datetime(2026, 6, 30, 12), 0, 0.0),
    (5, None, dt.date(2025, 7, 1), dt.datetime(2025, 7, 1, 8, 30), 2_000_000_000, 1e-9),
    (6, "x" * 5000, dt.date(2025, 7, 1), dt.datetime(2025, 7, 1, 8, 30), 1, 123456.789),
    (6, "x" * 5000, dt.date(2025, 7, 1), dt.datetime(2025, 7, 1, 8, 30), 1, 123456.789),
]


@pytest.fixture()
def folder():
    return tempfile.mkdtemp(prefix="clinicflow-test-")


def test_workbook_round_trip_keeps_values_and_rows(spark, folder):
    df = spark.createDataFrame(ODD_ROWS, SCHEMA).withColumn("grp", F.lit("g"))
    target = os.path.join(folder, "books")
    manifest = write_workbooks(df, target, by=["grp"], columns=SCHEMA.fieldNames()).collect()
    assert [(m.grp, m.part, m.rows) for m in manifest] == [("g", 1, len(ODD_ROWS))]
    back = read_workbooks(spark, target, SCHEMA)
    rows = back.collect()
    assert sorted(r.row_ordinal for r in rows) == list(range(2, 2 + len(ODD_ROWS)))
    values = Counter(tuple(r)[2:] for r in rows)
    want = Counter((i, t, d, a, n, x) for i, t, d, a, n, x in ODD_ROWS)
    assert values == want


def test_a_large_workbook_is_read_by_several_tasks(spark, folder):
    # made-up text that does not shrink, with markup and line ends in it
    text = F.concat_ws("<row r>&\r\n", *[F.sha2(F.concat("id", F.lit(i)), 512) for i in range(8)])
    df = spark.range(9000, numPartitions=3).select("id", text.alias("txt"), F.lit("g").alias("g"))
    target = os.path.join(folder, "large")
    path = write_workbooks(df, target, by=["g"], columns=["id", "txt"]).collect()[0].file_name
    schema = df.drop("g").schema
    parts = WorkbookReader(target, with_place(schema), False).partitions()
    assert len(parts) > 2
    back = read_workbooks(spark, target, schema).collect()
    assert sorted(r.row_ordinal for r in back) == list(range(2, 9002))
    assert {(r.id, r.txt) for r in back} == {(r.id, r.txt) for r in df.collect()}
    with open(path, "rb") as file:
        whole = list(decode_workbook(file, schema))
        for shares in (2, 7, 12):
            assert whole == [row for i in range(shares) for row in decode_workbook(
                file, schema, share=i, shares=shares)]


def test_workbook_parts_are_full_but_the_last(spark, folder):
    # groups of 0..22 rows spread over several partitions, split in parts of 5
    n = 230
    df = (spark.range(n, numPartitions=7)
          .withColumn("grp", (F.col("id") % 23).cast("string"))
          .withColumn("txt", F.concat(F.lit("row "), F.col("id").cast("string"))))
    target = os.path.join(folder, "parts")
    manifest = write_workbooks(df, target, by=["grp"], columns=["id", "txt"], max_rows=5)
    parts = {}
    for m in manifest.collect():
        parts.setdefault(m.grp, []).append((m.part, m.rows))
    for grp, got in parts.items():
        size = sum(1 for i in range(n) if str(i % 23) == grp)
        full, rest = divmod(size, 5)
        want = [(k + 1, 5) for k in range(full)] + ([(full + 1, rest)] if rest else [])
        assert sorted(got) == want, grp
    back = read_workbooks(spark, target, T.StructType([T.StructField("id", T.LongType()),
                                                      T.StructField("txt", T.StringType())]))
    assert sorted(r.id for r in back.collect()) == list(range(n))
    assert DATA_ROW_LIMIT == 1_048_575
