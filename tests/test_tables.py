"""Generic table operators."""

from __future__ import annotations

from pyspark.sql import functions as F

from clinicflow.operators.tables import ensure_columns


def test_absent_columns_are_added_and_present_ones_kept(spark):
    rows = spark.createDataFrame([(7, None)], "a int, b int")
    assert [tuple(r) for r in ensure_columns(rows, ["b", "c", "a"]).collect()] == [(7, None, 0)]
    blank = ensure_columns(rows, ["c"], F.lit(None).cast("string"))
    assert blank.dtypes == [("a", "int"), ("b", "int"), ("c", "string")]
    assert ensure_columns(rows, ["a"]) is rows
