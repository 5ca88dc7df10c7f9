"""Column functions checked row by row against plain Python on small built rows."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import functions as F

from clinicflow.functions import dates, text


def _python_title(s):
    if s is None:
        return None
    return "".join(w[:1].upper() + w[1:].lower() if w[:1].isalpha() else w
                   for w in re.findall(r"[^\W\d_]+|(?:[\W\d_])+", s))


def _python_dmy(s):
    if s is None or not re.fullmatch(r"[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}", s):
        return None
    d, m, y = (int(p) for p in s.split("/"))
    try:
        return dt.date(y, m, d)
    except ValueError:
        return None


def _python_minutes(s):
    m = re.fullmatch(r"([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})", s or "")
    if not m:
        return None
    h, mi, se = (int(g) for g in m.groups())
    return h * 60 + mi if h <= 23 and mi <= 59 and se <= 59 else None


def test_title_case(spark):
    values = ["ATENDIDA", "primer vez ", "1RA VEZ", "NO-ASISTE", "  cancelada", "ÑANDÚ árbol",
              "", None, "x", "remisión\tOK", "123"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(text.title_case("v")).collect()]
    assert got == [_python_title(v) for v in values]


def test_normalize_key_strips_unicode_space(spark):
    values = ["  Cardiología\t", " MEDICINA  GENERAL　", "x", "", None, "\n\r"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(text.normalize_key("v")).collect()]
    assert got == [None if v is None else v.lower().strip() for v in values]


def test_parse_dmy_against_python(spark):
    values = ["1/2/2025", "01/02/2025", "31/02/2025", "29/02/2024", "29/02/2025", "2025-03-05",
              "05/03/2025 10:00", "ND", "", None, "31/12/2025", "1/13/2025", "0/1/2025"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(dates.parse_dmy("v")).collect()]
    assert got == [_python_dmy(v) for v in values]


def test_dmy_spellings_parse_back(spark):
    day = dt.date(2025, 3, 5)
    spellings = dates.dmy_spellings(day)
    assert sorted(spellings) == ["05/03/2025", "05/3/2025", "5/03/2025", "5/3/2025"]
    df = spark.createDataFrame([(s,) for s in spellings], "v string")
    assert {r[0] for r in df.select(dates.parse_dmy("v")).collect()} == {day}


def test_duration_minutes(spark):
    values = ["0:20:00", "00:30:59", "1:05:00", "23:59:59", "24:00:00", "20 min", "0:60:00",
              None, "", "1:5:3"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(dates.duration_minutes("v")).collect()]
    assert got == [_python_minutes(v) for v in values]


def test_truncate_counts_code_points(spark):
    limit = 5
    # made-up values: one over the limit with a character outside the basic plane
    values = ["abcde", "abcdef", "ab\U0001F600cdef", None, ""]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(text.truncate_text("v", limit)).collect()]
    want = [None if v is None else (v[:limit] + text.TRUNCATE_MARKER if len(v) > limit else v)
            for v in values]
    assert got == want


def test_truncate_strings_keeps_other_types(spark):
    df = spark.createDataFrame([(1, "x" * 1001, 2.5)], "a int, b string, c double")
    row = text.truncate_strings(df).first()
    assert row.a == 1 and row.c == 2.5
    assert row.b == "x" * 1000 + text.TRUNCATE_MARKER


def test_wait_days_negative_when_booked_after(spark):
    df = spark.createDataFrame([(dt.date(2025, 1, 10), dt.date(2025, 1, 1)),
                                (dt.date(2025, 1, 1), dt.date(2025, 1, 3))], "a date, b date")
    got = [r[0] for r in df.select(dates.wait_days("a", "b")).collect()]
    assert got == [9, -2]


def test_digit_ids_order_by_value_at_any_length(spark):
    ids = ["0012", "9", "12a", None, "9" * 40, "1" + "0" * 40, "000", "7\n"]
    df = spark.createDataFrame([(v,) for v in ids], "v string")
    key = dates.digit_id_order("v")
    got = [r[0] for r in df.where(key.isNotNull()).orderBy(key).collect()]
    assert got == ["000", "9", "0012", "9" * 40, "1" + "0" * 40]


def test_text_after_a_duration_or_date_is_malformed(spark):
    df = spark.createDataFrame([("00:20:00", "01/02/2025"), ("00:20:00\n", "01/02/2025\n")],
                               "d string, t string")
    got = df.select(dates.duration_minutes("d"), dates.parse_dmy("t").isNotNull()).collect()
    assert [tuple(r) for r in got] == [(20, True), (None, False)]
