"""The export in slot order: one shuffle of whole rows, and the rows of the finished detail."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from clinicflow import schemas as S
from clinicflow.operators.appointments import build_stages, ordered_export


@pytest.fixture(scope="module")
def stages(spark):
    """Made-up extracts: repeated, missing and unmatched ids, incomplete slots, open slots."""
    rng = random.Random(5)

    def rows(columns, n):
        values = {
            "appointment_id": lambda: rng.choice([None, "x1", "007", *map(str, range(1, 150))]),
            "site": lambda: rng.choice(["A", "B", None]),
            "specialty": lambda: "Cardio",
            "doctor": lambda: rng.choice(["Dr X", "Dr Y", None]),
            "appt_date": lambda: rng.choice(["02/01/2025", "3/1/2025", "31/02/2025"]),
            "appt_time": lambda: rng.choice(["08:00", "09:00"]),
            "booked_date": lambda: rng.choice(["01/01/2025", None]),
            "status": lambda: rng.choice(["ATENDIDA", "CANCELADA", "INATENCION", None]),
            "district": lambda: rng.choice(["north", "south", None]),
            "service": lambda: "Consulta",
            "duration": lambda: "00:20:00"}
        made = [tuple(values.get(c, lambda: None)() for c in columns) for _ in range(n)]
        return made + made[:10]

    return build_stages(
        spark.createDataFrame(rows(S.BOOKING_COLUMNS, 400), S.BOOKINGS_SCHEMA),
        spark.createDataFrame(rows(S.AGENDA_COLUMNS, 300), S.AGENDA_SCHEMA),
        spark.createDataFrame([("Consulta", "Spec", "Serv", "Type", 1)], S.CATALOG_SCHEMA))


def test_positions_and_labels_are_those_of_the_finished_detail(spark, stages):
    rows = Counter(ordered_export(spark, stages).collect())
    assert rows == Counter(ordered_export(spark, stages, hot_slot_rows=1).collect())
    assert Counter(r[:-1] for r in rows.elements()) == Counter(
        tuple(r) for r in stages.appointment_detail().collect())
    assert sorted(r["export_position"] for r in rows) == list(range(1, len(rows) + 1))


def test_whole_rows_are_shuffled_once(spark, stages, monkeypatch):
    plans = []
    frame = type(spark.range(0))
    checkpoint = frame.checkpoint

    def recorded(df, eager=True):
        plans.append(spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted"))
        return checkpoint(df, eager)

    monkeypatch.setattr(frame, "checkpoint", recorded)
    ordered_export(spark, stages)
    widths = [int(n) for n in re.findall(r"\(\d+\) Exchange\nInput \[(\d+)\]", plans[0])]
    assert len([n for n in widths if n > len(S.BOOKING_COLUMNS)]) == 1, widths
