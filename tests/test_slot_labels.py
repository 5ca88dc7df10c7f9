"""Slot-reuse labels: the split path for very large slots equals the one-window path
and a plain Python labelling of the same rows."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from clinicflow import schemas as S
from clinicflow.operators.appointments import label_reschedules

STATUSES = [S.ATTENDED, S.CANCELLED, S.CANCELLED, S.NOT_SEEN, S.NO_SHOW, None]


def _rows(seed=7):
    rng = random.Random(seed)
    rows = []
    # one hot slot, a few small ones, and rows missing a slot key
    for i in range(600):
        slot = ("A", "Cardio", "Dr X", "2025-01-02", "08:00") if i < 400 else (
            "B", "Derm", f"Dr {i % 7}", "2025-01-03", None if i % 13 == 0 else "09:00")
        ident = rng.choice([str(i), f"00{i}", None, "x1"]) if i % 11 == 0 else str(rng.randint(1, 300))
        rows.append((ident, *slot, rng.choice(STATUSES), f"p{rng.randint(1, 3)}"))
    rows += rows[:25]  # exact repeats
    return rows


def _python_labels(rows):
    def order_key(r):
        ident = r[0]
        digit = int(ident) if ident is not None and ident.isdigit() else None
        return ((digit is None, digit or 0), (ident is None, ident or ""),
                (r[6] is None, r[6] or ""), (r[7] is None, r[7] or ""))
    out = Counter()
    slots = {}
    for r in rows:
        if any(v is None for v in r[1:6]):
            out[(*r, r[6])] += 1
        else:
            slots.setdefault(r[1:6], []).append(r)
    for group in slots.values():
        group.sort(key=order_key)
        prev = None
        for i, r in enumerate(group):
            status = r[6]
            if i == 0:
                label = status
            elif prev == S.CANCELLED:
                label = S.RESCHEDULED
            elif status == S.CANCELLED:
                label = S.NOT_RESCHEDULED
            else:
                label = status
            out[(*r, label)] += 1
            prev = status
    return out


def test_split_slots_match_one_window_and_python(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "appointment_id string, site string, specialty string, "
                                     "doctor string, appt_date string, appt_time string, "
                                     "status string, payer string")
    plain = Counter(tuple(r) for r in label_reschedules(df).collect())
    split = Counter(tuple(r) for r in label_reschedules(df, hot_slot_rows=50).collect())
    assert split == plain
    assert plain == _python_labels(rows)


def test_a_slot_of_many_rows_gets_the_same_labels_in_pieces(spark):
    statuses = F.array(*[F.lit(x) for x in STATUSES])
    df = spark.range(300_000).select(
        F.pmod(F.xxhash64("id"), F.lit(200_000)).cast("string").alias("appointment_id"),
        *[F.lit("s").alias(c) for c in S.SLOT_KEYS],
        F.get(statuses, F.pmod(F.hash("id"), F.lit(6))).alias("status"))

    def counts(**options):
        rows = label_reschedules(df, **options).groupBy("appointment_id", "status", "reschedule")
        return rows.count().agg(F.count("*"), F.bit_xor(F.xxhash64("*"))).first()

    plain = counts()
    for reuse in ("true", "false"):
        spark.conf.set("spark.sql.exchange.reuse", reuse)
        try:
            assert counts(hot_slot_rows=1000) == plain
        finally:
            spark.conf.unset("spark.sql.exchange.reuse")
