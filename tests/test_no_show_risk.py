"""Predicted no-shows: never worse than the overall share, and sharp where a rule explains them."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from clinicflow.functions.dates import parse_dmy
from clinicflow.functions.text import title_case
from clinicflow.operators.no_shows import no_show_risk
from clinicflow.sources.tables import read_bookings

CUTOFF = dt.date(2026, 1, 1)


@pytest.fixture(scope="module")
def bookings(spark, data_dir):
    rows = read_bookings(spark, os.path.join(data_dir, "sf0.01"))
    # every row gets an id of its own, so that predictions can be joined with outcomes
    return rows.withColumn("appointment_id", F.monotonically_increasing_id().cast("string")).cache()


def test_error_is_no_larger_than_that_of_the_overall_share(bookings):
    past = bookings.where((parse_dmy("appt_date") < F.lit(CUTOFF)) & F.col("status").isNotNull())
    missed = F.coalesce(title_case("status") == "Incumplida", F.lit(False)).cast("double")
    share = past.agg(F.avg(missed)).first()[0]
    outcomes = bookings.where("status is not null").select("appointment_id", missed.alias("missed"))
    model, constant = no_show_risk(bookings, CUTOFF).join(outcomes, "appointment_id").agg(
        F.avg((F.col("no_show_probability") - F.col("missed")) ** 2),
        F.avg((F.lit(share) - F.col("missed")) ** 2)).first()
    assert model <= 1.01 * constant


@pytest.mark.parametrize("column", ["site", "specialty", "payer"])
def test_finds_the_value_that_explains_all_no_shows(bookings, column):
    """Statuses are made up for the test: exactly the rows with one value were missed."""
    value = bookings.where(F.col(column).isNotNull()).groupBy(column).count().orderBy(F.desc("count")).first()[0]
    hit = F.coalesce(F.col(column) == value, F.lit(False))
    made = bookings.withColumn("status", F.when(hit, "INCUMPLIDA").otherwise("ATENDIDA"))
    means = dict(no_show_risk(made, CUTOFF).join(bookings.select("appointment_id", hit.alias("hit")),
                                                 "appointment_id")
                 .groupBy("hit").agg(F.avg("no_show_probability")).collect())
    assert means[True] > 0.8 and means[False] < 0.1


def test_later_statuses_and_missing_history(bookings):
    some = bookings.limit(3000).cache()
    later = parse_dmy("appt_date") >= F.lit(CUTOFF)
    changed = some.withColumn("status", F.when(later, F.lit("INCUMPLIDA")).otherwise(F.col("status")))
    one, other = (dict(no_show_risk(t, CUTOFF).select("appointment_id", "no_show_probability").collect())
                  for t in (some, changed))
    assert one == pytest.approx(other) and None not in one.values()
    unlearned = no_show_risk(some.where(later), CUTOFF)
    assert unlearned.where("no_show_probability is not null").isEmpty() and not unlearned.isEmpty()
    assert no_show_risk(some.limit(0), CUTOFF).isEmpty()
