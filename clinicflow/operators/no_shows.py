"""The risk that a booked patient does not come, learned from past bookings.

Every value of a feature (a site, a payer, a weekday) gets the share of appointments missed with
it, drawn towards the overall share by as much as chance alone explains the differences between
the feature's values.  A logistic regression then weighs the features against each other.  It is
trained on shares that come from the other half of the appointments, so that a value seen only a
few times does not explain itself.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.linalg import Matrices
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinicflow import schemas as S
from clinicflow.functions.dates import parse_dmy, wait_days
from clinicflow.functions.text import title_case
from clinicflow.operators.tables import broadcast_if_small

FEATURES = ["site", "specialty", "payer", "visit_type", "affiliation", "weekday", "hour", "wait"]

#: Shares are kept this far from 0 and 1, where log-odds are infinite.
LEAST_SHARE = 0.001

#: Sets of appointments that shares are learned from: those of either half, and all.
HALVES, ALL = (0, 1), 2


def _features(bookings: DataFrame) -> DataFrame:
    """Bookings with a valid appointment date and their features as text; null is a value."""
    date = parse_dmy("appt_date")
    waited = F.greatest(wait_days(date, parse_dmy("booked_date")), F.lit(0))
    values = {"site": F.col("site"), "specialty": F.col("specialty"), "payer": F.col("payer"),
              "visit_type": title_case("visit_type"), "affiliation": title_case("affiliation"),
              "weekday": F.weekday(date), "hour": F.substring("appt_time", 1, 2),
              "wait": F.floor(F.log2(waited + 1))}
    rows = bookings.select(
        "appointment_id", date.alias("appt_date"), title_case("status").alias("status"),
        *[F.coalesce(F.concat(F.lit("="), v.cast("string")), F.lit("null")).alias(n)
          for n, v in values.items()])
    return rows.where("appt_date is not null")


def _log_odds(share: Column) -> Column:
    kept = F.greatest(F.least(share, F.lit(1 - LEAST_SHARE)), F.lit(LEAST_SHARE))
    return F.ln(kept / (1 - kept))


def _value_effects(counts: DataFrame) -> DataFrame:
    """Per learning set, feature and value: how far its log-odds lie from the overall ones.

    ``alike`` is the moment estimate of the correlation between two appointments with the same
    value.  At 0 the values differ by chance only, and all effects are 0.
    """
    learned_by = F.explode(F.array(F.lit(ALL), 1 - F.col("half"))).alias("learned_from")
    rows = counts.select("rows", "missed", learned_by, *FEATURES)
    pairs = F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("value"))
                                for f in FEATURES])).alias("pair")
    values = rows.select("learned_from", "rows", "missed", pairs).groupBy(
        "learned_from", "pair.feature", "pair.value").agg(
        F.sum("rows").alias("n"), F.sum("missed").alias("missed"))
    total = values.groupBy("learned_from", "feature").agg(
        F.sum("n").alias("total"), (F.sum("missed") / F.sum("n")).alias("share"),
        F.sum(F.col("missed") * F.col("missed") / F.col("n")).alias("squares"),
        F.sum(F.col("n").cast("double") * F.col("n")).alias("sizes"), F.count("*").alias("values"))
    chance = F.expr("share * (1 - share)")
    spread = F.expr("squares - total * share * share") - F.expr("values - 1") * chance
    most = chance * F.expr("total - sizes / total - (values - 1)")
    alike = F.when(most > 0, F.greatest(F.least(spread / most, F.lit(1.0)), F.lit(0.0)))
    total = total.select("learned_from", "feature", "share",
                         F.coalesce(alike, F.lit(0.0)).alias("alike"))
    weight = F.expr("n * alike / (n * alike + 1 - alike)")
    drawn = F.col("share") + weight * (F.col("missed") / F.col("n") - F.col("share"))
    return values.join(F.broadcast(total), ["learned_from", "feature"]).select(
        "learned_from", "feature", "value", (_log_odds(drawn) - _log_odds(F.col("share"))).alias("effect"))


def _with_effects(rows: DataFrame, effects: DataFrame) -> DataFrame:
    """Replace each feature by its value's effect; values never seen have none."""
    for f in FEATURES:
        own = effects.where(F.col("feature") == f).select(
            "learned_from", F.col("value").alias(f), F.col("effect").alias(f"{f}_effect"))
        rows = rows.join(broadcast_if_small(own), ["learned_from", f], "left")
    return rows.withColumns({f: F.coalesce(f"{f}_effect", F.lit(0.0)) for f in FEATURES})


def no_show_risk(bookings: DataFrame, cutoff: dt.date) -> DataFrame:
    """The probability that each appointment from ``cutoff`` on is missed.

    Learns from earlier bookings with a status.  Without any, the probability is null; when
    all or none of them were missed, it is 1 or 0.  Appointments are first counted by their
    features, so training reads a table of counts instead of all bookings again.
    """
    rows = _features(bookings)
    later = rows.where(F.col("appt_date") >= F.lit(cutoff)).drop("status")
    half = F.pmod(F.xxhash64("appointment_id", "appt_date"), F.lit(len(HALVES))).cast("int")
    counts = rows.where((F.col("appt_date") < F.lit(cutoff)) & F.col("status").isNotNull()).groupBy(
        half.alias("half"), *FEATURES).agg(
        F.count("*").alias("rows"), F.count_if(F.col("status") == S.NO_SHOW).alias("missed")).cache()
    learned, missed = counts.agg(F.sum("rows"), F.sum("missed")).first()
    if not learned or missed in (0, learned):
        share = F.lit(missed / learned if learned else None).cast("double")
        return later.select("appointment_id", "appt_date", share.alias("no_show_probability"))

    effects = _value_effects(counts).cache()
    outcomes = F.explode(F.array(
        F.struct(F.lit(1.0).alias("label"), F.col("missed").cast("double").alias("weight")),
        F.struct(F.lit(0.0).alias("label"), F.expr("double(rows - missed)").alias("weight"))))
    examples = _with_effects(counts.withColumn("learned_from", F.col("half")), effects)
    examples = examples.select(*FEATURES, outcomes.alias("outcome")).select(*FEATURES, "outcome.*")
    examples = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(
        examples.where("weight > 0"))
    # Effects are log-odds already.  Without scaling, and with no weight below 0, one that is close
    # to 0 by chance cannot be blown up or turned around.
    model = LogisticRegression(
        weightCol="weight", regParam=0.003, standardization=False, maxIter=50,
        lowerBoundsOnCoefficients=Matrices.dense(1, len(FEATURES), [0.0] * len(FEATURES))).fit(examples)

    # The fitted model as a plain expression, which needs no vectors when bookings are scored.
    odds = reduce(lambda a, b: a + b, [F.col(f) * float(w) for f, w in zip(FEATURES, model.coefficients)],
                  F.lit(float(model.intercept)))
    scored = _with_effects(later.withColumn("learned_from", F.lit(ALL)), effects)
    return scored.select("appointment_id", "appt_date",
                         (1 / (1 + F.exp(-odds))).alias("no_show_probability"))
