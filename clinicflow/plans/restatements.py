"""Daily reports that late bookings have made wrong, found and published again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicflow import schemas as S
from clinicflow.functions.dates import parse_dmy
from clinicflow.operators.appointments import build_stages
from clinicflow.operators.summary import daily_summary
from clinicflow.operators.tables import broadcast_if_small
from clinicflow.plans.appointments import SUMMARY_NAME
from clinicflow.plans.strict_history import night_label
from clinicflow.session import run_folder
from clinicflow.sources.publish import publish_by_period, publish_table


def differences(first: DataFrame, current: DataFrame) -> DataFrame:
    """Groups of the current summary that the first one lacks or shows with other values."""
    values = [c for c in S.SUMMARY_COLUMNS if c not in S.GRAIN_NAMES]
    before = first.select(*S.GRAIN_NAMES, F.struct(*values).alias("before"))
    joined = current.join(before, S.GRAIN_NAMES, "left")
    differing = F.concat_ws(",", *[
        F.when(~F.col(c).eqNullSafe(F.col(f"before.{c}")), F.lit(c)) for c in values])
    known = F.col("before").isNotNull()
    out = joined.select(
        *S.GRAIN_NAMES, F.when(known, "changed").otherwise("new").alias("change"),
        F.when(known, differing).alias("differing"),
        F.col("before.Programado").alias("Programado_before"), F.col("Programado").alias("Programado_now"),
        F.col("before.Reales").alias("Reales_before"), F.col("Reales").alias("Reales_now"))
    return out.where("change = 'new' or differing <> ''")


def restate_daily_reports(spark: SparkSession, landed: DataFrame, agenda: DataFrame, catalog: DataFrame,
                          root: str) -> DataFrame:
    """Compare each day's first report with one over all landed lines; publish changed days again.

    ``landed`` holds parsed booking lines with ``landed_at``.  A day's first report saw the lines
    that had landed by the end of the next day.  Days whose report has not changed stay untouched.
    """
    in_time = F.to_date("landed_at") <= F.date_add(parse_dmy("appt_date"), 1)
    folder = run_folder(spark, "appointments/restatements")

    def summary(lines: DataFrame, name: str) -> DataFrame:
        stages = build_stages(lines.select(*S.BOOKING_COLUMNS), agenda, catalog)
        return publish_table(daily_summary(stages.summary_rows), f"{folder}/{name}")

    current = summary(landed, "current")
    report = publish_table(differences(summary(landed.where(in_time), "first"), current),
                           f"{folder}/differences")
    days = broadcast_if_small(report.select("Fecha").distinct())
    again = current.join(days, "Fecha", "left_semi").select(
        *S.SUMMARY_COLUMNS, night_label(F.col("Fecha")).alias("period_label"))
    publish_by_period(again, f"{root}/appointments/{SUMMARY_NAME}", ["period_label"])
    return report
