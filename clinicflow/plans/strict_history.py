"""The nightly appointment report for every day of the history, in strict mode, in one run.

A night with a malformed date or duration publishes nothing and its earlier result stays; the
values that stopped it go to a quarantine table.  All nights are judged by one aggregate and
all passing ones are summarized and published together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicflow import schemas as S
from clinicflow.functions.dates import duration_valid, parse_dmy
from clinicflow.functions.text import is_blank
from clinicflow.operators.appointments import build_stages
from clinicflow.operators.summary import daily_summary
from clinicflow.operators.tables import bind_columns, broadcast_if_small
from clinicflow.plans.appointments import SUMMARY_NAME
from clinicflow.session import run_folder
from clinicflow.sources.publish import publish_by_period, published_schema, read_published

QUARANTINE_NAME = "malformed_values"


def night_label(day: Column) -> Column:
    """The period label under which the report of one appointment day is published."""
    text = F.date_format(day, "yyyyMMdd")
    return F.concat_ws("_", F.lit(SUMMARY_NAME), text, text)


def malformed(dates: list[str], durations: list[str]) -> Column:
    """The row's values that strict parsing stops on, as an array of column name and raw text."""
    checks = [(c, parse_dmy(c).isNull()) for c in dates]
    checks += [(c, ~F.coalesce(duration_valid(c), F.lit(False))) for c in durations]
    values = [F.when(F.col(c).isNotNull() & bad, F.struct(F.lit(c).alias("column"), F.col(c).alias("raw")))
              for c, bad in checks]
    return F.filter(F.array(*values), lambda v: v.isNotNull())


def checked_rows(bookings: DataFrame, agenda: DataFrame) -> DataFrame:
    """Every bookings and agenda row with a readable appointment day, and its malformed values.

    Agenda rows that somebody booked are not parsed by the report, so nothing in them is malformed.
    """
    free = is_blank("booked_date")
    parts = [
        (bookings, "bookings", F.lit(False), malformed(["booked_date", "birth_date"], ["duration"])),
        (agenda, "agenda", free, F.when(free, malformed([], ["duration"])).otherwise(F.array()))]
    booked, slots = (rows.select(
        parse_dmy("appt_date").alias("day"), F.lit(name).alias("source_table"), "appointment_id",
        is_open.alias("open_slot"), bad.alias("malformed")) for rows, name, is_open, bad in parts)
    return booked.union(slots).where("day is not null")


def judge_nights(checked: DataFrame) -> DataFrame:
    """Per appointment day, the rows of each kind and whether the night may publish."""
    nights = checked.groupBy("day").agg(
        F.count_if(F.col("source_table") == "bookings").alias("bookings_rows"),
        F.count_if("open_slot").alias("open_slots"),
        F.sum(F.size("malformed")).alias("malformed_values"))
    outcome = F.when(F.col("malformed_values") > 0, "stopped").otherwise("published")
    return nights.withColumn("outcome", outcome)


def strict_history_run(spark: SparkSession, bookings: DataFrame, agenda: DataFrame,
                       catalog: DataFrame, root: str) -> DataFrame:
    """Run all nights; returns one row per night with its outcome and published summary rows.

    ``as_of`` is the day after the appointments.  The quarantine table is replaced whole, so values
    that were mended since an earlier run leave it.
    """
    bookings = bind_columns(bookings, S.BOOKING_COLUMNS)
    agenda = bind_columns(agenda, S.AGENDA_COLUMNS)
    checked = checked_rows(bookings, agenda)
    path = run_folder(spark, "appointments/strict_history")
    judge_nights(checked).coalesce(1).write.parquet(path)
    nights = spark.read.parquet(path)

    bad = checked.where(F.size("malformed") > 0).select(
        "day", "source_table", "appointment_id", F.explode("malformed").alias("value")).select(
        "source_table", "appointment_id", "value.*", night_label(F.col("day")).alias("period_label"))
    publish_by_period(bad, f"{root}/appointments/{QUARANTINE_NAME}", ["period_label"], covers_all=True)

    passing = nights.where("outcome = 'published'").select("day", night_label(F.col("day")).alias(
        "period_label"))

    def of_passing(rows: DataFrame) -> DataFrame:
        days = broadcast_if_small(passing.select("day"))
        return rows.join(days, parse_dmy(rows["appt_date"]) == days["day"], "left_semi")

    stages = build_stages(of_passing(bookings), of_passing(agenda), catalog)
    summary = daily_summary(stages.summary_rows).withColumn("period_label", night_label(F.col("Fecha")))
    target = f"{root}/appointments/{SUMMARY_NAME}"
    labels = [(row["period_label"],) for row in passing.select("period_label").collect()]  # one a day
    publish_by_period(summary, target, ["period_label"], covered=labels)

    published = read_published(spark, target, published_schema(summary, ["period_label"]))
    counts = published.join(broadcast_if_small(passing), "period_label").groupBy("day").agg(
        F.count("*").alias("summary_rows"))
    return nights.join(counts, "day", "left").select(
        F.date_add("day", 1).alias("as_of"), "bookings_rows", "open_slots", "malformed_values",
        "outcome", F.coalesce("summary_rows", F.lit(0)).cast("bigint").alias("summary_rows"))


def read_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """The values that stopped nights: source table, appointment id, column, raw text and label."""
    return spark.read.schema("source_table string, appointment_id string, column string, raw string, "
                             "period_label string").parquet(f"{root}/appointments/{QUARANTINE_NAME}")
