"""Data-quality audits of the raw appointment extracts.

Each audit is a grouped aggregate or a filter over the whole extracts.  Value
profiles (title case, service keys, durations) group by the raw value, so their
output is as small as the number of distinct spellings; partial aggregation keeps
the shuffle small even when one value dominates.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicflow import schemas as S
from clinicflow.functions.dates import duration_minutes, duration_valid, parse_dmy
from clinicflow.functions.text import normalize_key, title_case
from clinicflow.operators.appointments import catalog_first
from clinicflow.operators.tables import bind_columns, broadcast_if_small

# (table, column) pairs whose raw values are title-cased before matching categories.
TITLED_COLUMNS = [
    ("bookings", "status"), ("bookings", "visit_type"), ("bookings", "affiliation"),
    ("agenda", "status"), ("agenda", "visit_type"), ("agenda", "assignment_type"),
]


def _tables(bookings: DataFrame, agenda: DataFrame) -> dict[str, DataFrame]:
    return {"bookings": bind_columns(bookings, S.BOOKING_COLUMNS),
            "agenda": bind_columns(agenda, S.AGENDA_COLUMNS)}


def title_case_values(bookings: DataFrame, agenda: DataFrame) -> DataFrame:
    """Each raw category value, null included, with its title-cased form and occurrences."""
    tables = _tables(bookings, agenda)
    parts = [
        tables[t].groupBy(F.col(c).alias("raw")).agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(t).alias("source_table"), F.lit(c).alias("column"), "raw", "rows")
        for t, c in TITLED_COLUMNS
    ]
    counts = reduce(DataFrame.unionByName, parts)
    return counts.select("source_table", "column", "raw", title_case("raw").alias("titled"),
                         "rows")


def _raw_values(bookings: DataFrame, agenda: DataFrame, column: str) -> DataFrame:
    """Occurrences of each raw value of ``column`` over bookings and agenda together."""
    tables = _tables(bookings, agenda)
    both = tables["bookings"].select(F.col(column).alias("raw")).unionByName(
        tables["agenda"].select(F.col(column).alias("raw")))
    return both.groupBy("raw").agg(F.count(F.lit(1)).alias("rows"))


def service_keys(bookings: DataFrame, agenda: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each raw service name, its join key, occurrences, and whether the catalog maps it."""
    keys = catalog_first(catalog).select(F.col("service").alias("_key"),
                                         F.lit(True).alias("_mapped"))
    values = _raw_values(bookings, agenda, "service").withColumn(
        "service_key", normalize_key("raw"))
    joined = values.join(broadcast_if_small(keys),
                         values["service_key"].eqNullSafe(keys["_key"]), "left")
    return joined.select("raw", "service_key", "rows",
                         F.coalesce("_mapped", F.lit(False)).alias("mapped"))


def duration_profile(bookings: DataFrame, agenda: DataFrame) -> DataFrame:
    """Each raw duration text with its minutes, validity and occurrences."""
    values = _raw_values(bookings, agenda, "duration")
    return values.select("raw", duration_minutes("raw").alias("minutes"),
                         F.coalesce(duration_valid("raw"), F.lit(False)).alias("valid"),
                         "rows")


def date_parse_audit(bookings: DataFrame, agenda: DataFrame) -> DataFrame:
    """Every non-null booked, appointment or birth date text that is not a valid date.

    Each row of each extract is checked once per column; repeated rows repeat.
    """
    out = []
    for name, df in _tables(bookings, agenda).items():
        stacked = df.select(
            "appointment_id",
            F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("raw"))
                                for c in S.DMY_DATE_COLUMNS])).alias("_v"))
        bad = stacked.select(F.lit(name).alias("source_table"), "appointment_id",
                             "_v.column", "_v.raw").where(
            F.col("raw").isNotNull() & parse_dmy("raw").isNull())
        out.append(bad)
    return reduce(DataFrame.unionByName, out)


def agenda_repeated_ids(agenda: DataFrame) -> DataFrame:
    """Agenda ids that occur in more than one row, with row, distinct-row and type counts.

    Distinct whole rows are counted with a row hash pair, so the aggregate stays a
    partial (map-side) aggregate instead of collecting the rows of an id.
    """
    a = bind_columns(agenda, S.AGENDA_COLUMNS).where(F.col("appointment_id").isNotNull())
    # null flags are hashed too: Spark's row hash skips nulls, which alone would let
    # rows with nulls in different columns hash alike
    cols = [F.col(c) for c in S.AGENDA_COLUMNS] + [F.col(c).isNull() for c in S.AGENDA_COLUMNS]
    # two independently seeded 64-bit hashes (128 bits) of the whole row stand in
    # for the row, so only 16 bytes per row cross the shuffle
    row_key = F.struct(F.xxhash64(F.lit("row-a"), *cols).alias("h1"),
                       F.xxhash64(F.lit("row-b"), *cols).alias("h2"))
    per_row = a.select("appointment_id", row_key.alias("_row"),
                       title_case("assignment_type").alias("_type"))
    out = per_row.groupBy("appointment_id").agg(
        F.count(F.lit(1)).alias("agenda_rows"),
        F.count_distinct("_row").alias("distinct_rows"),
        F.count_distinct("_type").alias("assignment_types"))
    return out.where(F.col("agenda_rows") > 1)


def catalog_gap_suggestions(booked: DataFrame, bookings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Services that the catalog lacks, what each costs the summary, and the closest known service.

    ``booked`` holds the detail's booked rows: services normalized, dates parsed.  Rows with a
    payer, date and site count; without a care type they reach no summary row.  Only catalog
    services booked in the same specialty are suggested, the one with the smallest edit distance
    first and then the one higher up in the sheet.  The catalog is a hand-kept sheet, so the
    suggestions for one specialty fit in an array, and no pairs of services are shuffled.
    """
    known = catalog_first(catalog)
    keys = broadcast_if_small(known.select(F.col("service").alias("known_service")))
    lost = booked.dropna(subset=["payer", "appt_date", "site"]).groupBy("service", "specialty").agg(
        F.count("*").alias("lost_rows"))
    gaps = lost.join(keys, lost["service"].eqNullSafe(keys["known_service"]), "left_anti")

    used = bookings.groupBy("specialty", "service").agg(F.count("*")).select(
        "specialty", normalize_key("service").alias("service")).distinct()
    fields = ["row_ordinal", "service", *S.CATALOG_FIELDS]
    options = used.join(broadcast_if_small(known), "service").groupBy(
        F.col("specialty").alias("option_specialty")).agg(
        F.collect_list(F.struct(*fields)).alias("options"))
    closest = F.array_min(F.transform("options", lambda o: F.struct(
        F.levenshtein(F.col("service"), o["service"]).alias("distance"),
        *[o[f].alias(f) for f in fields])))
    best = F.when(F.col("service").isNotNull(), closest)
    return gaps.join(options, gaps["specialty"].eqNullSafe(options["option_specialty"]), "left").withColumn(
        "best", best).select(
        "service", "specialty", "lost_rows", F.col("best.service").alias("suggested_service"),
        "best.distance", *[f"best.{f}" for f in S.CATALOG_FIELDS])
