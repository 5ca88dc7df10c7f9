"""Extract feeds: the window and published name of every logged run, and what it extracts.

``feed_specs`` describes each nightly extract (kind, day offsets, year, naming);
``extract_runs`` logs every run with its as-of date.  Windows are column
expressions over runs joined to their feed, so one plan covers the whole log.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicflow.functions import calendar as C
from clinicflow.operators.tables import broadcast_if_small


@dataclass(frozen=True)
class Feed:
    """One feed specification, as a driver-side value for a single run."""

    feed_id: int
    name: str
    kind: str
    start_day: int | None
    end_day: int | None
    add_day: int | None
    year: int | None
    truncate: bool
    file_ext: str
    source_table: str
    date_column: str | None
    label_kind: str
    folder: str

    @property
    def monthly(self) -> bool:
        return self.kind == "month"


def all_feeds(feeds: DataFrame) -> list[Feed]:
    """Every feed specification in order of id; the table has a row for each nightly extract."""
    return [Feed(**{k: row[k] for k in Feed.__dataclass_fields__})
            for row in feeds.orderBy("feed_id").collect()]


def feed_by_name(feeds: DataFrame, name: str) -> Feed:
    """The specification of one feed (a single row of the small feeds table)."""
    rows = feeds.where(F.col("name") == name).limit(2).collect()
    if len(rows) != 1:
        raise ValueError(f"expected one feed named {name!r}, found {len(rows)}")
    r = rows[0].asDict()
    return Feed(**{k: r[k] for k in Feed.__dataclass_fields__})


@dataclass(frozen=True)
class Window:
    """A resolved extract window: first and last day included, and its published name."""

    start: dt.date | None
    end: dt.date | None
    add: dt.date | None
    label: str


def _ymd(d: dt.date) -> str:
    return d.strftime("%Y%m%d")


def resolve(feed: Feed, as_of: dt.date | None) -> Window:
    """The window and label a feed uses for one run (the driver-side twin of the columns)."""
    if feed.kind == "snapshot":
        return Window(None, None, None, feed.name)
    if feed.kind == "year":
        start, end = dt.date(feed.year, 1, 1), dt.date(feed.year, 12, 31)
        return Window(start, end, end + dt.timedelta(days=1), f"{feed.name}_{feed.year}")
    day_start = as_of + dt.timedelta(days=feed.start_day)
    day_end = as_of + dt.timedelta(days=feed.end_day)
    if feed.monthly:
        start = day_start.replace(day=1)
        nxt = (day_end.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
        end, add = nxt - dt.timedelta(days=1), nxt
    else:
        start, end, add = day_start, day_end, day_end + dt.timedelta(days=feed.add_day)
    if feed.label_kind == "month":
        label = f"{feed.name}_{day_start.strftime('%Y%m')}"
    elif feed.label_kind == "year":
        label = f"{feed.name}_{feed.year}"
    elif feed.label_kind == "bare":
        label = feed.name
    else:
        label = f"{feed.name}_{_ymd(start)}_{_ymd(end)}"
    return Window(start, end, add, label)


def runs_with_feeds(runs: DataFrame, feeds: DataFrame) -> DataFrame:
    """Logged runs with a date, joined to their (small, size-checked) feed table."""
    return runs.where(F.col("as_of").isNotNull()).join(broadcast_if_small(feeds), "feed_id")


def _day_offsets_present() -> F.Column:
    return (F.col("start_day").isNotNull() & F.col("end_day").isNotNull()
            & F.col("add_day").isNotNull())


def day_windows(runs: DataFrame, feeds: DataFrame) -> DataFrame:
    """start, end and exclusive upper bound of every day-offset run."""
    r = runs_with_feeds(runs, feeds).where(_day_offsets_present())
    start, end, add = C.day_window("as_of", "start_day", "end_day", "add_day")
    return r.select("run_id", "feed_id", start.alias("start_date"), end.alias("end_date"),
                    add.alias("add_date"))


def month_windows(runs: DataFrame, feeds: DataFrame) -> DataFrame:
    """Every day-offset run's window widened to whole calendar months."""
    r = runs_with_feeds(runs, feeds).where(_day_offsets_present())
    start, end, _ = C.day_window("as_of", "start_day", "end_day", "add_day")
    m_start, m_end, m_add = C.month_window(start, end)
    return r.select("run_id", "feed_id", m_start.alias("start_monthly"),
                    m_end.alias("end_monthly"), m_add.alias("add_monthly"))


def period_keys(runs: DataFrame, feeds: DataFrame) -> DataFrame:
    """Month and year keys of every day-offset run, taken from the window start."""
    r = runs_with_feeds(runs, feeds).where(_day_offsets_present())
    start, _, _ = C.day_window("as_of", "start_day", "end_day", "add_day")
    ym, y = C.period_keys(start)
    return r.select("run_id", ym.alias("year_month"), y.alias("year"))


def year_days(runs: DataFrame, feeds: DataFrame) -> DataFrame:
    """Whole days from 1 January of the start's year to the run date."""
    r = runs_with_feeds(runs, feeds).where(_day_offsets_present())
    start, _, _ = C.day_window("as_of", "start_day", "end_day", "add_day")
    return r.select("run_id", C.year_days("as_of", start).cast("int").alias("year_days"))


def resolved_windows(runs: DataFrame, feeds: DataFrame) -> DataFrame:
    """The window each day-offset run uses: months for monthly feeds, else days."""
    r = runs_with_feeds(runs, feeds).where(_day_offsets_present())
    w_start, w_end, w_add = C.resolve_window(F.col("kind") == "month", "as_of", "start_day",
                                             "end_day", "add_day")
    return r.select("run_id", "kind", w_start.alias("window_start"),
                    w_end.alias("window_end"), w_add.alias("window_add"))


def run_windows(r: DataFrame) -> DataFrame:
    """Adds window_start, window_end (inclusive) and period_label for every feed kind."""
    start, _, _ = C.day_window("as_of", "start_day", "end_day", "add_day")
    d_start, d_end, _ = C.resolve_window(F.col("kind") == "month", "as_of", "start_day",
                                         "end_day", "add_day")
    y_start, y_end = C.year_window("year")
    kind = F.col("kind")
    w_start = (F.when(kind == "year", y_start).when(kind == "snapshot", F.lit(None))
               .otherwise(d_start))
    w_end = (F.when(kind == "year", y_end).when(kind == "snapshot", F.lit(None))
             .otherwise(d_end))
    r = r.withColumns({"window_start": w_start.cast("date"), "window_end": w_end.cast("date")})
    label = C.period_label("name", "label_kind", "window_start", "window_end", start, "year")
    return r.withColumn("period_label", label)


def period_labels(runs: DataFrame, feeds: DataFrame) -> DataFrame:
    """The published name of every run: by range, month, year or the bare feed name."""
    return run_windows(runs_with_feeds(runs, feeds)).select("run_id", "feed_id",
                                                             "period_label")


def feed_run_backfill(runs: DataFrame, feeds: DataFrame, records: DataFrame) -> DataFrame:
    """Every logged run on ``source_records`` with its window, label and extracted rows.

    Records are first counted per feed and day (partial aggregation, one row per
    feed-day), then every run's window is expanded to its days (at most a year) and
    equi-joined to those counts; no run-by-record pairs are formed.  Snapshot runs
    count all rows of their feed.
    """
    r = run_windows(runs_with_feeds(runs, feeds).where(F.col("source_table") == "source_records"))
    daily = records.where(F.col("record_date").isNotNull()).groupBy(
        "feed_id", "record_date").agg(F.count(F.lit(1)).alias("_n"))
    totals = records.groupBy("feed_id").agg(F.count(F.lit(1)).alias("_total"))
    days = r.where(F.col("window_start").isNotNull()).select(
        "run_id", "feed_id",
        F.explode(F.sequence("window_start", "window_end")).alias("record_date"))
    windowed = days.join(daily, ["feed_id", "record_date"]).groupBy("run_id").agg(
        F.sum("_n").alias("_rows"))
    out = (r.join(windowed, "run_id", "left").join(totals, "feed_id", "left"))
    rows = F.when(F.col("kind") == "snapshot", F.col("_total")).otherwise(F.col("_rows"))
    return out.select("run_id", "feed_id", "name", "window_start", "window_end",
                      "period_label", F.coalesce(rows, F.lit(0)).cast("bigint").alias("rows"))


# Arrival delays, in days after the record date, that the lateness profile counts.
LATENESS_DAYS = [1, 7, 30]


def record_lateness(records: DataFrame) -> DataFrame:
    """Per feed and month of record date: how late records arrived, to size lookbacks.

    Columns: ``feed_id``, ``period`` (yyyyMM), ``rows``, ``late_1d`` / ``late_7d`` /
    ``late_30d`` (rows recorded more than that many days after their record
    date) and ``max_late_days``.  Records without a record date have no period
    and are left out.  One grouped aggregate, combined map-side, so a feed with
    most of the rows still spreads over many tasks.
    """
    dated = records.where(F.col("record_date").isNotNull())
    late = F.datediff(F.to_date("recorded_at"), F.col("record_date"))
    counts = [F.count_if(late > d).cast("bigint").alias(f"late_{d}d") for d in LATENESS_DAYS]
    return (dated.groupBy("feed_id", F.date_format("record_date", "yyyyMM").alias("period"))
            .agg(F.count(F.lit(1)).alias("rows"), *counts,
                 F.max(late).alias("max_late_days")))


# Run outcomes that cover their night: a run that finished, or a manual backfill.
COVERING_OUTCOMES = ["ok", "manual"]


def run_gaps(runs: DataFrame, feeds: DataFrame) -> DataFrame:
    """Nights between a feed's first and last logged run that no covering run has.

    Columns: ``feed_id``, ``name``, ``missing_date``.  The nights are generated
    per feed from its first to its last run date (bounded by the calendar, not
    by the data) and anti-joined to the covered (feed, night) pairs.
    """
    dated = runs.where(F.col("as_of").isNotNull())
    nights = (dated.groupBy("feed_id").agg(F.min("as_of").alias("_first"),
                                           F.max("as_of").alias("_last"))
              .select("feed_id", F.explode(F.sequence("_first", "_last")).alias("missing_date")))
    covered = (dated.where(F.col("outcome").isin(COVERING_OUTCOMES))
               .select("feed_id", F.col("as_of").alias("missing_date")).distinct())
    gaps = nights.join(covered, ["feed_id", "missing_date"], "left_anti")
    names = broadcast_if_small(feeds.select("feed_id", "name"))
    return gaps.join(names, "feed_id", "left").select("feed_id", "name", "missing_date")
