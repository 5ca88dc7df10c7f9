"""Published extracts that have fallen behind their source, because records arrived late."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicflow.operators.feeds import run_windows
from clinicflow.operators.tables import broadcast_if_small

LABEL = ["feed_id", "period_label"]


def last_runs(runs: DataFrame, feeds: DataFrame) -> DataFrame:
    """The last run that published each label of the feeds on ``source_records``."""
    published = runs.where("as_of is not null and outcome <> 'failed'").join(
        broadcast_if_small(feeds.where("source_table = 'source_records'")), "feed_id")
    last = F.max(F.struct("started_at", "run_id", "window_start", "window_end")).alias("last")
    return run_windows(published).groupBy(*LABEL).agg(last).select(*LABEL, "last.*")


def records_of_labels(records: DataFrame, last: DataFrame) -> DataFrame:
    """Every record with each label whose window holds it, and the label's last ``started_at``.

    Windows are expanded to their days, so records meet labels by feed and day.  A snapshot has
    no window and takes all records of its feed.
    """
    days = last.where("window_start is not null").select(
        *LABEL, "started_at", F.explode(F.sequence("window_start", "window_end")).alias("record_date"))
    snapshots = last.where("window_start is null").select(*LABEL, "started_at")
    columns = [*records.columns, "period_label", "started_at"]
    dated = records.join(broadcast_if_small(days), ["feed_id", "record_date"]).select(*columns)
    return dated.union(records.join(broadcast_if_small(snapshots), "feed_id").select(*columns))


def stale_labels(records: DataFrame, last: DataFrame) -> DataFrame:
    """Per published label: records at its last run, records now, and whether some are missing."""
    counts = records_of_labels(records.select("feed_id", "record_date", "recorded_at"), last).groupBy(
        *LABEL).agg(F.count_if(F.expr("recorded_at <= started_at")).alias("published"),
                    F.count("*").alias("current"))
    out = last.join(counts, LABEL, "left").select(
        *LABEL, F.col("run_id").alias("last_run_id"),
        F.coalesce("published", F.lit(0)).cast("bigint").alias("published_rows"),
        F.coalesce("current", F.lit(0)).cast("bigint").alias("current_rows"))
    missing = F.col("current_rows") - F.col("published_rows")
    return out.withColumn("missing_rows", missing).withColumn("stale", F.col("missing_rows") > 0)
