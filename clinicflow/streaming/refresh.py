"""Keep period-partitioned results current from a stream of late-arriving rows.

Each micro-batch is handled in three steps (``refresh_periods``):

1. **land** the batch's rows under ``landed/<land_by...>/_epoch=<id>``.  The
   folder is keyed by the micro-batch id and written with dynamic partition
   overwrite, so a micro-batch replayed after a failure rewrites its own folder
   and never adds its rows twice;
2. list the **touched periods**: the distinct period values of the batch.  Their
   number is bounded by the calendar (days or months times feeds), not by the
   rows, so they are collected to the driver;
3. **recompute** every touched period whole from all rows landed for it so far
   (folders or files of other periods are skipped) and replace those periods in
   the published table.  Periods the batch did not touch stay as they were.

A period is never incremented, only recomputed, so late rows, repeats and
replays all give the same result as a batch run over everything.  The stream's
checkpoint records which files were consumed, so a restart resumes where it
stopped.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clinicflow import schemas as S
from clinicflow.functions.dates import parse_dmy
from clinicflow.operators import appointments as appt
from clinicflow.operators import landing
from clinicflow.operators import summary as summ
from clinicflow.operators.tables import bind_columns, broadcast_if_small
from clinicflow.session import checkpoint_dir
from clinicflow.sources.publish import publish_by_period

EPOCH = "_epoch"


def _period_filter(periods: Sequence[tuple], cols: Sequence[str]) -> Column:
    """Whether a row belongs to one of the periods, in a form that scans can skip folders and files by."""
    if len(cols) == 1:
        return F.col(cols[0]).isin([v for v, in periods])

    def one(values):
        return reduce(lambda a, b: a & b,
                      [F.col(c).eqNullSafe(F.lit(v)) for c, v in zip(cols, values)])
    return reduce(lambda a, b: a | b, [one(v) for v in periods])


def refresh_periods(stream: DataFrame, *, period_of: Callable[[DataFrame], DataFrame],
                    period_cols: Sequence[str], land_by: Sequence[str],
                    recompute: Callable[[DataFrame], DataFrame], landed_path: str,
                    published_path: str, checkpoint: str, available_now: bool = True,
                    materialize: bool = False):
    """Start the refresh; returns the running ``StreamingQuery``.

    ``period_of`` adds the text ``period_cols`` to a batch (null where a row has
    no period; such rows are landed but publish nothing).  ``land_by`` are the
    landed table's partition columns; period columns that are not among them are
    kept in the files.
    ``recompute`` turns all landed rows of the touched periods into the published
    rows, which must carry ``period_cols``.  With ``available_now`` the query
    consumes what is there, in as many micro-batches as the source's per-trigger
    limits make, and stops.  ``materialize`` checkpoints each recomputed result
    once before it is published (see :func:`publish_by_period`).
    """
    period_cols = list(period_cols)
    land_by = list(land_by)

    def handle(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        rows = period_of(batch).withColumn(EPOCH, F.lit(epoch_id).cast("bigint"))
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy(*land_by, EPOCH).parquet(landed_path))
        landed_schema = T.StructType(
            [f for f in rows.schema.fields if f.name not in land_by + [EPOCH]]
            + [rows.schema[c] for c in land_by] + [T.StructField(EPOCH, T.LongType())])
        landed = spark.read.schema(landed_schema).parquet(landed_path)  # lists the files once
        touched_df = landed.where(F.col(EPOCH) == epoch_id).select(*period_cols).distinct()
        touched = [tuple(r) for r in touched_df.collect()
                   if any(v is not None for v in r)]
        if not touched:
            return
        history = landed.where(_period_filter(touched, period_cols)).drop(EPOCH)
        publish_by_period(recompute(history), published_path, period_cols, covered=touched,
                          materialize=materialize)

    return (stream.writeStream.foreachBatch(handle)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=available_now)
            .start())


# --- the daily appointment summary from landed booking lines ------------------------

APPT_DATE_FIELD = S.BOOKING_COLUMNS.index("appt_date")


def line_day(batch: DataFrame) -> DataFrame:
    """Add ``period``: the appointment day (yyyy-MM-dd) of a well-formed data line."""
    fields = landing.split_fields("line")
    ok = (F.col("line_no") > 1) & (F.size(fields) == len(S.BOOKING_COLUMNS))
    day = parse_dmy(landing.unquote(fields[APPT_DATE_FIELD]))
    return batch.withColumn("period", F.when(ok, F.date_format(day, "yyyy-MM-dd")))


def summary_of_days(agenda: DataFrame, catalog: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """The recompute step: the daily summary of the landed lines' appointment days.

    The lines are parsed once.  Of the agenda, only rows whose id a landed booking carries are
    joined, for their attributes; open slots have no appointment day and are never counted.
    """
    def recompute(history: DataFrame) -> DataFrame:
        parsed, _ = landing.parse_landed_lines(history.drop("period"))
        bookings = parsed.select(*S.BOOKING_COLUMNS).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            ids = (bookings.where(F.col("appointment_id").isNotNull())
                   .select(F.col("appointment_id").alias("_id")).distinct())
            a = bind_columns(agenda, S.AGENDA_COLUMNS)
            a = a.join(broadcast_if_small(ids), a["appointment_id"] == F.col("_id"), "left_semi")
            stages = appt.build_stages(bookings, a, catalog)
            detail = appt.label_reschedules(stages.booked.select(*S.SUMMARY_INPUT_COLUMNS),
                                            slots=stages.slots)
            summary = summ.daily_summary(detail).withColumn(
                "period", F.date_format("Fecha", "yyyy-MM-dd"))
            checkpoint_dir(summary.sparkSession)
            return summary.checkpoint(eager=True)
        finally:
            bookings.unpersist()
    return recompute


def refresh_daily_summary(stream: DataFrame, agenda: DataFrame, catalog: DataFrame,
                          root: str, checkpoint: str):
    """Keep ``root/summary`` (by appointment day) current from a stream of landed lines.

    Lines are landed under ``root/lines/batch_id=<id>/_epoch=<n>``.  A nightly file holds
    lines of many days, so a folder for each of its days would hold a few lines only.
    """
    def by_batch(batch: DataFrame) -> DataFrame:
        """Lines of one folder in one task, which writes one file; the folders spread over all tasks."""
        tasks = int(batch.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        return line_day(batch).repartition(tasks, "batch_id")

    return refresh_periods(
        stream, period_of=by_batch, period_cols=["period"], land_by=["batch_id"],
        recompute=summary_of_days(agenda, catalog), landed_path=f"{root}/lines",
        published_path=f"{root}/summary", checkpoint=checkpoint)


def read_refreshed_summary(spark: SparkSession, root: str) -> DataFrame:
    """The published summary of :func:`refresh_daily_summary`, 22 columns."""
    schema = T.StructType(
        [T.StructField(c, T.StringType()) for c in S.GRAIN_NAMES if c != "Fecha"])
    fields = {f.name: f for f in schema.fields}
    fields["Fecha"] = T.StructField("Fecha", T.DateType())
    for c in S.SUMMARY_COLUMNS[5:]:
        fields[c] = T.StructField(c, T.LongType())
    full = T.StructType([fields[c] for c in S.SUMMARY_COLUMNS]
                        + [T.StructField("period", T.StringType())])
    return spark.read.schema(full).parquet(f"{root}/summary").select(*S.SUMMARY_COLUMNS)


# --- per-feed monthly extracts from arriving source records --------------------------


def record_month(batch: DataFrame) -> DataFrame:
    """Add the text period keys ``feed`` (the feed id) and ``period`` (yyyyMM)."""
    return batch.withColumns({"feed": F.col("feed_id").cast("string"),
                              "period": F.date_format("record_date", "yyyyMM")})


def refresh_monthly_extracts(stream: DataFrame, root: str, checkpoint: str):
    """Keep ``root/extracts`` (by feed and month) holding every row seen per period."""
    return refresh_periods(
        stream, period_of=record_month, period_cols=["feed", "period"],
        land_by=["feed", "period"], recompute=lambda history: history,
        landed_path=f"{root}/records", published_path=f"{root}/extracts",
        checkpoint=checkpoint)


def read_monthly_extracts(spark: SparkSession, root: str) -> DataFrame:
    """The published extracts of :func:`refresh_monthly_extracts`, with feed and period."""
    schema = T.StructType(list(S.SOURCE_RECORDS_SCHEMA.fields)
                          + [T.StructField("feed", T.StringType()),
                             T.StructField("period", T.StringType())])
    return spark.read.schema(schema).parquet(f"{root}/extracts")


def period_totals(extracts: DataFrame) -> DataFrame:
    """One row per (feed_id, period): rows and the latest recorded_at."""
    return (extracts.groupBy("feed_id", "period")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.max("recorded_at").alias("last_recorded_at")))
