"""The whole booking history from landed files: monthly archives and nightly batches.

An archive file may be delivered several times.  Only its last sound delivery counts, and a
delivery is sound when its heading line has as many fields as the bookings table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicflow import schemas as S
from clinicflow.operators.landing import distinct_lines, split_fields, with_fields
from clinicflow.operators.tables import broadcast_if_small


def archive_deliveries(lines: DataFrame) -> DataFrame:
    """One row per archive delivery: ``batch_id``, ``file_name``, ``sound`` and ``current``.

    ``current`` marks the last landed of a file's sound deliveries.
    """
    sound = F.size(split_fields("line")) == len(S.BOOKING_COLUMNS)
    deliveries = lines.groupBy("batch_id").agg(
        F.min("file_name").alias("file_name"), F.max("landed_at").alias("landed_at"),
        F.coalesce(F.max(F.when(F.col("line_no") == 1, sound)), F.lit(False)).alias("sound"))
    last = deliveries.where("sound").groupBy("file_name").agg(
        F.max(F.struct("landed_at", "batch_id")).alias("last"))
    last = last.select(F.col("last.batch_id").alias("batch_id"), F.lit(True).alias("current"))
    return deliveries.join(last, "batch_id", "left").select(
        "batch_id", "file_name", "sound", F.coalesce("current", F.lit(False)).alias("current"))


def history_lines(archive: DataFrame, deliveries: DataFrame,
                  nightly: DataFrame) -> dict[str, DataFrame]:
    """Data lines of all deliveries that count, once each, with their raw fields, by source."""
    current = broadcast_if_small(deliveries.where("current").select("batch_id"))
    return {"archive": with_fields(distinct_lines(archive.join(current, "batch_id", "left_semi"))),
            "nightly": with_fields(distinct_lines(nightly))}
