"""Landed booking files: raw CSV lines parsed into bookings, with replays counted once.

Nightly booking files arrive as text lines (``batch_id, file_name, landed_at,
line_no, line``).  A file may land again under the same ``batch_id``; a line is
identified by ``(batch_id, line_no)`` and its earliest landing wins.  Line 1 of
each batch is the header.  Fields split on commas outside double quotes; the
split runs JVM-side as one regular expression, so parsing stays inside
whole-stage code generation and scales with the lines, never with a batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinicflow import schemas as S

# One field after its leading comma: text up to the next comma outside double quotes.  A
# quote that is never closed runs to the end of the line, so no text is lost.  The line gets
# a comma in front, so every field, the first and empty ones too, has a non-empty match.
# Nothing is matched twice, so fields may have any length.
FIELD_PATTERN = r',([^",]*+(?:"[^"]*+(?:"|\z)[^",]*+)*+)'
BYTE_ORDER_MARK = "\ufeff"
EXPECTED_HEADER = ",".join(S.BOOKING_COLUMNS)
LINE_KEYS = ["batch_id", "line_no"]


def split_fields(line: Column | str) -> Column:
    """The raw fields of a CSV line, quotes still on."""
    line = F.col(line) if isinstance(line, str) else line
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD_PATTERN), 1)


def unquote(field: Column) -> Column:
    """A field's value: quotes removed, doubled quotes made single, empty as null."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.regexp_replace(F.substring(field, F.lit(2), F.length(field) - 2), '""', '"')
    value = F.when(quoted, inner).otherwise(field)
    return F.when(value == "", F.lit(None).cast("string")).otherwise(value)


def header_matches(line: Column | str) -> Column:
    """Whether a header line names the 37 bookings columns in order, case ignored."""
    line = F.col(line) if isinstance(line, str) else line
    bare = F.when(line.startswith(BYTE_ORDER_MARK), F.substring(line, 2, 1 << 30)).otherwise(line)
    return F.lower(bare) == F.lit(EXPECTED_HEADER.lower())


def unexpected_headers(lines: DataFrame) -> DataFrame:
    """Header lines of landed files that do not name the 37 bookings columns in order."""
    headers = lines.where(F.col("line_no") == 1)
    return headers.where(~header_matches("line")).select("batch_id", "file_name").distinct()


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per (batch_id, line_no): the earliest landing, its file and text.

    A plain aggregation, combined map-side, so a batch landed many times shrinks
    before the shuffle.
    """
    return lines.groupBy(*LINE_KEYS).agg(
        F.min("landed_at").alias("landed_at"),
        F.min_by("file_name", "landed_at").alias("file_name"),
        F.min_by("line", "landed_at").alias("line"))


def with_fields(lines: DataFrame) -> DataFrame:
    """Data lines (line_no above 1) with their raw field array and field count."""
    return (lines.where(F.col("line_no") > 1)
                 .withColumn("_fields", split_fields("line"))
                 .withColumn("field_count", F.size("_fields").cast("int")))


def parsed_bookings(fielded: DataFrame) -> DataFrame:
    """Good lines as bookings rows: keys, file, landing, then the 37 text columns."""
    good = fielded.where(F.col("field_count") == len(S.BOOKING_COLUMNS))
    values = [unquote(F.col("_fields")[i]).alias(name)
              for i, name in enumerate(S.BOOKING_COLUMNS)]
    return good.select("batch_id", "line_no", "file_name", "landed_at", *values)


def quarantined_lines(fielded: DataFrame) -> DataFrame:
    """Lines whose field count is not 37, unchanged, with that count."""
    bad = fielded.where(F.col("field_count") != len(S.BOOKING_COLUMNS))
    return bad.select("batch_id", "line_no", "file_name", "landed_at", "field_count", "line")


def parse_landed_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split landed lines into (parsed bookings, quarantined lines), each line once."""
    fielded = with_fields(distinct_lines(lines))
    return parsed_bookings(fielded), quarantined_lines(fielded)


def landed_batches(lines: DataFrame) -> DataFrame:
    """One row per batch: file, first landing, landings, data lines and header check.

    The distinct counts are planned by Spark as a two-level aggregation (first by
    batch and value, then by batch), so a batch landed many times or holding a
    large share of all lines still spreads over many tasks.
    """
    return lines.groupBy("batch_id").agg(
        F.min("file_name").alias("file_name"),
        F.min("landed_at").alias("first_landed_at"),
        F.count_distinct("landed_at").alias("landings"),
        F.count_distinct(F.when(F.col("line_no") > 1, F.col("line_no"))).alias("data_lines"),
        F.coalesce(F.max(F.when(F.col("line_no") == 1, header_matches("line"))),
                   F.lit(False)).alias("header_ok"))
