"""Date, duration and waiting-time functions over Spark columns.

Extract dates are text written day/month/year, mostly zero-padded.  Parsing is
lenient by default (bad text becomes null); ``strict=True`` makes the running job
fail on the first malformed value instead, as the nightly report does by default.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# day and month of one or two digits, a four-digit year, nothing before or after
DMY_SHAPE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"
DMY_PARSE_FORMAT = "d/M/yyyy"
DMY_WRITE_FORMAT = "dd/MM/yyyy"

# hours, minutes and seconds of one or two digits each
DURATION_SHAPE = r"^([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})\z"


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_dmy(c: Column | str, strict: bool = False) -> Column:
    """Parse day/month/year text to a date; invalid text gives null (or an error if strict)."""
    col = _as_col(c)
    parsed = F.when(col.rlike(DMY_SHAPE), F.try_to_date(col, DMY_PARSE_FORMAT))
    if strict:
        return F.when(col.isNotNull() & parsed.isNull(),
                      F.raise_error(F.concat(F.lit("malformed day/month/year date: "), col))
                      ).otherwise(parsed)
    return parsed


def is_valid_dmy(c: Column | str) -> Column:
    """True when the text names a real calendar date in day/month/year form."""
    return parse_dmy(c).isNotNull()


def format_dmy(c: Column | str) -> Column:
    """Write a date back as zero-padded day/month/year text."""
    return F.date_format(_as_col(c), DMY_WRITE_FORMAT)


def dmy_spellings(day) -> list[str]:
    """Every day/month/year text that names ``day`` (a ``datetime.date``)."""
    days = {f"{day.day}", f"{day.day:02d}"}
    months = {f"{day.month}", f"{day.month:02d}"}
    return sorted(f"{d}/{m}/{day.year:04d}" for d in days for m in months)


def duration_valid(c: Column | str) -> Column:
    """True for H:m:s text with hours 0-23 and minutes and seconds 0-59."""
    col = _as_col(c)
    hours = F.regexp_extract(col, DURATION_SHAPE, 1).try_cast("int")
    minutes = F.regexp_extract(col, DURATION_SHAPE, 2).try_cast("int")
    seconds = F.regexp_extract(col, DURATION_SHAPE, 3).try_cast("int")
    return (col.rlike(DURATION_SHAPE) & (hours <= 23) & (minutes <= 59) & (seconds <= 59))


def duration_minutes(c: Column | str, strict: bool = False) -> Column:
    """Duration text to whole minutes (hours * 60 + minutes, seconds dropped)."""
    col = _as_col(c)
    hours = F.regexp_extract(col, DURATION_SHAPE, 1).try_cast("int")
    minutes = F.regexp_extract(col, DURATION_SHAPE, 2).try_cast("int")
    value = F.when(duration_valid(col), hours * 60 + minutes)
    if strict:
        return F.when(col.isNotNull() & value.isNull(),
                      F.raise_error(F.concat(F.lit("malformed duration: "), col))
                      ).otherwise(value)
    return value


def wait_days(appt_date: Column | str, booked_date: Column | str) -> Column:
    """Calendar days from booking to appointment; negative when booked afterwards."""
    return F.datediff(_as_col(appt_date), _as_col(booked_date))


def digit_id_order(c: Column | str) -> Column:
    """Sort key that orders digit-only ids of any length by value; null for any other text."""
    col = _as_col(c)
    digits = F.regexp_replace(col, r"^0+", "")
    return F.when(col.rlike(r"^[0-9]+\z"),
                  F.struct(F.length(digits).alias("length"), digits.alias("digits")))
