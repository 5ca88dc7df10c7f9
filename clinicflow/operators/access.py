"""Access to care: how calendar slots are used, and how long patients wait for what they lost.

These reports read the raw extracts.  The first two follow slots and patients rather than the
slot-reuse labels; the last compares the two extracts that the appointment detail joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinicflow import schemas as S
from clinicflow.functions.dates import parse_dmy
from clinicflow.functions.text import title_case


def _month(date: str):
    return F.date_format(date, "yyyyMM")


def slot_capacity_use(agenda: DataFrame) -> DataFrame:
    """Per site, specialty and month: slots attended, lost after a booking, or never booked.

    Rows without a valid appointment date are left out.  A slot counts once, whatever the
    number of its rows, and a null slot key is a value of its own.
    """
    rows = agenda.withColumn("appt_date", parse_dmy("appt_date")).where("appt_date is not null")
    attended = F.coalesce(title_case("status") == S.ATTENDED, F.lit(False))
    slots = rows.groupBy(*S.SLOT_KEYS).agg(
        F.max(attended).alias("attended"), F.max(F.col("booked_date").isNotNull()).alias("booked"))
    counts = slots.groupBy("site", "specialty", _month("appt_date").alias("period")).agg(
        F.count("*").alias("slots"),
        F.count_if("attended").alias("attended_slots"),
        F.count_if(F.expr("not attended and booked")).alias("lost_slots"),
        F.count_if(F.expr("not attended and not booked")).alias("unbooked_slots"))
    return counts.withColumn("use_rate", F.col("attended_slots") / F.col("slots"))


def care_delay_after_cancellation(bookings: DataFrame) -> DataFrame:
    """Every cancelled or missed appointment with the patient's next attended one.

    Only the same specialty counts, from the day of the lost appointment on.  The search runs
    over the distinct days of a patient, so a patient with very many rows has no larger window
    than the calendar.
    """
    rows = bookings.select("appointment_id", "patient_id", "specialty",
                           parse_dmy("appt_date").alias("appt_date"),
                           title_case("status").alias("status"))
    rows = rows.where("patient_id is not null and appt_date is not null")
    day = ["patient_id", "specialty", "appt_date"]
    days = rows.groupBy(*day).agg(F.max(F.when(
        F.col("status") == S.ATTENDED, F.col("appt_date"))).alias("attended"))
    onwards = Window.partitionBy("patient_id", "specialty").orderBy("appt_date").rowsBetween(
        Window.currentRow, Window.unboundedFollowing)
    following = days.select(*day, F.min("attended").over(onwards).alias("attended_date"))
    lost = rows.where(F.col("status").isin(S.CANCELLED, S.NO_SHOW))
    return lost.join(following, day, "left").select(
        "appointment_id", *day, "status", "attended_date",
        F.datediff("attended_date", "appt_date").alias("delay_days"))


def preferred_date_waits(detail: DataFrame) -> DataFrame:
    """Per site, specialty and month: how far appointments fall from the date asked for.

    ``detail`` is the appointment detail with its preferred dates; dates are text.
    """
    rows = detail.select("site", "report_specialty", "wait_days",
                         parse_dmy("appt_date").alias("appt_date"),
                         parse_dmy("preferred_date").alias("preferred")).where(
        "appt_date is not null")
    return rows.groupBy("site", "report_specialty", _month("appt_date").alias("period")).agg(
        F.count("*").alias("appointments"),
        F.count("preferred").alias("with_preference"),
        F.avg(F.datediff("appt_date", "preferred")).alias("mean_days_from_preferred"),
        F.avg(F.when(F.col("preferred").isNotNull(), F.col("wait_days"))).alias("mean_wait_days"))


#: Columns on which both extracts should agree about an appointment, in reporting order.
SHARED_COLUMNS = ["payer", "specialty", "appt_date", "appt_time", "visit_type", "site", "doctor",
                  "status", "service"]


def extract_disagreements(bookings: DataFrame, agenda: DataFrame) -> DataFrame:
    """Appointment ids that one extract lacks, or whose values differ between the two.

    Equal rows are merged before values are compared, and then equal values, so an id with
    very many rows is spread over tasks and its values are never gathered in one place.
    """
    def side(rows: DataFrame, in_bookings: int) -> DataFrame:
        return rows.where("appointment_id is not null").select(
            "appointment_id", *SHARED_COLUMNS, F.lit(in_bookings).alias("b"),
            F.lit(1 - in_bookings).alias("a"))

    both = side(bookings, 1).union(side(agenda, 0))
    rows = both.groupBy("appointment_id", *SHARED_COLUMNS).agg(
        F.sum("b").alias("b"), F.sum("a").alias("a"))
    values = rows.select("appointment_id", "b", "a", F.posexplode(
        F.array(*SHARED_COLUMNS)).alias("place", "value"))
    values = values.groupBy("appointment_id", "place", "value").agg(
        F.sum("b").alias("b"), F.sum("a").alias("a"))
    first = F.col("place") == 0
    ids = values.groupBy("appointment_id").agg(
        F.sum(F.when(first, F.col("b"))).alias("bookings_rows"),
        F.sum(F.when(first, F.col("a"))).alias("agenda_rows"),
        F.array_sort(F.collect_set(F.when(F.expr("a = 0 or b = 0"), F.col("place")))).alias("places"))
    issue = (F.when(F.col("agenda_rows") == 0, "missing in agenda")
             .when(F.col("bookings_rows") == 0, "missing in bookings")
             .when(F.size("places") > 0, "different"))
    names = F.array(*[F.lit(c) for c in SHARED_COLUMNS])
    differing = F.array_join(F.transform("places", lambda i: F.get(names, i)), ",")
    return ids.withColumn("issue", issue).where("issue is not null").select(
        "appointment_id", "bookings_rows", "agenda_rows", "issue",
        F.when(F.col("issue") == "different", differing).alias("differing"))


def waiting_list(bookings: DataFrame) -> DataFrame:
    """How many booked patients wait on each day per site and specialty, and for how long so far.

    A patient waits from the booking day to the day before the appointment.  Only days on which
    somebody is booked or due are listed, since the number changes on no other day.  Rows become
    two daily changes that are added up first, so the running sums go over the calendar, not
    over the bookings.
    """
    rows = bookings.select("site", "specialty", parse_dmy("booked_date").alias("booked_on"),
                           parse_dmy("appt_date").alias("due_on")).where("booked_on < due_on")
    # Days as numbers: the mean wait follows from the sum of the booking days of all who wait.
    start = F.unix_date("booked_on").cast("long")
    changes = rows.select("site", "specialty", F.explode(F.array(
        F.struct(F.col("booked_on").alias("day"), F.lit(1).alias("change"), start.alias("start")),
        F.struct(F.col("due_on").alias("day"), F.lit(-1).alias("change"), (-start).alias("start"))
    )).alias("c")).select("site", "specialty", "c.*")
    days = changes.groupBy("site", "specialty", "day").agg(
        F.count_if(F.col("change") > 0).alias("booked"), F.count_if(F.col("change") < 0).alias("due"),
        F.sum("start").alias("start"))
    so_far = Window.partitionBy("site", "specialty").orderBy("day")
    waiting, starts = F.sum(F.col("booked") - F.col("due")).over(so_far), F.sum("start").over(so_far)
    out = days.withColumns({"waiting": waiting, "starts": starts})
    mean = F.unix_date("day") - F.col("starts") / F.nullif("waiting", F.lit(0))
    return out.select("site", "specialty", "day", "booked", "due", "waiting",
                      mean.alias("mean_days_waited"))
