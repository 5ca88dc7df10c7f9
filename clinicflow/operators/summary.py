"""The daily appointment summary and its measures.

The report is one row per grain (payer, appointment date, care type, site, report
service).  Every measure is a conditional count or sum over that grain, so the whole
report is written as **one** aggregate: one shuffle of partially aggregated rows, no
joins.  The separate per-measure tables (``status_counts`` ...) are offered too, and
``daily_summary_unfused`` rebuilds the report from them with left joins; both forms
give the same rows.

Null rules: a measure is null (not 0) when its group has no row with a value in the
column it counts by (for attended measures: no such attended row).  ``Reales`` is
null when any of its terms is.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinicflow import schemas as S
from clinicflow.operators.tables import merge_measures, pivot_counts, pivot_sums

GRAIN = S.GRAIN_KEYS


def complete_grain(detail: DataFrame) -> DataFrame:
    """Detail rows whose five grain keys are all present; the others are never counted."""
    return detail.where(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in GRAIN]))


def _attended() -> Column:
    return F.col("status") == S.ATTENDED


def _count(cond: Column) -> Column:
    return F.count_if(cond)


def _present(cond: Column) -> Column:
    return F.count_if(cond) > 0


def daily_summary(detail: DataFrame) -> DataFrame:
    """The 22-column daily summary as a single grouped aggregate over the detail."""
    att = _attended()
    status, label = F.col("status"), F.col("reschedule")
    visit, aff, assign = F.col("visit_type"), F.col("affiliation"), F.col("assignment_type")
    waits = F.col("wait_days")

    has_status = _present(status.isNotNull())
    has_label = _present(label.isNotNull())
    has_att_visit = _present(att & visit.isNotNull())
    has_att_aff = _present(att & aff.isNotNull())
    has_visit = _present(visit.isNotNull())
    has_att_assign = _present(att & assign.isNotNull())

    def guarded(flag: Column, value: Column) -> Column:
        return F.when(flag, value)

    def wait_sum(v: str) -> Column:
        return guarded(has_visit, F.coalesce(F.sum(F.when(visit == v, waits)), F.lit(0))
                       ).cast("bigint")

    assigned = F.count(F.lit(1))
    rescheduled = guarded(has_label, _count(label == S.RESCHEDULED))
    not_rescheduled = guarded(has_label, _count(label == S.NOT_RESCHEDULED))
    not_seen = guarded(has_status, _count(status == S.NOT_SEEN))
    extra = guarded(has_att_assign, _count(att & (assign == S.OVERBOOKED)))
    effective = assigned - not_rescheduled - rescheduled - extra - not_seen

    agg = complete_grain(detail).groupBy(*GRAIN).agg(
        assigned.alias("Programado"),
        effective.alias("Reales"),
        assigned.alias("Asignadas"),
        rescheduled.alias("Reprogramada"),
        guarded(has_status, _count(status == S.CANCELLED)).alias("Cancelada"),
        not_seen.alias("Inatencion"),
        guarded(has_status, _count(status == S.NO_SHOW)).alias("Inasistencia"),
        guarded(has_att_visit, _count(att & (visit == S.FIRST_VISIT))).alias("Primer_Vez"),
        guarded(has_att_visit, _count(att & (visit == S.FOLLOW_UP))).alias("Control"),
        guarded(has_att_aff, _count(att & (aff == "Vinculado"))).alias("Vinculado"),
        guarded(has_att_aff, _count(att & (aff == "Subsidiado"))).alias("Subsidiado"),
        guarded(has_att_aff, _count(att & (aff == "Contributivo"))).alias("Contributivo"),
        guarded(has_att_aff, _count(att & (aff == "Otro"))).alias("Otro"),
        guarded(has_visit, _count(visit == S.FIRST_VISIT)).alias("asig_primer_vez"),
        wait_sum(S.FIRST_VISIT).alias("dias_primer_vez"),
        guarded(has_visit, _count(visit == S.FOLLOW_UP)).alias("asig_control"),
        wait_sum(S.FOLLOW_UP).alias("dias_control"),
    )
    return agg.select(*[F.col(k).alias(n) for k, n in zip(GRAIN, S.GRAIN_NAMES)],
                      *[F.col(c).cast("bigint").alias(c) for c in S.SUMMARY_COLUMNS[5:]])


# --- the per-measure tables --------------------------------------------------------


def assigned_counts(detail: DataFrame) -> DataFrame:
    """Rows per grain; these groups decide which rows the report has."""
    return complete_grain(detail).groupBy(*GRAIN).agg(F.count(F.lit(1)).alias("assigned"))


def status_counts(detail: DataFrame) -> DataFrame:
    """Rows per grain by status; groups with at least one non-null status."""
    return pivot_counts(complete_grain(detail), GRAIN, "status", S.STATUS_VALUES)


def reschedule_counts(detail: DataFrame) -> DataFrame:
    """Rows per grain by reschedule label; groups with at least one non-null label."""
    return pivot_counts(complete_grain(detail), GRAIN, "reschedule", S.RESCHEDULE_VALUES)


def attended_visit_counts(detail: DataFrame) -> DataFrame:
    """Attended rows per grain by visit type."""
    return pivot_counts(complete_grain(detail), GRAIN, "visit_type", S.VISIT_VALUES,
                        where=_attended())


def attended_affiliation_counts(detail: DataFrame) -> DataFrame:
    """Attended rows per grain by affiliation scheme."""
    return pivot_counts(complete_grain(detail), GRAIN, "affiliation", S.AFFILIATION_VALUES,
                        where=_attended())


def visit_counts(detail: DataFrame) -> DataFrame:
    """All rows per grain by visit type, whatever their status."""
    return pivot_counts(complete_grain(detail), GRAIN, "visit_type", S.VISIT_VALUES)


def wait_day_sums(detail: DataFrame) -> DataFrame:
    """Waiting days summed per grain by visit type, over all statuses."""
    return pivot_sums(complete_grain(detail), GRAIN, "visit_type", S.VISIT_VALUES, "wait_days")


def attended_assignment_counts(detail: DataFrame) -> DataFrame:
    """Attended rows per grain by assignment type (normal or overbooked)."""
    return pivot_counts(complete_grain(detail), GRAIN, "assignment_type", S.ASSIGNMENT_VALUES,
                        where=_attended())


def effective_slots(detail: DataFrame) -> DataFrame:
    """Assigned minus reschedules, attended overbookings and not-seen rows, per grain."""
    s = daily_summary(detail)
    return s.select(*[F.col(n).alias(k) for k, n in zip(GRAIN, S.GRAIN_NAMES)],
                    F.col("Asignadas").alias("assigned"), F.col("Reales").alias("reales"))


def daily_summary_unfused(detail: DataFrame) -> DataFrame:
    """The daily summary built from the separate measure tables and left joins.

    Kept as an independent formulation of :func:`daily_summary`; the fused form is
    the one to run, since it needs one shuffle instead of eight plus seven joins.
    """
    keys = GRAIN
    status = status_counts(detail).select(
        *keys, *[F.col(c).alias(f"st_{c}") for c in ("cancelada", "inatencion", "incumplida")])
    resched = reschedule_counts(detail).select(
        *keys, F.col("no_reprogramada").alias("rs_no"), F.col("reprogramada").alias("rs_yes"))
    att_visit = attended_visit_counts(detail).select(
        *keys, F.col("primer_vez").alias("av_pv"), F.col("control").alias("av_c"))
    att_aff = attended_affiliation_counts(detail)
    visits = visit_counts(detail).select(
        *keys, F.col("primer_vez").alias("v_pv"), F.col("control").alias("v_c"))
    waits = wait_day_sums(detail).select(
        *keys, F.col("primer_vez").alias("w_pv"), F.col("control").alias("w_c"))
    assign = attended_assignment_counts(detail).select(*keys, F.col("extra").alias("as_extra"))
    m = merge_measures(assigned_counts(detail),
                       [status, resched, att_visit, att_aff, visits, waits, assign], keys)
    a = F.col("assigned")
    return m.select(
        *[F.col(k).alias(n) for k, n in zip(keys, S.GRAIN_NAMES)],
        a.alias("Programado"),
        (a - F.col("rs_no") - F.col("rs_yes") - F.col("as_extra") - F.col("st_inatencion")
         ).alias("Reales"),
        a.alias("Asignadas"), F.col("rs_yes").alias("Reprogramada"),
        F.col("st_cancelada").alias("Cancelada"), F.col("st_inatencion").alias("Inatencion"),
        F.col("st_incumplida").alias("Inasistencia"), F.col("av_pv").alias("Primer_Vez"),
        F.col("av_c").alias("Control"), F.col("vinculado").alias("Vinculado"),
        F.col("subsidiado").alias("Subsidiado"), F.col("contributivo").alias("Contributivo"),
        F.col("otro").alias("Otro"), F.col("v_pv").alias("asig_primer_vez"),
        F.col("w_pv").alias("dias_primer_vez"), F.col("v_c").alias("asig_control"),
        F.col("w_c").alias("dias_control"))


# --- dormant extras ----------------------------------------------------------------


def reported_hours(summary: DataFrame) -> Column:
    """Hours reported per summary row: a third of the assigned appointments."""
    return summary["Asignadas"].cast("double") / 3.0


def mean_wait(days: Column, assigned: Column) -> Column:
    """Mean waiting days: 0.0 for no assignments, null when either term is null."""
    return F.when(assigned == 0, F.lit(0.0)).otherwise(
        F.try_divide(days.cast("double"), assigned.cast("double")))


def check_assigned(summary: DataFrame) -> Column:
    """'Ok' when first visits plus follow-ups make up all assigned appointments."""
    total = summary["asig_primer_vez"] + summary["asig_control"]
    return F.when(total == summary["Asignadas"], F.lit("Ok")).otherwise(F.lit("Error"))


def check_attended(summary: DataFrame) -> Column:
    """'Ok' when attended counts by affiliation add up to attended first visits plus follow-ups."""
    by_aff = (summary["Vinculado"] + summary["Subsidiado"] + summary["Contributivo"]
              + summary["Otro"])
    by_visit = summary["Primer_Vez"] + summary["Control"]
    return F.when(by_aff == by_visit, F.lit("Ok")).otherwise(F.lit("Error"))


def summary_with_checks(summary: DataFrame) -> DataFrame:
    """The summary with reported hours, mean waits and both reconciliation flags."""
    s = summary
    return s.select(
        *S.SUMMARY_COLUMNS[:18],
        reported_hours(s).alias("horas_inf"),
        "asig_primer_vez", "dias_primer_vez",
        mean_wait(s["dias_primer_vez"], s["asig_primer_vez"]).alias("mean_wait_primer_vez"),
        "asig_control", "dias_control",
        mean_wait(s["dias_control"], s["asig_control"]).alias("mean_wait_control"),
        check_assigned(s).alias("val1"), check_attended(s).alias("val2"))


def summary_reconciliation(detail: DataFrame, summary: DataFrame) -> DataFrame:
    """Per appointment date: detail rows with a complete grain against summed ``Asignadas``."""
    rows = complete_grain(detail).groupBy("appt_date").agg(
        F.count(F.lit(1)).alias("detail_rows"))
    assigned = summary.groupBy(F.col("Fecha").alias("appt_date")).agg(
        F.sum("Asignadas").cast("bigint").alias("summary_assigned"))
    out = rows.join(assigned, "appt_date", "left")
    return out.select("appt_date", "detail_rows", "summary_assigned",
                      F.coalesce(F.col("detail_rows") == F.col("summary_assigned"),
                                 F.lit(False)).alias("balanced"))


def payer_wait_percentiles(detail: DataFrame) -> DataFrame:
    """Exact percentiles of the waits of first visits, per payer and month of appointment.

    A wait is a number of days, so the aggregate keeps a short table of waits and counts.
    """
    visits = complete_grain(detail).where(F.col("visit_type") == S.FIRST_VISIT)
    return visits.groupBy("payer", F.date_format("appt_date", "yyyyMM").alias("period")).agg(
        F.count("*").alias("first_visits"),
        F.percentile("wait_days", 0.5).alias("median_wait_days"),
        F.percentile("wait_days", 0.9).alias("p90_wait_days"))


# The columns slot churn reads; rows tied on these within a slot are alike for it.
CHURN_INPUT_COLUMNS = ["appointment_id"] + S.SLOT_KEYS + ["status"]
DOCTOR_DAY = ["site", "specialty", "doctor", "appt_date"]


def slot_churn(labelled: DataFrame) -> DataFrame:
    """Per site, specialty, doctor and day: how much booked capacity churned.

    Columns: the four keys, ``times`` (distinct appointment times), ``rows``,
    ``cancelled`` (status), ``rebooked`` (rows reusing a slot freed by the
    previous cancellation) and ``not_rebooked`` (cancellations that follow a
    non-cancelled booking of the same slot).
    Rows missing a slot key have no labels and are left out.
    """
    complete = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in S.SLOT_KEYS])
    label = F.col("reschedule")
    return (labelled.where(complete).groupBy(*DOCTOR_DAY)
            .agg(F.count_distinct("appt_time").alias("times"),
                 F.count(F.lit(1)).alias("rows"),
                 F.count_if(F.col("status") == S.CANCELLED).cast("bigint").alias("cancelled"),
                 F.count_if(label == S.RESCHEDULED).cast("bigint").alias("rebooked"),
                 F.count_if(label == S.NOT_RESCHEDULED).cast("bigint").alias("not_rebooked")))
