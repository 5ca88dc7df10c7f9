"""The appointment detail: bookings joined with agenda attributes and the service catalog.

Stages, in order:

1. bind both extracts by position and title-case the category columns;
2. append the agenda's open (unbooked) slots to the bookings;
3. add agenda-only attributes by appointment id (``enrich_from_agenda``);
4. turn durations into minutes and look the normalized service up in the catalog
   (``lookup_service``); the two audits of unmapped services and visit-type
   errors are taken here;
5. parse dates, compute waiting days and label reused slots (``label_reschedules``).

Rows whose join or window key is null are spread over the cluster with a
deterministic row hash instead of piling up in one task: open slots have no id,
and appointments with a missing slot key never have a predecessor.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clinicflow import schemas as S
from clinicflow.functions.dates import (digit_id_order, duration_minutes, duration_valid,
                                        format_dmy, parse_dmy, wait_days)
from clinicflow.functions.text import is_blank, normalize_key, title_case
from clinicflow.operators.tables import (bind_columns, broadcast_if_small, ensure_columns,
                                         keep_first)
from clinicflow.session import checkpoint_dir

BOOKING_TITLED = ["status", "visit_type", "affiliation"]
AGENDA_TITLED = ["status", "visit_type", "assignment_type"]


def _all_not_null(names) -> Column:
    return reduce(lambda a, b: a & b, [F.col(n).isNotNull() for n in names])


# Columns hashed to spread rows that have no appointment id over the join's tasks.
# They are ones the daily summary reads anyway, so the spread does not stop
# Spark from pruning the other columns out of the scan.
ID_SPREAD_COLUMNS = S.SLOT_KEYS + ["status", "payer", "visit_type", "affiliation", "service",
                                   "booked_date"]


def _row_spread(df: DataFrame, columns=None) -> Column:
    """A deterministic hash of the row (or of ``columns``), used to spread rows with null keys."""
    return F.xxhash64(*[F.col(c) for c in (columns or df.columns)])


def clean_bookings(bookings: DataFrame) -> DataFrame:
    """Bind the 37 bookings columns and title-case status, visit type and affiliation."""
    df = bind_columns(bookings, S.BOOKING_COLUMNS)
    return df.withColumns({c: title_case(c) for c in BOOKING_TITLED})


def clean_agenda(agenda: DataFrame) -> DataFrame:
    """Bind the 42 agenda columns and title-case status, visit type and assignment type."""
    df = bind_columns(agenda, S.AGENDA_COLUMNS)
    return df.withColumns({c: title_case(c) for c in AGENDA_TITLED})


def for_payer(df: DataFrame, payer: str) -> DataFrame:
    """Rows whose raw payer equals ``payer`` exactly; used to check one payer by hand."""
    return df.where(F.col("payer") == F.lit(payer))


def open_slots(agenda: DataFrame) -> DataFrame:
    """Agenda entries with no booking date (blank counts as null), 9 raw calendar columns."""
    return agenda.where(is_blank("booked_date")).select(*S.OPEN_SLOT_COLUMNS)


def append_open_slots(bookings: DataFrame, slots: DataFrame) -> DataFrame:
    """Union by name; the booking columns that open slots lack become null."""
    return bookings.unionByName(slots, allowMissingColumns=True).select(*S.BOOKING_COLUMNS)


def agenda_attributes(agenda: DataFrame) -> DataFrame:
    """The id and the six agenda-only attributes of agenda rows that have an id."""
    return (agenda.where(F.col("appointment_id").isNotNull())
                  .select("appointment_id", *S.AGENDA_ATTRIBUTES))


def enrich_from_agenda(df: DataFrame, attributes: DataFrame) -> DataFrame:
    """Left-join the agenda attributes by appointment id.

    Ids compare exactly as text.  A repeated agenda id repeats the row; a null id
    never matches.  Null ids get a row-hash join key (over ``ID_SPREAD_COLUMNS``)
    so that they spread over the shuffle instead of landing in one partition;
    exact copies still share a key, and adaptive execution splits such a skewed
    partition of the join.
    """
    keyed = df.withColumn(
        "_join_id",
        F.coalesce(F.col("appointment_id"),
                   F.concat(F.lit("\u0000"),
                            _row_spread(df, ID_SPREAD_COLUMNS).cast("string"))))
    right = attributes.withColumnRenamed("appointment_id", "_agenda_id")
    joined = keyed.join(right, keyed["_join_id"] == right["_agenda_id"], "left")
    return joined.select(*df.columns, *S.AGENDA_ATTRIBUTES)


def enrich_in_slots(rows: DataFrame, slots: DataFrame, attributes: DataFrame) -> DataFrame:
    """The rows of :func:`enrich_from_agenda`, kept in ranges of the export order by one wide shuffle.

    ``rows`` come with empty agenda attributes; ``slots`` holds the ids and slot keys of the bookings.
    Only ids, slot keys and attributes are joined by id.  What that finds travels to the range
    of its slot, where each row takes the list found for its own id.  The added ``_spread`` is null
    for a complete slot, so a slot stays in one range; other rows are dealt out by their place.
    """
    lists = attributes.groupBy("appointment_id").agg(
        F.collect_list(F.struct(*S.AGENDA_ATTRIBUTES)).alias("_agenda"))
    found = slots.join(lists, "appointment_id")
    placed = (rows.unionByName(found, allowMissingColumns=True)
                  .withColumn("_spread", F.when(~_all_not_null(S.SLOT_KEYS), _place_in_slot()))
                  .repartitionByRange(*[F.col(c).asc_nulls_last() for c in EXPORT_ORDER],
                                      F.col("_spread")))
    # the keys of the ranges: any others would shuffle the rows again and undo their order
    w = (Window.partitionBy(*EXPORT_ORDER, "_spread")
               .orderBy("appointment_id", F.col("_agenda").isNull())
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    latest = F.last(F.when(F.col("_agenda").isNotNull(), F.struct("appointment_id", "_agenda")),
                    ignorenulls=True).over(w)
    own = F.when(F.col("_latest.appointment_id") == F.col("appointment_id"), F.col("_latest._agenda"))
    return (placed.withColumn("_latest", latest).where(F.col("_agenda").isNull())
                  .withColumn("_own", F.explode_outer(own))
                  .withColumns({c: F.col(f"_own.{c}") for c in S.AGENDA_ATTRIBUTES})
                  .select(*rows.columns, "_spread"))


def _place_in_slot() -> Column:
    """The export order of rows with equal slot keys: by id, and without one by all columns."""
    def nulls_last(columns):
        return F.struct(*[x for c in columns for x in (c.isNull(), c)])

    ident = F.col("appointment_id")
    # rows of an incomplete slot are labelled with their status, which comes before the label
    others = nulls_last([F.col(c) for c in EXPORT_TIEBREAK if c != "reschedule"])
    return F.struct(nulls_last([digit_id_order("appointment_id"), ident]),
                    F.when(ident.isNull(), others))


def catalog_first(catalog: DataFrame) -> DataFrame:
    """One catalog row per normalized service; the lowest sheet row wins, blanks stay."""
    cat = catalog.select(normalize_key("service").alias("service"),
                         *S.CATALOG_FIELDS, F.col("row_ordinal").cast("bigint"))
    return keep_first(cat, ["service"], "row_ordinal").select(
        "service", *S.CATALOG_FIELDS, "row_ordinal")


def lookup_service(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Normalize ``service`` and add the first matching catalog row's three fields.

    The catalog is a hand-kept sheet; it is broadcast after a row-count check and
    joined with null-safe equality, so a null service matches the null-service row.
    """
    first = catalog_first(catalog).select(
        F.col("service").alias("_service_key"), *S.CATALOG_FIELDS)
    first = broadcast_if_small(first)
    keyed = df.withColumn("service", normalize_key("service"))
    joined = keyed.join(first, keyed["service"].eqNullSafe(first["_service_key"]), "left")
    return joined.drop("_service_key")


def fill_from_service(df: DataFrame) -> DataFrame:
    """Null report specialty and report service take the normalized service; care type does not."""
    return df.withColumns({
        "report_specialty": F.coalesce("report_specialty", "service"),
        "report_service": F.coalesce("report_service", "service"),
    })


def unmapped_services(looked_up: DataFrame) -> DataFrame:
    """Rows with any catalog field null, taken before filling: no row, or a blank in it."""
    return looked_up.where(reduce(lambda a, b: a | b,
                                  [F.col(c).isNull() for c in S.CATALOG_FIELDS]))


def visit_type_errors(filled: DataFrame) -> DataFrame:
    """Referrals, and rows with no visit type for an identified patient; reported, not removed."""
    return filled.where((F.col("visit_type") == S.REFERRAL)
                        | (F.col("visit_type").isNull() & F.col("patient_id").isNotNull()))


def assert_well_formed(df: DataFrame, date_columns, duration_columns) -> DataFrame:
    """Fail the job on the first malformed date or duration (strict mode).

    The check is a filter, so it runs even when later steps do not read the column.
    """
    bad = [F.col(c).isNotNull() & parse_dmy(c).isNull() for c in date_columns]
    bad += [F.col(c).isNotNull() & ~duration_valid(c) for c in duration_columns]
    if not bad:
        return df
    any_bad = reduce(lambda a, b: a | b, bad)
    return df.where(F.when(any_bad, F.raise_error(F.lit(
        "malformed date or duration in extract (strict mode)"))).otherwise(F.lit(True)))


# A slot with more rows than this is split over several tasks when it is labelled.
HOT_SLOT_ROWS = 1_000_000


def _slot_order(df: DataFrame) -> list[Column]:
    """Order within a slot: digit-only ids by value, then id text, then the other columns.

    The tie-breaking columns start with :data:`S.LABEL_TIEBREAK` (status, then
    what the daily summary reads), so labelling only those columns gives the
    summary the same counts as labelling the full detail.
    """
    rest = [c for c in df.columns if c not in S.SLOT_KEYS and c != "appointment_id"]
    tiebreak = ([c for c in S.LABEL_TIEBREAK if c in rest]
                + [c for c in rest if c not in S.LABEL_TIEBREAK])
    return ([digit_id_order("appointment_id").asc_nulls_last(),
             F.col("appointment_id").asc_nulls_last()]
            + [F.col(c).asc_nulls_last() for c in tiebreak])


def _label(first_in_slot: Column, prev_status: Column) -> Column:
    status = F.col("status")
    return (F.when(first_in_slot, status)
            .when(prev_status == S.CANCELLED, F.lit(S.RESCHEDULED))
            .when(status == S.CANCELLED, F.lit(S.NOT_RESCHEDULED))
            .otherwise(status))


def _label_by_slot(df: DataFrame, order: list[Column]) -> DataFrame:
    """Label with one window per slot; rows missing a slot key keep their status.

    Rows that come with ``_spread``, as from :func:`enrich_in_slots`, stay where they are.
    """
    complete = _all_not_null(S.SLOT_KEYS)
    if "_spread" not in df.columns:
        df = df.withColumn("_spread", F.when(complete, F.lit(0)).otherwise(_row_spread(df)))
    w = Window.partitionBy(*S.SLOT_KEYS, "_spread").orderBy(*order)
    label = _label(~complete | (F.row_number().over(w) == 1), F.lag("status").over(w))
    return df.withColumn("reschedule", label).drop("_spread")


def _label_split_slots(df: DataFrame, order: list[Column]) -> DataFrame:
    """Label rows of very large slots, each slot split over several tasks.

    Rows are range-partitioned on slot and order, so a large slot covers
    consecutive partitions, each holding a contiguous run of its order.  Within a
    (slot, partition) piece the predecessor comes from a window; the first row of
    a piece takes the last row of the slot's previous piece, found in a small
    table of one row per piece.
    """
    columns = df.columns
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    checkpoint_dir(df.sparkSession)
    # range bounds are sampled anew on every computation; both uses below need the same pieces
    ranged = (df.repartitionByRange(parts, *[F.col(k) for k in S.SLOT_KEYS], *order)
                .withColumn("_piece", F.spark_partition_id()).checkpoint(eager=True))
    w = Window.partitionBy(*S.SLOT_KEYS, "_piece").orderBy(*order)
    ranged = ranged.withColumns({"_prev": F.lag("status").over(w),
                                 "_rn": F.row_number().over(w),
                                 "_last": F.lead(F.lit(1)).over(w).isNull()})
    pieces = ranged.where("_last").select(*S.SLOT_KEYS, "_piece", F.col("status").alias("_end"))
    by_piece = Window.partitionBy(*S.SLOT_KEYS).orderBy("_piece")
    pieces = pieces.select(*S.SLOT_KEYS, "_piece",
                           F.lag("_end").over(by_piece).alias("_piece_prev"),
                           F.lag("_piece").over(by_piece).isNotNull().alias("_has_piece_prev"))
    joined = ranged.join(broadcast_if_small(pieces), [*S.SLOT_KEYS, "_piece"], "left")
    first_row = F.col("_rn") == 1
    label = _label(first_row & ~F.col("_has_piece_prev"),
                   F.when(first_row, F.col("_piece_prev")).otherwise(F.col("_prev")))
    return joined.withColumn("reschedule", label).select(*columns, "reschedule")


def hot_slots(rows: DataFrame, hot_slot_rows: int = HOT_SLOT_ROWS) -> DataFrame:
    """The complete slots that hold more than ``hot_slot_rows`` rows."""
    return (rows.where(_all_not_null(S.SLOT_KEYS)).groupBy(*S.SLOT_KEYS).count()
                .where(F.col("count") > hot_slot_rows).select(*S.SLOT_KEYS))


def label_reschedules(df: DataFrame, hot_slot_rows: int = HOT_SLOT_ROWS,
                      slots: DataFrame | None = None) -> DataFrame:
    """Add ``reschedule``: whether a row reuses a slot freed by the previous cancellation.

    Rows are ordered within a slot by appointment id (digit-only ids by value, then
    text, nulls last); remaining ties are broken on the other columns so results
    are reproducible.  Only rows whose five slot keys are all present have a
    predecessor; the others keep their status and skip the slot grouping.

    Slots are counted first (a map-side combined count of the five keys), in ``slots`` if
    given: the rows before any join, which are cheaper to read.  The count only chooses the
    plan; both plans give the same labels.  When
    no slot holds more than ``hot_slot_rows`` rows, one window per slot labels
    everything.  Otherwise the rows of those slots are labelled by
    :func:`_label_split_slots`, so no slot has to be sorted by a single task.
    """
    order = _slot_order(df)
    hot = hot_slots(df if slots is None else slots, hot_slot_rows).withColumn("_hot", F.lit(True))
    if hot.isEmpty():
        return _label_by_slot(df, order)
    flagged = df.join(broadcast_if_small(hot), S.SLOT_KEYS, "left").select(*df.columns, "_hot")
    normal = _label_by_slot(flagged.where(F.col("_hot").isNull()).drop("_hot"), order)
    split = _label_split_slots(flagged.where(F.col("_hot")).drop("_hot"), order)
    return normal.unionByName(split)


@dataclass
class AppointmentStages:
    """The intermediate tables of one appointment run, shared by its five outputs.

    The labelled tables are built on first use: ``detail`` (48 columns, dates
    typed) for the detail outputs, and ``summary_rows`` (only the columns the
    daily summary reads) for the summary, so that the summary's plan prunes the
    other columns from the scans and the slot shuffle.
    """

    open_slots: DataFrame
    looked_up: DataFrame
    filled: DataFrame
    booked: DataFrame  # bookings with 47 columns, dates typed, no labels yet
    unbooked: DataFrame  # open slots, likewise; they have no date, so no label either
    slots: DataFrame  # id and slot keys of the bookings before any join
    unjoined: Callable[[], DataFrame]  # builds ``booked`` with its agenda attributes left empty
    attributes: DataFrame  # agenda attributes by appointment id
    parse_preferred: bool = False

    @property
    def dated(self) -> DataFrame:
        return self.booked.unionByName(self.unbooked)

    def labelled(self, columns: list[str]) -> DataFrame:
        """The given columns of all rows with their labels; only bookings are grouped by slot."""
        labelled = label_reschedules(self.booked.select(*columns), slots=self.slots)
        return labelled.unionByName(self.unbooked.select(
            *columns, F.col("status").alias("reschedule")))

    @cached_property
    def detail(self) -> DataFrame:
        return self.labelled(self.booked.columns).select(*S.DETAIL_COLUMNS)

    def detail_in_ranges(self, hot_slot_rows: int = HOT_SLOT_ROWS) -> DataFrame | None:
        """``detail`` in ranges of the export order; None if a slot is too large for one range."""
        if not hot_slots(self.slots, hot_slot_rows).isEmpty():
            return None
        rows = enrich_in_slots(self.unjoined().unionByName(self.unbooked), self.slots, self.attributes)
        return _label_by_slot(rows, _slot_order(self.booked)).select(*S.DETAIL_COLUMNS)

    @cached_property
    def summary_rows(self) -> DataFrame:
        return self.labelled(S.SUMMARY_INPUT_COLUMNS)

    def unmapped_services(self) -> DataFrame:
        return unmapped_services(self.looked_up).select(*S.AUDIT_COLUMNS)

    def visit_type_errors(self) -> DataFrame:
        return visit_type_errors(self.filled).select(*S.AUDIT_COLUMNS)

    def appointment_detail(self) -> DataFrame:
        return format_detail_dates(self.detail, self.parse_preferred)


def build_stages(bookings: DataFrame, agenda: DataFrame, catalog: DataFrame,
                 strict: bool = False, payer: str | None = None,
                 parse_preferred: bool = False) -> AppointmentStages:
    """Run the detail pipeline up to every output it feeds.

    ``strict`` stops on malformed dates or durations, ``payer`` cuts both extracts
    to one payer first, and ``parse_preferred`` also parses the preferred date.
    """
    b = clean_bookings(bookings)
    a = clean_agenda(agenda)
    raw_agenda = bind_columns(agenda, S.AGENDA_COLUMNS)
    if payer is not None:
        b, a, raw_agenda = (for_payer(b, payer), for_payer(a, payer),
                            for_payer(raw_agenda, payer))
    slots = open_slots(raw_agenda)
    if strict:
        b = assert_well_formed(b, S.DMY_DATE_COLUMNS, ["duration"])
        slots = assert_well_formed(slots, [], ["duration"])

    def without_attributes(rows: DataFrame) -> DataFrame:
        return ensure_columns(rows, S.AGENDA_ATTRIBUTES, F.lit(None).cast("string"))

    # open slots have no id, so they need no agenda attributes and skip that join
    unbooked = without_attributes(append_open_slots(b.limit(0), slots))

    def look_up(rows: DataFrame) -> DataFrame:
        rows = rows.withColumn("duration", duration_minutes("duration", strict=strict))
        return lookup_service(rows, catalog).select(*S.AUDIT_COLUMNS)

    def with_dates(rows: DataFrame) -> DataFrame:
        rows = fill_from_service(rows)
        rows = rows.withColumns({c: parse_dmy(c, strict=strict) for c in S.DMY_DATE_COLUMNS})
        if parse_preferred:
            rows = rows.withColumn("preferred_date", parse_dmy("preferred_date"))
        return rows.withColumn("wait_days", wait_days("appt_date", "booked_date"))

    attributes = agenda_attributes(a)
    booked, free = look_up(enrich_from_agenda(b, attributes)), look_up(unbooked)
    looked_up = booked.unionByName(free)
    slots_of_bookings = b.select("appointment_id", *[
        parse_dmy(c).alias(c) if c in S.DMY_DATE_COLUMNS else c for c in S.SLOT_KEYS])
    return AppointmentStages(open_slots=slots, looked_up=looked_up,
                             filled=fill_from_service(looked_up), booked=with_dates(booked),
                             unbooked=with_dates(free), slots=slots_of_bookings,
                             unjoined=lambda: with_dates(look_up(without_attributes(b))),
                             attributes=attributes,
                             parse_preferred=parse_preferred)


def format_detail_dates(detail: DataFrame, parse_preferred: bool = False) -> DataFrame:
    """Write the detail's typed dates back as dd/MM/yyyy text."""
    cols = S.DMY_DATE_COLUMNS + (["preferred_date"] if parse_preferred else [])
    return detail.withColumns({c: format_dmy(c) for c in cols}).select(*S.DETAIL_COLUMNS)


def preferred_dates(bookings: DataFrame) -> DataFrame:
    """Each booking's preferred date: raw text, parsed date and its dd/MM/yyyy form."""
    b = bind_columns(bookings, S.BOOKING_COLUMNS)
    parsed = parse_dmy("preferred_date")
    return b.select("appointment_id", F.col("preferred_date").alias("preferred_date_raw"),
                    parsed.alias("preferred_date"),
                    format_dmy(parsed).alias("preferred_date_text"))


EXPORT_ORDER = ["site", "specialty", "doctor", "appt_date", "appt_time"]
EXPORT_TIEBREAK = [c for c in S.DETAIL_COLUMNS if c not in EXPORT_ORDER + ["appointment_id"]]


def ordered_export(spark: SparkSession, stages: AppointmentStages,
                   hot_slot_rows: int = HOT_SLOT_ROWS) -> DataFrame:
    """The detail in slot order, with gap-free ``export_position`` 1..n.

    The sort is a range-partitioned shuffle, so no task holds more than its range.  The same
    shuffle serves the agenda attributes and the slot labels, unless a slot holds more than
    ``hot_slot_rows`` rows: then the finished detail is dealt out, within slots too.
    The sorted rows are checkpointed to the shared checkpoint folder, which fixes
    each row's partition and place; a position is then the rows in earlier
    partitions plus the row's place in its own.
    """
    checkpoint_dir(spark)
    keys = [F.col(c).asc_nulls_last() for c in EXPORT_ORDER] + [
        F.col("_id_value").asc_nulls_last(), F.col("appointment_id").asc_nulls_last()]
    # rows tied on the slot and id may go in any order; the remaining columns make
    # the order total, so reruns write byte-identical files
    keys += [F.col(c).asc_nulls_last() for c in EXPORT_TIEBREAK]
    id_value = digit_id_order("appointment_id")
    ranked = stages.detail_in_ranges(hot_slot_rows)
    if ranked is None:
        ranked = stages.detail.withColumn("_id_value", id_value).repartitionByRange(*keys)
    else:
        ranked = ranked.withColumn("_id_value", id_value)
    ranked = ranked.sortWithinPartitions(*keys).checkpoint(eager=True)
    ranked = ranked.withColumns({"_part": F.spark_partition_id(),
                                 "_row": F.monotonically_increasing_id()})
    sizes = ranked.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"),
                                        F.min("_row").alias("_first"))
    # one row per partition, so this single ordered window is small by construction
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    placed = ranked.join(F.broadcast(sizes.select("_part", "_offset", "_first")), "_part")
    position = (F.col("_offset") + (F.col("_row") - F.col("_first")) + 1).cast("bigint")
    return (placed.withColumn("export_position", position)
                  .withColumns({c: format_dmy(c) for c in S.DMY_DATE_COLUMNS})
                  .select(*S.DETAIL_COLUMNS, "export_position"))
