"""Secrets in texts, told from copied examples by how many owners use the same value.

Patterns find assigned passwords and tokens, access keys, long hexadecimal strings and keys
with a service's prefix.  Across the corpus, each value's distinct owners and repositories are
counted: an example from a manual turns up with many owners, a credential in use with few, or
nearly always with the same one.  Neither depends on how often a value is repeated, so it is judged
alike in a small corpus and a large one.  An assigned value that reads like an ordinary word
("the secret: patience") is listed, but never taken for a credential in use.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinicflow.llm.scratch import Scratch

ASSIGNMENT = (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
              r"([A-Za-z0-9+/_.=-]+)")
#: Kinds of secrets in order, with their patterns.  The last kind counts only where it is
#: not a copied example.
PATTERNS = {
    "assign": ASSIGNMENT,
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"[0-9a-f]{24,}",
    "service": r"(?:gh[opsu]_|glpat-|xox[abp]-|[rs]k_live_|AIza)[A-Za-z0-9_-]{16,}",
}
ALWAYS = ("assign", "access", "hex")
#: Shortest assigned value.
ASSIGNED_CHARS = 6
#: What an assigned value needs to look like a credential: a digit, letters of changing case, or length.
CREDENTIAL = r"[0-9]|[a-z][A-Z].*[a-z][A-Z]|.{20}"
#: Distinct owners from which a value is a copied example, unless one owner has this share of the
#: repositories that hold it.
EXAMPLE_OWNERS, OWN_SHARE = 3, 0.9
MASK = "[secret]"

_SPAN = "struct<start:bigint,rank:int,end:bigint,value:binary>"


def _spans(text: Column, kind: str) -> Column:
    """Spans of one kind's matches: the text between matches gives their places."""
    pattern, rank = PATTERNS[kind], list(PATTERNS).index(kind)
    between = F.split(text, pattern, -1)
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    secret = (lambda m: F.regexp_extract(m, pattern, 2)) if kind == "assign" else (lambda m: m)

    def step(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["between"])
        end = start + F.length(pair["match"])
        value = F.unhex(F.md5(secret(pair["match"]).cast("binary")))  # null: an ordinary word
        if kind == "assign":
            value = F.when(secret(pair["match"]).rlike(CREDENTIAL), value)
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"),
                        value.alias("value"))
        good = F.length(secret(pair["match"])) >= (ASSIGNED_CHARS if kind == "assign" else 1)
        return F.struct(end.alias("at"), F.when(good, F.concat(state["spans"], F.array(span)))
                        .otherwise(state["spans"]).alias("spans"))

    pairs = F.arrays_zip(F.slice(between, 1, F.size(between) - 1).alias("between"),
                         matches.alias("match"))
    none = F.array().cast(f"array<{_SPAN}>")
    first = F.struct(F.lit(0).cast("bigint").alias("at"), none.alias("spans"))
    found = F.aggregate(pairs, first, step, lambda state: state["spans"])
    return F.when(text.rlike(pattern), found).otherwise(none)


def _listed(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    kinds = F.array(*[F.lit(x) for x in PATTERNS])
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(kinds, s["rank"]), s["start"].cast("string"), s["end"].cast("string"))))


def find_secrets(docs: DataFrame, owner: str = "source", repository: str = "doc_id") -> DataFrame:
    """One row per document with the spans of its secrets.

    Returns ``doc_id``; ``base`` (spans of the three kinds that always count) and ``spans``
    (with service keys that are not copied examples), both sorted, as arrays of structs;
    and ``live``, the spans whose value looks like a credential and is no copied example.  Offsets are
    code points.  A null text is empty; a null owner or repository is one of its own; repeated
    rows are each returned.
    """
    scratch = Scratch(docs.sparkSession, "secrets")
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", F.col(owner).alias("owner"), F.col(repository).alias("repository"),
                       F.array_sort(F.concat(*[_spans(text, k) for k in PATTERNS])).alias("found"))
    rows = scratch.keep(rows.withColumn("row", F.monotonically_increasing_id()), "rows")
    spans = rows.select("row", "owner", "repository", F.explode("found").alias("span"))
    uses = spans.select(F.col("span.value").alias("value"), "owner", "repository").where(
        "value is not null")
    owners = uses.distinct().groupBy("value", "owner").agg(F.count("*").alias("n")).groupBy(
        "value").agg(F.count("*").alias("owners"), F.sum("n").alias("repositories"),
                     F.max("n").alias("of_one_owner"))
    live = spans.select("row", "span", F.col("span.value").alias("value")).join(
        owners.where((F.col("owners") < EXAMPLE_OWNERS) | (
            F.col("of_one_owner") >= OWN_SHARE * F.col("repositories"))), "value").groupBy("row").agg(
        F.array_sort(F.collect_list("span")).alias("live"))
    with_any = rows.where(F.size("found") > 0).join(live, "row", "left")
    without = rows.where(F.size("found") == 0).withColumn(
        "live", F.array().cast(f"array<{_SPAN}>"))
    base = F.filter("found", lambda s: s["rank"] < len(ALWAYS))
    live = F.coalesce("live", F.array().cast(f"array<{_SPAN}>"))
    every = F.filter("found", lambda s: (s["rank"] < len(ALWAYS)) | F.array_contains(live, s))
    return with_any.select("doc_id", "found", "live").union(
        without.select("doc_id", "found", "live")).select(
        "doc_id", base.alias("base"), every.alias("spans"), live.alias("live"))


def span_report(found: DataFrame) -> DataFrame:
    """Counts per kind, a digest of the spans that always count, and all spans as text."""
    counts = [F.expr(f"bigint(size(filter(base, s -> s.rank = {rank})))").alias(f"n_{kind}")
              for rank, kind in enumerate(ALWAYS)]
    return found.select("doc_id", *counts, F.sha2(_listed(F.col("base")), 256).alias("base_sha256"),
                        _listed(F.col("spans")).alias("spans"),
                        F.size("live").cast("bigint").alias("n_live"))


def mask_live_secrets(docs: DataFrame) -> DataFrame:
    """The documents with every live-looking secret replaced by a mark.

    Copied examples stay, and so do documents and all their columns; ``n_chars``, if there,
    is counted anew.  Rows that repeat an id and differ in text are masked by their own text.
    """
    key = F.xxhash64("text")
    keyed = docs.select("text", F.struct("doc_id", key.alias("text")).alias("doc_id"), "source")
    live = find_secrets(keyed).where(F.size("live") > 0).select(
        F.col("doc_id").alias("masked_row"), F.col("live").alias("masked_spans"))
    live = live.dropDuplicates(["masked_row"])
    same = F.struct(docs["doc_id"], F.xxhash64(docs["text"]).alias("text")).eqNullSafe(
        F.col("masked_row"))

    def step(state: Column, span: Column) -> Column:
        before = F.substring(F.col("text"), (state["at"] + 1).cast("int"),
                             (span["start"] - state["at"]).cast("int"))
        new = F.concat(state["out"], before, F.lit(MASK))
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"),
                        F.when(span["start"] < state["at"], state["out"]).otherwise(new)
                        .alias("out"))

    first = F.struct(F.lit(0).cast("bigint").alias("at"), F.lit("").alias("out"))
    masked = F.aggregate("masked_spans", first, step, lambda s: F.concat(
        s["out"], F.substring(F.col("text"), (s["at"] + 1).cast("int"), F.length("text"))))
    text = F.when(F.col("masked_spans").isNull(), F.col("text")).otherwise(masked)
    out = docs.join(live, same, "left").withColumn("text", text)
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        out = out.withColumn("n_chars", F.when(F.col("masked_spans").isNull(), F.col("n_chars"))
                             .otherwise(F.length("text").cast(kind)))
    return out.select(*docs.columns)
