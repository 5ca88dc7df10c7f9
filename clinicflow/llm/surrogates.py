"""Personal data replaced by made-up values of the same kind, script and format.

Each distinct value gets one keyed replacement across the corpus, so texts stay coherent and
two people stay two people.  A name is known by a title before it, and is then replaced wherever
the document mentions it; single initials stay.  Digits become digits, vowels vowels and
consonants consonants of the same case and script; letters of alphabets not listed here become Latin ones.
Titles and the last letters of names stay,
and with them gender.  Addresses move to a reserved domain and card numbers keep a valid check
digit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinicflow.llm.scratch import Scratch

#: Titles before a personal name, in the corpus languages.
TITLES = ("Mr|Mrs|Ms|Miss|Dr|Prof|Herr|Frau|Monsieur|Madame|Mme|Señor|Señora|Sr|Sra|Don|Doña|"
          "г-н|г-жа")
_IP = r"(?<![0-9.])(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?!\.?[0-9])"
_CARD = (r"(?<![0-9+])(?:[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3}"
         r"|[0-9]{4}[ -][0-9]{6}[ -][0-9]{5})(?![0-9])")
_SSN = r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"
_LOCAL_PHONE = r"\(?[0-9]{3}\)?[ .-][0-9]{3}[.-][0-9]{4}(?![0-9])"
#: Kinds of personal data with their patterns, tried in this order at each place.  The digits of
#: an international phone number stand in groups of any size, and end where another value begins.
PATTERNS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+",
    "ip": _IP,
    "card": _CARD,
    "ssn": _SSN,
    "phone": (r"(?<![0-9A-Za-z+])(?:\+[0-9]{1,3}(?:[ .-]?\([0-9]{1,4}\))?"
              r"(?:(?:[ .-]?[0-9]{2,4}){2}|(?:[ .-]?[0-9]){6})"
              rf"(?:(?:[ .-](?!{_IP}|{_CARD}|{_SSN}|{_LOCAL_PHONE}))?[0-9]){{0,12}}(?![0-9])"
              rf"|{_LOCAL_PHONE})"),
}
PATTERN = "|".join(PATTERNS.values())

_START, _END = r"(?<![\p{L}\p{M}])", r"(?![\p{L}\p{M}])"
_WORD = r"\p{Lu}[\p{L}\p{M}]*+"
_PARTICLES = r"(?:(?:de(?: l[ao]s?)?|del|d[iau]|v[ao]n(?: de[nr])?|zu|bin|ibn)\h+)?"
_NAME = rf"{_PARTICLES}(?:\p{{Lu}}\.|{_WORD}(?:[-'’]{_WORD})*+)"
#: Titles, and the run of capitalised words after them up to the next title: given names,
#: initials, hyphenated and double names.
TITLED = (rf"{_START}(?:(?:{TITLES})\.?\h+)+"
          rf"({_NAME}(?:\h+(?!(?:{TITLES}){_END}){_NAME})*+)")

#: Characters that replace each other.
_CLASSES = ["0123456789", "aeiou", "bcdfghjklmnpqrstvwxyz", "AEIOU", "BCDFGHJKLMNPQRSTVWXYZ",
            "áéíóúàèìòùâêîôûäëïöü", "ÁÉÍÓÚÀÈÌÒÙÂÊÎÔÛÄËÏÖÜ", "аеиоуыэюя", "бвгджзклмнпрстфхцчшщ",
            "АЕИОУЭЮЯ", "БВГДЖЗКЛМНПРСТФХЦЧШЩ", "αεηιουω", "βγδζθκλμνξπρστφχψ", "ΑΕΗΙΟΥΩ",
            "ΒΓΔΖΘΚΛΜΝΞΠΡΣΤΦΧΨ", "άέήίόύώ", "ΆΈΉΊΌΎΏ", "ñçßčćđğłńřşśšźżž", "ÑÇČĆĐĞŁŃŘŞŚŠŹŻŽ",
            "ãåæøõőœűůąęě", "ÃÅÆØÕŐŒŰŮĄĘĚ"]
#: What replaces capital and other letters of any other alphabet.
_ANY_LETTER = {r"\p{Lu}": "ABCDEFGHIJKLMNOPQRSTUVWXYZ", r"\p{L}": "abcdefghijklmnopqrstuvwxyz"}


def _names(text: Column) -> Column:
    """The words of the names that follow a title in a text, joined as alternatives."""
    runs = F.array_join(F.regexp_extract_all(text, F.lit(TITLED), F.lit(1)), " ")
    words = F.regexp_extract_all(runs, F.lit(rf"{_START}\p{{Lu}}[\p{{L}}\p{{M}}]++"), F.lit(0))
    return F.array_join(F.array_distinct(words), "|")


def _pattern(names: Column) -> Column:
    """The pattern of all personal data in a text with these names."""
    return F.when(names == "", PATTERN).otherwise(
        F.concat(F.lit(f"{PATTERN}|{_START}(?:"), names, F.lit(f"){_END}")))


def _kind(value: str) -> Column:
    kind = F.lit("name")
    for name, pattern in reversed(PATTERNS.items()):
        kind = F.when(F.col(value).rlike(f"^(?:{pattern})$"), name).otherwise(kind)
    return kind


def _drawn(value: Column, digest: Column, fixed: Column, end: Column) -> Column:
    """The value with each character between two places swapped within its class."""
    def swap(char: Column, at: Column) -> Column:
        byte = F.conv(F.substring(digest, at % 64 * 2 + 1, F.lit(2)), 16, 10).cast("int")

        def draw(own: str) -> Column:
            return F.substring(F.lit(own), byte % len(own) + 1, F.lit(1))

        capital, other = _ANY_LETTER.items()
        new = F.when(char.rlike(capital[0]), draw(capital[1])).when(
            char.rlike(other[0]), draw(other[1])).otherwise(char)
        for own in _CLASSES:
            new = F.when(F.instr(F.lit(own), char) > 0, draw(own)).otherwise(new)
        return F.when((at >= fixed) & (at < end), new).otherwise(char)

    return F.array_join(F.transform(F.split(value, ""), swap), "")


def _with_check_digit(number: Column) -> Column:
    """The card number with its last digit set so that the Luhn sum ends in 0."""
    digits = F.reverse(F.split(F.regexp_replace(number, "[^0-9]", ""), ""))
    doubled = F.transform(F.slice(digits, 2, 99), lambda d, i: F.when(
        i % 2 == 0, 2 * d.cast("int") - F.when(d > "4", 9).otherwise(0)).otherwise(d.cast("int")))
    total = F.aggregate(doubled, F.lit(0), lambda a, d: a + d)
    return F.concat(F.regexp_replace(number, "[0-9]$", ""), ((10 - total % 10) % 10).cast("string"))


def _surrogate(key: str) -> Column:
    """The replacement of ``value`` of this ``kind`` in this ``draw``."""
    value, size = F.col("value"), F.length("value")
    digest = F.sha2(F.concat_ws("|", F.lit(key), "draw", "kind", "value"), 512)
    local = F.substring_index(value, "@", 1)
    host = F.substring_index(F.substring_index(value, "@", -1), ".", 1)
    first, every = F.lit(0), size
    octets = F.array_join(F.transform(F.sequence(F.lit(0), F.lit(3)), lambda i: (F.conv(
        F.substring(digest, i * 4 + 1, F.lit(4)), 16, 10).cast("int") % 254 + 1).cast("string")),
        ".")
    code = F.length(F.regexp_extract(value, r"^\+[0-9]{1,3}", 0))
    longer = F.translate(F.substring(digest, F.lit(1), F.greatest(F.col("draw") - 2, F.lit(0))),
                         "0123456789", "ghijklmnop")
    name = F.concat(_drawn(value, digest, first, size - 1), longer)
    return (F.when(F.col("kind") == "email", F.concat(
                _drawn(local, digest, first, every), F.lit("@"),
                _drawn(host, F.sha2(digest, 512), first, every), F.lit(".example.com")))
            .when(F.col("kind") == "ip", octets)
            .when(F.col("kind") == "card", _with_check_digit(_drawn(value, digest, first, every)))
            .when(F.col("kind") == "phone", _drawn(value, digest, code, every))
            .when(F.col("kind") == "ssn", _drawn(value, digest, first, every))
            .otherwise(name))


def surrogate_table(values: DataFrame, key: str, scratch: Scratch) -> DataFrame:
    """``(value, kind, surrogate)``: no two values share a surrogate, none is a real value, and no
    name is part of its own surrogate.

    Values whose draw collides are drawn again until none does.
    """
    rows = values.select("value").distinct().withColumns({"kind": _kind("value"), "draw": F.lit(0)})
    rows, step = scratch.keep(rows.withColumn("surrogate", _surrogate(key)), "draw-0"), 0
    while True:
        real = rows.select(F.col("value").alias("surrogate"), F.lit(True).alias("real"))
        place = F.row_number().over(Window.partitionBy("surrogate").orderBy("draw", "value"))
        judged = rows.join(real, "surrogate", "left").withColumn(
            "again", F.col("real").isNotNull() | (place > 1)
            | (F.col("kind") == "name") & F.col("surrogate").contains(F.col("value")))
        if judged.where("again").isEmpty():
            return rows.select("value", "kind", "surrogate")
        step += 1
        drawn = judged.where("again").withColumn("draw", F.col("draw") + 1).withColumn(
            "surrogate", _surrogate(key))
        names = ["value", "kind", "draw", "surrogate"]
        rows = scratch.keep(judged.where("not again").select(*names).union(drawn.select(*names)),
                            f"draw-{step}")


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """The documents with personal data in ``text`` replaced, and ``n_replaced`` added.

    All rows and columns stay; a null text stays null.  Equal values get equal surrogates in all
    documents of the run, and the same ones in a later run with the same key unless they
    collide with other values there.
    """
    scratch = Scratch(docs.sparkSession, "surrogates")
    cheap = (F.col("text").contains("@") | F.col("text").rlike(r"[0-9]{3}|[0-9]\.[0-9]|\+[0-9]")
             | F.col("text").rlike(TITLED))  # spares most texts the full pattern
    found = docs.where(cheap).select("text", _names(F.col("text")).alias("names")).select(
        F.xxhash64("text").alias("mark"), F.md5("text").alias("digest"), "names",
        F.regexp_extract_all("text", _pattern(F.col("names")), F.lit(0)).alias("values"))
    found = scratch.keep(found, "found").where(F.size("values") > 0)
    table = surrogate_table(found.select(F.explode("values").alias("value")), key, scratch)

    texts = found.dropDuplicates(["mark", "digest"])
    mentions = texts.select("mark", "digest", "names",
                            F.posexplode("values").alias("place", "value"))
    placed = mentions.join(table, "value").groupBy("mark", "digest", "names").agg(
        F.array_sort(F.collect_list(F.struct("place", "surrogate"))).alias("new"))
    free = "_"
    while any(c.startswith(free) for c in docs.columns):  # no column of the documents is hidden
        free += "_"
    mark, digest, names, new = (free + c for c in ("mark", "digest", "names", "new"))
    placed = placed.select(F.col("mark").alias(mark), F.col("digest").alias(digest),
                           F.col("names").alias(names), F.col("new.surrogate").alias(new))
    # Written first, so that the join below can split a text with very many copies.
    placed = scratch.keep(placed, "placed").hint("merge")
    same = (F.xxhash64("text") == F.col(mark)) & (F.md5("text") == F.col(digest))
    parts = F.arrays_zip(F.split("text", _pattern(F.col(names)), -1).alias("between"),
                         F.col(new).alias("new"))
    text = F.array_join(F.transform(parts, lambda p: F.concat(
        p["between"], F.coalesce(p["new"], F.lit("")))), "")
    kept = [c for c in docs.columns if c != "n_replaced"]
    return docs.select(*kept).join(placed, same, "left").withColumn(
        "n_replaced", F.when(F.col(new).isNull(), 0).otherwise(F.size(new))).withColumn(
        "text", F.when(F.col(new).isNull(), F.col("text")).otherwise(text)).select(
        *kept, "n_replaced")
