"""Text functions over Spark columns: title case, key normalization, truncation.

All of them are built-in Spark expressions, so they run inside the JVM and whole-stage
code generation; nothing here calls back into Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Characters that count as white space when service names are stripped: the Unicode
# White_Space set plus the four information separators U+001C..U+001F.
WHITE_SPACE_CLASS = (
    r"[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)
EDGE_SPACE_PATTERN = rf"^{WHITE_SPACE_CLASS}+|{WHITE_SPACE_CLASS}+$"

# Maximal runs of letters (any script) and of everything else.
WORD_RUNS_PATTERN = r"\p{L}+|\P{L}+"

# Text of ASCII letters and spaces only, where Spark's ``initcap`` gives the same result.
ASCII_WORDS_PATTERN = r"^[A-Za-z ]*$"

# Long text is cut to this many characters and marked.
TRUNCATE_LIMIT = 1000
TRUNCATE_MARKER = "...[TRUNCADO]"


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def title_case(c: Column | str) -> Column:
    """Upper-case the first letter of every run of letters and lower-case the rest.

    A word starts after any non-letter, so ``1RA VEZ`` becomes ``1Ra Vez`` and
    ``NO-ASISTE`` becomes ``No-Asiste``.  Nothing is trimmed; null stays null.
    Plain ASCII words, the common case, take the built-in ``initcap``; other text
    is split into letter runs.
    """
    col = _as_col(c)
    runs = F.regexp_extract_all(col, F.lit(WORD_RUNS_PATTERN), 0)
    titled = F.transform(
        runs,
        lambda w: F.when(
            w.rlike(r"^\p{L}"),
            F.concat(F.upper(F.substring(w, 1, 1)), F.lower(F.substring(w, 2, 1 << 30))),
        ).otherwise(w),
    )
    return F.when(col.rlike(ASCII_WORDS_PATTERN), F.initcap(col)).otherwise(
        F.array_join(titled, ""))


def strip_space(c: Column | str) -> Column:
    """Remove Unicode white space (tabs and no-break spaces too) at both ends."""
    return F.regexp_replace(_as_col(c), EDGE_SPACE_PATTERN, "")


def normalize_key(c: Column | str) -> Column:
    """The join key of a service name: lower case, edge white space removed."""
    return strip_space(F.lower(_as_col(c)))


def is_blank(c: Column | str) -> Column:
    """True for null and for text that is empty after stripping white space."""
    col = _as_col(c)
    return col.isNull() | (strip_space(col) == "")


def truncate_text(c: Column | str, limit: int = TRUNCATE_LIMIT,
                  marker: str = TRUNCATE_MARKER) -> Column:
    """Cut text longer than ``limit`` characters to its first ``limit`` plus ``marker``.

    Lengths count Unicode code points, so a character outside the basic plane is
    one character and is never split.
    """
    col = _as_col(c)
    return F.when(F.length(col) > limit,
                  F.concat(F.substring(col, 1, limit), F.lit(marker))).otherwise(col)


def truncate_strings(df: DataFrame, limit: int = TRUNCATE_LIMIT,
                     marker: str = TRUNCATE_MARKER) -> DataFrame:
    """Apply :func:`truncate_text` to every string column; other columns pass through."""
    return df.select([
        truncate_text(F.col(f.name), limit, marker).alias(f.name)
        if isinstance(f.dataType, T.StringType) else F.col(f.name)
        for f in df.schema.fields
    ])


def long_values(df: DataFrame, limit: int = TRUNCATE_LIMIT) -> Column:
    """How many of a row's text values :func:`truncate_strings` cuts."""
    text = [F.col(f.name) for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    return sum((F.coalesce((F.length(c) > limit).cast("long"), F.lit(0)) for c in text), F.lit(0))
