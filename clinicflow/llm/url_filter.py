"""URL filtering by allow and block rules and by a list of blocked addresses.

Rules and listed addresses become keys of host and path.  A blocked Bloom filter over all
keys passes the few addresses that may match on to a hash join with the keys themselves,
which removes the filter's false positives.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of the filter per key, and 64-bit words in a block.  A key sets one bit in each word.
BITS_PER_KEY, WORDS = 16, 4
#: Filter blocks that are sent to every task; a larger filter is joined by shuffle.
BROADCAST_BLOCKS = 1 << 20


@dataclass(frozen=True)
class Rule:
    """Allow or block a host with its subdomains, below a path."""

    verdict: str
    host: str
    path: str

    def __str__(self) -> str:
        return self.host + self.path


def host_and_path(url: str = "url") -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of an address; both empty for null or without ``://``."""
    text = F.coalesce(url, F.lit(""))
    host, path = (F.regexp_extract(text, r"(?s)^.*?://([^/?#]*)([^?#]*)", i) for i in (1, 2))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def canonical(host: Column, path: Column) -> Column:
    """One key for the spellings of an address: without ``www.``, page suffix or last slash."""
    return F.concat(F.lit("="), F.regexp_replace(host, r"^www\.", ""),
                    F.regexp_replace(path, r"(\.html?|/)$", ""))


def _rule_keys(rules: list[Rule]) -> Column:
    """The keys under which any of the rules could fit an address: the last labels of its host
    with the first characters of its path, for every such shape among the rules."""
    shapes = sorted({(r.host.count(".") + 1, len(r.path)) for r in rules})
    labels = F.size(F.split("host", r"\."))
    return F.filter(F.array(*[
        F.when((labels >= n) & (F.length("path") >= chars),
               F.concat(F.substring_index("host", ".", -n), F.substring("path", 1, chars)))
        for n, chars in shapes]), lambda key: key.isNotNull())


def _in_filter(keys: DataFrame, blocks: int) -> DataFrame:
    """Add a key's block and, for each word of the block, the key's bit."""
    bits = F.xxhash64("key", F.lit("bits"))
    return keys.withColumns({"block": F.pmod(F.xxhash64("key"), F.lit(blocks))} | {
        f"bit{i}": F.call_function("shiftleft", F.lit(1).cast("bigint"),
                                   F.shiftright(bits, 6 * i).bitwiseAND(63).cast("int"))
        for i in range(WORDS)})


def judge_urls(pages: DataFrame, rules: list[Rule], listed: DataFrame,
               default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to ``pages(url, ...)``.

    The longest rule that fits decides; of two equal rules, a blocking one does.  Without one, an address whose canonical key is in
    ``listed(key)`` is blocked, and any other gets ``default``.  A null or malformed address has
    an empty host and path, which no rule fits.  Repeated rows are each judged, and columns of
    ``pages`` other than the four added ones are kept.
    """
    spark = pages.sparkSession
    host, path = host_and_path()
    urls = pages.select("url").where("url is not null").distinct().select(
        "url", host.alias("host"), path.alias("path")).where("host <> ''")
    keys = urls.select("url", F.explode(F.concat(
        _rule_keys(rules), F.array(canonical(F.col("host"), F.col("path"))))).alias("key"))

    policy = spark.createDataFrame(
        [(str(r), str(r), r.verdict) for r in rules] or [], "key string, rule string, verdict string")
    entries = policy.union(listed.select("key").where("key is not null").distinct().select(
        "key", F.lit(None).cast("string"), F.lit("block")))
    n = entries.count()
    blocks = 1 + n * BITS_PER_KEY // (64 * WORDS)
    words = _in_filter(entries, blocks).groupBy("block").agg(
        *[F.bit_or(f"bit{i}").alias(f"word{i}") for i in range(WORDS)])
    if blocks <= BROADCAST_BLOCKS:
        words = F.broadcast(words)
    hit = F.expr(" and ".join(f"word{i} & bit{i} <> 0" for i in range(WORDS)))
    possible = _in_filter(keys, blocks).join(words, "block").where(hit)
    found = possible.select("url", "key").join(entries, "key")
    best = found.groupBy("url").agg(F.max(F.struct(
        F.coalesce(F.length("rule"), F.lit(-1)).alias("size"), "rule", "verdict")).alias("best"))
    best = best.select("url", "best.rule", "best.verdict")
    kept = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    return pages.select(*kept).join(best, "url", "left").select(
        *kept, host.alias("host"), path.alias("path"), "rule",
        F.coalesce("verdict", F.lit(default)).alias("verdict"))
