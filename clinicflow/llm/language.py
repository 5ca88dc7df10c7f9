"""Language identification by cross-parsing a text against samples of each language.

A suffix automaton holds every substring of a language's sample.  A text is read from left
to right in the longest phrases that the sample contains; the language that needs the fewest,
allowing for the size of its sample, is the text's own.  A text in none of the languages falls
into much shorter phrases than labelled documents outside the samples do.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinicflow.sources.workbooks import ship_package

#: Characters of sample per language, and at most from one document.
SAMPLE_CHARS, SAMPLE_DOCUMENT_CHARS = 60_000, 6_000
#: Sample documents considered per language.
SAMPLE_DOCUMENTS = 400
UNDETERMINED = "und"
#: Mean phrase length below which a text is in no known language: this share of the median of
#: labelled documents outside the sample, and at least so many characters.
PHRASE_SHARE, LEAST_PHRASE = 0.5, 1.5
#: Labelled documents per language that are measured for it.
MEASURED_DOCUMENTS = 40
#: Phrases by which a text may exceed that, so that a few rare words do not decide a short one.
SPARE_PHRASES = 2

#: Characters of a text parsed as one strip; strips are parsed side by side.
STRIP = 256

SPACE, UNKNOWN, PAD = 0, 1, 2


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(i).isalpha() for i in range(sys.maxunicode + 1)), bool)


def _points(text: str) -> np.ndarray:
    return np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), "<u4")


class Alphabet:
    """Small codes for the letters of the samples; anything but a letter is a space."""

    def __init__(self, samples: list[str]):
        used = np.unique(np.concatenate([_points(x) for x in samples]))
        self.used = used[_letters()[used]]
        self.size = len(self.used) + 3

    @lru_cache(maxsize=1)
    def table(self) -> np.ndarray:
        table = np.where(_letters(), UNKNOWN, SPACE).astype(np.int32)
        table[self.used] = np.arange(3, self.size)
        return table

    def encode(self, text: str) -> np.ndarray:
        codes = self.table()[_points(text)]
        keep = codes != SPACE
        keep[1:] |= codes[:-1] != SPACE
        return codes[keep]


def suffix_automaton(codes: list[int]) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that reads all substrings; state 0 is the start."""
    moves, links, sizes, last = [{}], [-1], [0], 0
    for code in codes:
        new, at = len(moves), last
        moves.append({})
        links.append(0)
        sizes.append(sizes[last] + 1)
        while at >= 0 and code not in moves[at]:
            moves[at][code] = new
            at = links[at]
        if at >= 0:
            target = moves[at][code]
            if sizes[target] != sizes[at] + 1:
                copy = len(moves)
                moves.append(dict(moves[target]))
                links.append(links[target])
                sizes.append(sizes[at] + 1)
                links[target] = copy
                while at >= 0 and moves[at].get(code) == target:
                    moves[at][code] = copy
                    at = links[at]
                target = copy
            links[new] = target
        last = new
    return moves


class Parser:
    """Counts the longest phrases of a sample that make up a text.

    The automaton is one flat table.  Where a state has no move for a code, the phrase ends:
    the entry then holds the complement of the state that the code begins a new phrase with.
    """

    def __init__(self, sample: np.ndarray, size: int):
        moves = suffix_automaton(sample.tolist())
        start = np.zeros(size, np.int32)
        for code, state in moves[0].items():
            start[code] = state * size
        self.table = np.tile(~start, (len(moves), 1))
        for state, out in enumerate(moves):
            self.table[state, list(out)] = np.array(list(out.values()), np.int32) * size
        self.table[:, PAD] = np.arange(len(moves)) * size
        self.table = self.table.reshape(-1)
        self.weight = math.log(max(2, len(sample)))

    def phrases(self, strips: np.ndarray) -> np.ndarray:
        """Phrases in each column of codes."""
        state, ended = np.zeros(strips.shape[1], np.int32), np.ones(strips.shape[1], np.int32)
        for codes in strips:
            state = self.table[state + codes]
            new = state >> 31
            ended -= new
            state ^= new
        return ended


class LanguageModel:
    def __init__(self, samples: dict[str, str], others: dict[str, list[str]]):
        self.languages = sorted(samples)
        self.alphabet = Alphabet([samples[x] for x in self.languages])
        self.parsers = [Parser(self.alphabet.encode(samples[x]), self.alphabet.size)
                        for x in self.languages]
        self.least = dict.fromkeys(self.languages, LEAST_PHRASE)
        for lang, texts in others.items():
            lengths = [length for _, _, length, _ in self.predict(texts) if length]
            if lengths:
                self.least[lang] = max(LEAST_PHRASE, PHRASE_SHARE * float(np.median(lengths)))

    def predict(self, texts: list[str | None]) -> list[tuple[str, float, float, bool]]:
        """(language, lead over the runner-up from 0 to 1, mean phrase length, whether the text is
        in that language at all) of each text.

        A text without letters, or null, is undetermined, with 0 for both numbers.
        """
        codes = [self.alphabet.encode(x or "") for x in texts]
        worded = [bool(len(x)) and bool(x.max() > SPACE) for x in codes]
        strips = [-(-len(x) // STRIP) for x in codes]
        flat = np.full(sum(strips) * STRIP, PAD, np.int32)
        firsts = np.cumsum([0, *strips])
        for own, first in zip(codes, firsts):
            flat[first * STRIP: first * STRIP + len(own)] = own
        columns = np.ascontiguousarray(flat.reshape(-1, STRIP).T)
        sums = np.array([np.concatenate([[0], np.cumsum(p.phrases(columns))])
                         for p in self.parsers])
        phrases = (sums[:, firsts[1:]] - sums[:, firsts[:-1]]).T
        costs = phrases * np.array([p.weight for p in self.parsers])
        out = []
        for own, cost, count, any_letter in zip(codes, costs, phrases, worded):
            if not any_letter:
                out.append((UNDETERMINED, 0.0, 0.0, False))
                continue
            order = np.argsort(cost, kind="stable")
            lead = 1 - cost[order[0]] / cost[order[1]] if len(order) > 1 else 1.0
            lang, n = self.languages[order[0]], count[order[0]]
            known = (n - SPARE_PHRASES) * self.least[lang] <= len(own)
            out.append((lang, float(lead), len(own) / n, bool(known)))
        return out


def sample_languages(labelled: DataFrame) -> tuple[dict[str, str], dict[str, list[str]]]:
    """A bounded sample of ``labelled(text, lang)`` per language, as one text each, and some
    documents outside the sample, if there are any.

    Documents are taken in the order of a hash of their text, and copies count once.  Where a
    language has too few short documents, the middle parts of longer ones follow.
    """
    size, most = F.length("text"), SAMPLE_DOCUMENT_CHARS
    part = F.when(size <= most, F.col("text")).otherwise(
        F.substring("text", ((size - most) / 2).cast("int") + 1, F.lit(most)))
    rows = labelled.where((size > 0) & F.col("lang").isNotNull()).select(
        "lang", F.xxhash64("text").alias("mark"), (size > most).alias("long"),
        F.least(size, F.lit(most)).alias("size"), part.alias("text"))
    first = F.row_number().over(Window.partitionBy("lang").orderBy("long", "mark"))
    marked = rows.select("lang", "mark", "long", "size").distinct()
    picks = marked.withColumn("place", first).where(F.col("place") <= SAMPLE_DOCUMENTS).collect()
    marks, taken, outside = set(), {}, {}
    for row in sorted(picks, key=lambda r: (r["lang"], r["place"])):
        if taken.get(row["lang"], 0) < SAMPLE_CHARS:
            marks.add((row["lang"], row["mark"]))
            taken[row["lang"]] = taken.get(row["lang"], 0) + row["size"]
        elif len(outside.setdefault(row["lang"], set())) < MEASURED_DOCUMENTS:
            outside[row["lang"]].add(row["mark"])
    wanted = F.col("mark").isin([mark for _, mark in marks] + [
        mark for own in outside.values() for mark in own])
    texts = {(r["lang"], r["text"], r["mark"])
             for r in rows.where(wanted).select("lang", "mark", "text").distinct().collect()}
    samples: dict[str, list[str]] = {}
    others: dict[str, list[str]] = {}
    for lang, text, mark in sorted(texts):
        if (lang, mark) in marks:
            samples.setdefault(lang, []).append(text)
        elif mark in outside.get(lang, ()):
            others.setdefault(lang, []).append(text)
    return {lang: "\n".join(own) for lang, own in samples.items()}, others


def identify_languages(docs: DataFrame, labelled: DataFrame, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of every row of ``docs`` with its language.

    Adds ``lang_pred``, ``score``, ``phrase_length`` and ``lang_known`` (the text is in a labelled
    language, not just nearest to it), in place of columns of these names.  Only
    ``text`` decides.  ``lang_pred`` is a language of ``labelled(text, lang)``, or ``und`` for a text
    that is null or has no letter, or if nothing is labelled.  Repeated rows get equal results.
    """
    spark = docs.sparkSession
    ship_package(spark)
    samples, others = sample_languages(labelled)
    model = spark.sparkContext.broadcast(LanguageModel(samples, others) if samples else None)
    added = ["lang_pred", "score", "phrase_length", "lang_known"]
    keep = [c for c in keep if c not in added]

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                texts = part.column(0).to_pylist()
                found = (model.value.predict(texts) if model.value
                         else [(UNDETERMINED, 0.0, 0.0, False)] * len(texts))
                yield pa.record_batch([*part.columns[1:], *map(pa.array, zip(*found))],
                                      names=keep + added)

    schema = docs.select(*keep).schema
    for name, kind in zip(added, ("string", "double", "double", "boolean")):
        schema = schema.add(name, kind)
    return docs.select(F.col("text").alias("read"), *keep).mapInArrow(predict, schema)
