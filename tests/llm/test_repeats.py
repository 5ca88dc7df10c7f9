"""Removal of repeated passages against a dictionary of every window."""

from __future__ import annotations

import random
import re

import pytest

from clinicflow.llm import repeats

SCHEMA = "doc_id long, text string, spans string, bucket int"
WORDS = [f"{a}{b}" for a in ("ka", "Lo", "mí", "nu", "漢") for b in ("ta", "so", "vi", "du", "")]


def _text(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def _expected(docs):
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", text or "") for i, text in docs}
    first = {}
    for i in sorted(words):
        for at in range(len(words[i]) - 12):
            first.setdefault(tuple(words[i][at: at + 13]), i)
    out = {}
    for i, own in words.items():
        gone = set()
        for at in range(len(own) - 12):
            if first[tuple(own[at: at + 13])] < i:
                gone.update(range(at, at + 13))
        out[i] = len(own), len(gone), " ".join(w for at, w in enumerate(own) if at not in gone)
    return out


@pytest.fixture(scope="module")
def docs():
    passage, line = _text(1, 60), _text(2, 13)
    docs = [(i, f"{_text(10 + i, i % 40)} {passage}\t{_text(99 - i, 20)}") for i in range(40)]
    docs += [(100 + i, docs[i % 3][1]) for i in range(40)]                       # exact copies
    docs += [(200 + i, f"{line}\n" * (1 + i % 4) + _text(300 + i, 5)) for i in range(30)]
    docs += [(300, None), (301, ""), (302, " \t"), (303, _text(1, 12)), (304, _text(1, 13)),
             (305, "ka " * 500), (306, "ka " * 600), (307, "KA " * 30), (-5, _text(1, 30)),
             (308, "x" * 70_000 + " " + _text(9, 40)), (309, "x" * 70_000 + " " + _text(9, 40)),
             (310, f"{passage[:-1]}? {_text(7, 9000)}"), (311, _text(7, 9000).replace(" ", "\v\n"))]
    return docs


@pytest.mark.parametrize("full_bucket, chunk, shelf", [(1 << 15, 1 << 21, 1 << 17), (3, 500, 70)])
def test_kept_words_equal_a_search_of_every_window(spark, monkeypatch, docs, full_bucket, chunk, shelf):
    monkeypatch.setattr(repeats, "CHUNK_WORDS", chunk)
    monkeypatch.setattr(repeats, "SHELF", shelf)
    table = spark.createDataFrame([(*row, "clash", 1) for row in docs], SCHEMA).repartition(4)
    got = repeats.remove_repeats(table, full_bucket).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.text) for r in got} == _expected(docs)
    assert len(got) == len(docs)


def test_rows_without_an_id_or_with_the_same_one(spark):
    text, other = _text(1, 40), _text(2, 40)
    rows = [(None, text), (None, text), (5, text), (5, text), (5, other), (6, other), (7, text)]
    got = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.n_removed) for r in got) == [
        (0, 0), (0, 0), (5, 0), (5, 0), (5, 0), (6, 40), (7, 40)]
    assert repeats.remove_repeats(spark.createDataFrame([], SCHEMA)).collect() == []
