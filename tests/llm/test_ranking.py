"""Ranked search against scores computed for every document in plain Python."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from clinicflow.llm import ranking
from clinicflow.llm.scratch import Scratch

DOCS = "doc_id long, text string, term string, segment long"
WORDS = [f"{a}{b}" for a in ("ka", "LO", "mí", "nu", "7", "漢") for b in ("ta", "so", "vi", "9", "")]
PARTS = [" ", "-", "\n", "_", ".", "\x7f"]


def _text(seed: int, n: int) -> str:
    chance = random.Random(seed)
    return "".join(chance.choices(WORDS, [1 / (i + 1) for i in range(len(WORDS))])[0]
                   + chance.choice(PARTS) for _ in range(n))


def _terms(text: str | None) -> list[str]:
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(ranking.TERM, lower)


def _expected(docs, queries, k):
    known = [(doc_id, Counter(_terms(text))) for doc_id, text in docs if doc_id is not None]
    known = [(doc_id, terms) for doc_id, terms in known if terms]
    n_docs, n_terms = len(known), sum(t.total() for _, t in known)
    held = Counter(term for _, terms in known for term in terms)
    out = {}
    for item, text in queries:
        scores = []
        for doc_id, terms in known:
            m = 100 - 50 + 50 * terms.total() * n_docs // n_terms
            scores.append((-sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1)))
                * (1_000_000_000 * terms[t] // (1000 * terms[t] + 20 * m))
                for t in set(_terms(text)) if t in terms), doc_id))
        best = sorted(x for x in scores if x[0] < 0)[:k]
        out |= {(item, rank): (doc_id, -score) for rank, (score, doc_id) in enumerate(best, 1)}
    return out


@pytest.mark.parametrize("segment, stretch, queries_at_once", [(1 << 20, 128, 200_000), (700, 4, 5)])
def test_search_equals_scoring_every_document(spark, monkeypatch, segment, stretch, queries_at_once):
    monkeypatch.setattr(ranking, "SEGMENT_TERMS", segment)
    monkeypatch.setattr(ranking, "STRETCH", stretch)
    monkeypatch.setattr(ranking, "QUERY_TERMS", queries_at_once)
    docs = [(i, _text(i, 1 + i % 90)) for i in range(300)]
    docs += [(500 + i, docs[7][1]) for i in range(60)]  # ties
    docs += [(700, None), (701, ""), (702, " - "), (703, _text(1, 20_000)), (None, "ka"), (704, "onlyhere")]
    queries = [(i, _text(1000 + i, 1 + 3 * i)) for i in range(12)]
    queries += [(20, None), (21, ""), (22, "unheard of"), (23, "ONLYHERE"), (24, WORDS[0])]
    path = Scratch(spark, "test").path("index")
    table = spark.createDataFrame([(*row, "clash", 1) for row in docs], DOCS).repartition(3)
    ranking.write_index(table, path)
    asked = spark.createDataFrame(queries + queries[:2], "item_id long, text string")
    got = ranking.search(spark.read.parquet(path), asked, 10).collect()
    assert {(r.item_id, r["rank"]): (r.doc_id, r.score) for r in got} == _expected(docs, queries, 10)
    assert len(got) == len(_expected(docs, queries, 10))


def test_empty_tables_give_no_answers(spark):
    nothing = spark.createDataFrame([], DOCS)
    some = spark.createDataFrame([(1, "ka ta")], "doc_id long, text string")
    for docs, queries in ((nothing, some), (some, nothing), (nothing, nothing)):
        path = Scratch(spark, "test").path("index")
        ranking.write_index(docs, path)
        asked = queries.withColumnRenamed("doc_id", "item_id")
        index = spark.read.schema(ranking.INDEX_SCHEMA).parquet(path)
        assert ranking.search(index, asked).collect() == []
