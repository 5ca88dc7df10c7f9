"""Vector codes against measuring the distance to every codebook entry."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np

from clinicflow.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, error int, codes string"


def _expected(rows, entries=16, rounds=6):
    """Codes, errors and codebooks of whole-number vectors in order of id."""
    parts = [[tuple(row[at: at + 2]) for row in rows] for at in range(0, 16, 2)]
    codes, errors, books = [], [0] * len(rows), []
    for own in parts:
        book = own[:entries]

        def nearest():
            far = [[sum((a - b) ** 2 for a, b in zip(x, e)) for e in book] for x in own]
            return [(row.index(min(row)), min(row)) for row in far]

        for _ in range(rounds):
            groups = {}
            for x, (number, _) in zip(own, nearest()):
                groups.setdefault(number, []).append(x)
            book = [tuple(sum(x) // len(groups[i]) for x in zip(*groups[i])) if i in groups else e
                    for i, e in enumerate(book)]
        found = nearest()
        codes.append([x[0] for x in found])
        errors = [a + b[1] for a, b in zip(errors, found)]
        books.append(book)
    return [bytes(x) for x in zip(*codes)], errors, books


def test_codes_equal_measuring_every_entry(spark):
    chance = random.Random(5)
    vectors = [[chance.gauss(0, 0.01) for _ in range(16)] for _ in range(200)]
    vectors += [vectors[3]] * 30 + [[0.0] * 16, [-0.5] * 16]
    rows = [(i, v, None if i % 7 == 0 else i % 3, 1, "clash") for i, v in enumerate(vectors)]
    dropped = [(900, None, 1), (901, [1.0] * 15 + [None], 1), (902, [math.nan] * 16, 1),
               (903, [math.inf] + [0.0] * 15, None)]
    table = spark.createDataFrame(rows + [(*x, 1, "clash") for x in dropped], SCHEMA).repartition(3)
    codes, books = vector_codes.compress_vectors(table)
    got = sorted(codes.collect(), key=lambda r: r.vec_id)
    whole = [[math.floor(4096 * float(np.float32(x))) for x in v] for v in vectors]
    want, errors, entries = _expected(whole)
    assert [bytes(r.codes) for r in got] == want and [r.error for r in got] == errors
    assert books.tolist() == [[list(e) for e in book] for book in entries]
    totals = Counter()
    for row, error in zip(rows, errors):
        totals[row[2]] += error
    assert [r.label_error for r in got] == [totals[row[2]] for row in rows]
    restored = vector_codes.decode_vectors([bytes(r.codes) for r in got], books)
    assert ((restored - np.array(whole)) ** 2).sum(axis=1).tolist() == errors


def test_candidates_hold_the_nearest_entry_and_few_others():
    chance = np.random.default_rng(1)
    book = vector_codes.Codebook(chance.integers(-500, 500, (64, 4)))
    rows = chance.integers(-600, 600, (2000, 4))
    far = ((rows[:, None] - book.entries) ** 2).sum(axis=2)
    best, least = book.nearest(rows)
    assert (best == far.argmin(axis=1)).all() and (least == far.min(axis=1)).all()
    assert np.bitwise_count(book.candidates(rows)).mean() < 40


def test_few_short_and_no_vectors(spark):
    few = spark.createDataFrame([(1, [0.5], 1), (2, [], 1), (2, [0.5, 0.25] * 5, 1), (None, [0.5], 1)],
                                "vec_id long, embedding array<double>, label int")
    codes, books = vector_codes.compress_vectors(few)
    assert books.shape == (8, 4, 2) and {r.error for r in codes.collect()} == {0}
    assert vector_codes.compress_vectors(few.where("vec_id > 9"))[0].collect() == []
