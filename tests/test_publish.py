"""Publishing by period: reruns replace periods, and periods that vanish are cleared."""

from __future__ import annotations

from clinicflow.session import run_folder
from clinicflow.sources.publish import publish_by_period, published_schema, read_published


def _rows(spark, rows):
    return spark.createDataFrame(rows, "n int, feed string, period string")


def test_periods_are_replaced_and_vanished_ones_cleared(spark):
    path, cols = run_folder(spark, "publish-test"), ["feed", "period"]

    def publish(rows, **options):
        df = _rows(spark, rows)
        publish_by_period(df, path, cols, **options)
        return sorted(map(tuple, read_published(spark, path, published_schema(df, cols)).collect()),
                      key=str)

    first = [(1, "a: b/c", "202501"), (2, "a: b/c", "202502"), (3, "d", None)]
    assert publish(first) == sorted(first, key=str)
    # without coverage other periods stay
    assert publish([(4, "d", "202503")]) == sorted([*first, (4, "d", "202503")], key=str)
    # a covered period without rows is cleared, others stay
    assert publish([(5, "d", "202503")], covered=[("a: b/c", "202502"), ("d", "202503")]) == sorted(
        [first[0], first[2], (5, "d", "202503")], key=str)
    # the whole table: exactly its rows remain, however often it is published
    for _ in range(2):
        assert publish([(6, "a: b/c", "202501")], covers_all=True) == [(6, "a: b/c", "202501")]
