from collections import Counter
from math import ceil

import pytest

from edgetally.llm import mixing


def test_period_stays_within_one_block(spark):
    weights = spark.createDataFrame([("a", 5.0), ("b", 3.0), ("c", 1.5), (None, 0.5), ("e", None)],
                                    "source string, weight double")
    rows = mixing.period_schedule(weights, 200).orderBy("slot").collect()
    units = {r.source: r.units for r in rows}
    slots = len(rows)
    assert [r.slot for r in rows] == list(range(slots)) and sum(units.values()) == slots
    done = Counter()
    for t, r in enumerate(rows):
        k, w = r.turn, r.units
        assert k == done[r.source] and k * slots // w <= t < ceil((k + 1) * slots / w)
        done[r.source] += 1
        assert all(abs(done[s] - u * (t + 1) / slots) < 1 for s, u in units.items())


def test_every_document_has_one_position(spark, documents):
    docs = documents([("t", s) for s in ["hot"] * 90 + ["b"] * 20 + [None] * 9]).withColumnRenamed("lang", "slot")
    weights = spark.createDataFrame([("hot", 1.0), ("b", 1.0), ("absent", 4.0)], "source string, weight double")
    rows = mixing.mixing_schedule(docs, weights, block_rows=2, period=10).orderBy("position").collect()
    assert [r.position for r in rows] == list(range(119)) and len({r.doc_id for r in rows}) == 119
    start = Counter(r.source for r in rows[:30])
    assert abs(start["hot"] - start["b"]) <= 4
    mixed = mixing.mix_documents(docs, weights, 2)
    assert mixed.columns == docs.columns and mixed.count() == 119


@pytest.mark.parametrize("rows", [[], [None]])
def test_small_tables(spark, documents, rows):
    assert mixing.mixing_schedule(documents(rows)).count() == len(rows)
    assert mixing.mix_documents(documents(rows)).count() == len(rows)
