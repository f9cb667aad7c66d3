"""Vector search against all inner products."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from coastharm.llm import vector_search

SCHEMA = "vec_id long, embedding array<float>, label int, score string"


def plain_search(rows: list[tuple], k: int) -> list[tuple]:
    usable = [(i, [math.floor(1024 * x) for x in v]) for i, v, *_ in rows if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for query, a in {i: v for i, v in usable if i % 10 == 0}.items():
        scores = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in usable if i != query and len(a) == len(b))
        out += [(query, rank, i, -score) for rank, (score, i) in enumerate(scores[:k], 1)]
    return sorted(out)


def test_search_matches_all_products(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "CANDIDATES", 16)
    monkeypatch.setattr(vector_search, "QUERIES", 4)
    monkeypatch.setattr(vector_search, "FAN", 2)
    rng = np.random.default_rng(3)
    same = [0.5, -0.25, 0.125]
    vectors: list = [None, [], [1.0, None, 2.0], [1.0, float("nan"), 2.0], [float("inf"), 0.0, 0.0], [3.0e5, -3.0e5, 1.0], [1.0, 2.0]]
    vectors += [same] * 40 + [[float(np.float32(x)) for x in rng.normal(size=3)] for _ in range(150)]
    random.Random(1).shuffle(vectors)
    rows = [(i - 30, v, None, "clash") for i, v in enumerate(vectors)] + [(None, same, 1, None)] + [(55, same, None, None)] * 2
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    for k in (1, 10, 500):
        found = sorted(tuple(r) for r in vector_search.nearest(table.where("vec_id % 10 = 0"), table, k).collect())
        assert found == plain_search(rows, k)
    assert vector_search.nearest(table.limit(0), table).count() == 0
    assert vector_search.nearest(table.where("vec_id % 10 = 0"), table.limit(0)).count() == 0


def test_large_products_are_exact():
    a, b = np.array([[2.0**40, 3.0]]), np.array([[2.0**20 + 1, 1.0], [1.0, 1.0]])
    assert vector_search.products(a, b).tolist() == [[2**40 * (2**20 + 1) + 3, 2**40 + 3]]
    with pytest.raises(OverflowError):
        vector_search.products(np.array([[2.0**40]]), np.array([[2.0**40]]))


def test_queries_are_not_collected_for_every_shard(spark):
    table = spark.createDataFrame([(i, [float(i), 1.0], None, None) for i in range(40)], SCHEMA)
    found = vector_search.nearest(table.where("vec_id % 10 = 0"), table, 3)
    join = found._jdf.queryExecution().optimizedPlan().toString()
    assert "leftHint=(strategy=merge)" in join
    assert found.count() == 12 and "BroadcastHashJoin" not in found._jdf.queryExecution().executedPlan().toString()


def test_packed_units_come_back_whole():
    for units in ([[-1024.0, 1023.0], [0.0, 32767.0]], [[2.0**40, -3.0], [1.0, 2.0]], [[-32768.0, 0.0]]):
        packed = vector_search.packed_units(np.array(units))
        assert vector_search.unpacked_units(packed, len(units), 2).tolist() == units
