"""Vector groups and neighbours compared with all pairs in double precision."""

from __future__ import annotations

import numpy as np
import pytest

from tidewater.llm import nearest_vectors as nearest
from tidewater.llm import similar_vectors as similar

SCHEMA = "vec_id long, embedding array<float>, label int"


@pytest.fixture(scope="module")
def rows():
    """Made-up vectors: near copies around centres, equal vectors, and vectors that can't be compared."""
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(30, 16))
    vectors = centres[rng.integers(0, 30, 900)] + rng.normal(size=(900, 16)) * rng.choice([0.1, 0.35, 1], (900, 1))
    vectors[100:240] = vectors[100]
    out = [(i * 3, v.astype(np.float32).tolist(), 1) for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [float("inf")] + [1.0] * 15, [None] + [1.0] * 15, [1.0, 2.0]]
    return out + [(5000 + 50 * i, v, None) for i, v in enumerate(odd)] + out[:2]


@pytest.fixture(scope="module")
def usable(rows):
    return {i: np.array(v, np.float64) for i, v, _ in sorted(rows, key=lambda r: r[0]) if i < 5000}


def test_links_and_groups_equal_all_pairs(spark, rows, usable, monkeypatch):
    monkeypatch.setattr(similar, "TILE", 200)
    got = {r.vec_id: r for r in similar.similar_vectors(spark.createDataFrame(rows, SCHEMA)).collect()}
    ids, x = list(usable), np.stack(list(usable.values()))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    linked = x @ x.T >= 0.9
    assert len(got) == len(ids) + 7
    assert [got[i].n_links for i in ids] == (linked.sum(1) - 1).tolist()
    least = np.arange(len(ids))
    for _ in ids:
        least = np.where(linked, least, len(ids)).min(1)
    assert [got[i].component_id for i in ids] == [ids[k] for k in least]
    assert all(r.kept == (r.component_id == r.vec_id) for r in got.values())
    assert all((r.n_links, r.component_id) == (0, i) for i, r in got.items() if i >= 5000)


def test_neighbours_equal_all_pairs(spark, rows, usable, monkeypatch):
    monkeypatch.setattr(nearest, "SHARD", 300)
    frame = spark.createDataFrame(rows, SCHEMA)
    queries = frame.filter("vec_id % 5 = 0")
    got = nearest.nearest_vectors(queries, frame).orderBy("query_id", "rank").collect()
    expected = []
    for q in (i for i in usable if i % 5 == 0):
        away = sorted((float(np.sqrt(np.square(usable[q] - v).sum())), i) for i, v in usable.items() if i != q)[:10]
        expected += [(q, rank, i) for rank, (_, i) in enumerate(away, 1)]
    assert [(r.query_id, r.rank, r.vec_id) for r in got if r.query_id < 5000] == expected
    assert {r.query_id for r in got} <= set(usable) | {5300}
    fast = nearest.nearest_vectors(queries, frame, factor=0.7).collect()
    hits = {(r.query_id, r.vec_id) for r in fast} & {(q, i) for q, _, i in expected}
    assert len(hits) >= 0.9 * len(expected)


def test_many_queries_move_to_few_shards(spark, usable, monkeypatch):
    frame = spark.createDataFrame([(i, v.tolist(), 1) for i, v in usable.items()], SCHEMA)
    expected = nearest.nearest_vectors(frame, frame).orderBy("query_id", "rank").collect()
    monkeypatch.setattr(nearest, "SHARD", 10)
    monkeypatch.setattr(nearest, "QUERY_VALUES", 300 * 16)
    monkeypatch.setattr(nearest, "LEAF", 20)
    monkeypatch.setattr(nearest, "PAIRS_AT_ONCE", 50)
    assert nearest.in_tiles(frame, frame).count() == 6 * len(usable)  # three groups meet three shards
    assert nearest.nearest_vectors(frame, frame).orderBy("query_id", "rank").collect() == expected


def test_no_vectors(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert similar.similar_vectors(empty).count() == 0
    assert nearest.nearest_vectors(empty, empty).count() == 0
    few = spark.createDataFrame([(100, [1.0, 2.0], 1), (7, [1.0, 3.0], 1), (8, None, 1)], SCHEMA)
    assert [tuple(r)[:3] for r in nearest.nearest_vectors(few.filter("vec_id = 100"), few).collect()] == [(100, 1, 7)]
