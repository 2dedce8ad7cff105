"""Vector searches against brute force, with odd rows."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from logflow.llm import curve_neighbours, exact_topk

ODD = [None, [None, 1.0], [0.0, 0.0, 0.0, 0.0]]


def _brute(rows, asks, k, score):
    found = []
    for query, a in rows:
        if asks(query):
            best = sorted(((-score(a, b), other) for other, b in rows if other != query))[:k]
            found += [(query, rank, other, -s) for rank, (s, other) in enumerate(best, 1)]
    return sorted(found)


@pytest.mark.parametrize("n", [3, 700])
def test_exact_topk_equals_brute_force(spark, monkeypatch, n):
    monkeypatch.setattr(exact_topk, "SHARD_ROWS", 150)
    monkeypatch.setattr(exact_topk, "QUERY_ROWS", 40)
    rng = np.random.default_rng(1)
    rows = [(i, [int(x) for x in rng.integers(-3, 4, 4)]) for i in range(n)]
    rows += [(n + i, rows[0][1]) for i in range(n // 3)]  # one vector many times
    df = spark.createDataFrame([*rows, (-2, None), (-4, [None, 1, 1, 1])],
                               "vec_id long, embedding array<long>").withColumn("id", F.lit("x"))
    got = exact_topk.top_inner_products(df, "vec_id", "embedding", F.col("vec_id") % 7 == 0, 5)
    want = _brute(rows, lambda i: i % 7 == 0, 5, lambda a, b: sum(map(int.__mul__, a, b)))
    assert sorted(map(tuple, got.collect())) == want


def test_ball_tree_bounds_hold_and_prune():
    rng = np.random.default_rng(2)
    vectors = np.concatenate([rng.normal(c, 0.1, (600, 3)) for c in (-9, 0, 9)])
    queries = rng.normal(9, 0.1, (5, 3))
    tree = exact_topk.BallTree(vectors, 50)
    kth = np.sort(queries @ vectors.T, axis=1)[:, -5]
    bounds = tree.bounds(queries, kth)
    for (start, end), bound in zip(tree.levels[-1][0], bounds.T):
        best = (queries @ vectors[tree.order[start:end]].T).max(axis=1)
        assert ((bound >= best) | (best < kth)).all()
    assert np.isinf(bounds).mean() > 0.5


def test_shards_out_of_reach_are_left_out(monkeypatch):
    monkeypatch.setattr(exact_topk, "SHARD_ROWS", 40)
    rng = np.random.default_rng(9)
    centres = rng.normal(size=(12, 8)) * 20
    vectors = np.repeat(centres, 60, axis=0) + rng.normal(size=(720, 8))
    shards = exact_topk.Shards(vectors[::60].tolist())
    balls, distance = shards.balls(vectors)
    shards.fit({ball: ((balls == ball).sum(), distance[balls == ball].max()) for ball in range(12)})
    queries = vectors[::7]
    scores = queries @ vectors.T
    kth = np.sort(scores, axis=1)[:, -5]
    reached = shards.bounds(queries) >= kth[:, None]
    assert all(reached[query, balls[row]] for query, row in zip(*np.nonzero(scores >= kth[:, None])))
    assert (reached[:, :-1] * shards.parts[:-1]).sum() < 0.5 * len(queries) * shards.parts[:-1].sum()


def test_exact_topk_of_clusters_and_lengths(spark, monkeypatch):
    monkeypatch.setattr(exact_topk, "SHARD_ROWS", 60)
    rng = np.random.default_rng(10)
    centres = {4: rng.integers(-90, 90, (6, 4)), 3: rng.integers(-90, 90, (2, 3))}
    rows = [(i, (centres[4 if i % 9 else 3][i % 2] + rng.integers(-3, 4, 4 if i % 9 else 3)).tolist())
            for i in range(500)] + [(501, [7]), (504, [5])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<long>")
    got = exact_topk.top_inner_products(df, "vec_id", "embedding", F.col("vec_id") % 7 == 0, 5)
    want = []
    for width in (1, 3, 4):
        want += _brute([row for row in rows if len(row[1]) == width], lambda i: i % 7 == 0, 5,
                       lambda a, b: sum(map(int.__mul__, a, b)))
    assert sorted(map(tuple, got.collect())) == sorted(want)


def test_searches_of_empty_tables_are_empty(spark):
    df = spark.createDataFrame([], "vec_id long, embedding array<double>")
    for search in (exact_topk.top_inner_products, curve_neighbours.nearest_by_cosine):
        found = search(df, "vec_id", "embedding", F.col("vec_id") % 7 == 0, 5)
        assert found.columns == ["query_id", "rank", "vec_id", "score"] and not found.collect()


def test_curve_search_of_few_rows_finds_all_neighbours(spark):
    rng = np.random.default_rng(3)
    rows = [(i, rng.normal(size=4).tolist()) for i in range(60)]
    rows += [(60 + i, rows[0][1]) for i in range(30)]
    odd = [(-7 * i - 7, vector) for i, vector in enumerate([*ODD, [math.nan, 1.0, 1.0, 1.0]])]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = curve_neighbours.nearest_by_cosine(df, "vec_id", "embedding", F.col("vec_id") % 7 == 0, 5)
    want = _brute(rows, lambda i: i % 7 == 0, 5, lambda a, b: round(
        float(np.dot(a, b) / np.linalg.norm(a) / np.linalg.norm(b)), 12))
    assert [(q, r, v) for q, r, v, _ in sorted(map(tuple, got.collect()))] == [w[:3] for w in want]


def test_curve_search_finds_neighbours_among_vectors_of_each_length(spark):
    rng = np.random.default_rng(6)
    rows = [(i, rng.normal(size=(2, 4, 4, 5)[i % 4]).tolist()) for i in range(120)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = curve_neighbours.nearest_by_cosine(df, "vec_id", "embedding", F.col("vec_id") % 7 == 0, 5)
    want = []
    for width in (2, 4, 5):
        want += _brute([row for row in rows if len(row[1]) == width], lambda i: i % 7 == 0, 5,
                       lambda a, b: float(np.dot(a, b) / np.linalg.norm(a) / np.linalg.norm(b)))
    assert sorted(row[:3] for row in got.collect()) == sorted(row[:3] for row in want)


def test_curve_search_recall(spark, monkeypatch):
    monkeypatch.setattr(curve_neighbours, "BLOCK_ROWS", 300)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(40, 16))
    _assert_recall(spark, np.repeat(centres, 75, axis=0) + rng.normal(scale=0.3, size=(3000, 16)))


def test_curve_search_recall_where_windows_are_a_small_share_of_the_table(spark, monkeypatch):
    monkeypatch.setattr(curve_neighbours, "BLOCK_ROWS", 20)
    rng = np.random.default_rng(5)
    _assert_recall(spark, rng.normal(size=(3000, 64)))  # no direction separates these
    centres = rng.normal(size=(300, 16))
    clustered = np.repeat(centres, 10, axis=0) + rng.normal(scale=0.02, size=(3000, 16))
    searched = []
    along = curve_neighbours._along_curves
    monkeypatch.setattr(curve_neighbours, "_along_curves",
                        lambda *args: searched.append(args) or along(*args))
    _assert_recall(spark, clustered)
    (_, rows, layout, reach), = searched
    assert len(layout.bases) * (2 * reach + 1) * 20 < rows / 2


def _assert_recall(spark, vectors):
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)],
                               "vec_id long, embedding array<double>")
    got = curve_neighbours.nearest_by_cosine(df, "vec_id", "embedding",
                                             F.col("vec_id") % 50 == 0, 5).collect()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    cosine = unit[::50] @ unit.T
    cosine[np.arange(60), np.arange(0, 3000, 50)] = -2
    true = {(q * 50, v) for q, near in enumerate(np.argsort(-cosine)[:, :5]) for v in near}
    assert len(got) == 300
    assert len({(r.query_id, r.vec_id) for r in got} & true) >= 0.9 * len(true)


def test_neighbours_on_the_hilbert_curve_are_neighbours_in_the_grid():
    grid = np.array([(x, y, z) for x in range(8) for y in range(8) for z in range(8)])
    keys = curve_neighbours.hilbert_keys(grid, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(grid[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()
