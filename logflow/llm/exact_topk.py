"""Exact search for the largest inner products: ball trees per shard, branch and bound.

Vectors are dealt to the nearest of up to ``MAX_PIVOTS`` pivots, and those of one pivot by a hash to
shards of about ``SHARD_ROWS`` rows. Queries are dealt to blocks of about ``QUERY_ROWS``, and each task
meets one shard with one block. It builds a ball tree over the shard and visits leaves in
the order of their upper bound, query . centre + |query| * radius, while the bound reaches the
query's current kth score. Each query first searches one shard; the kth score found there goes
along to the others, and shards whose own ball cannot reach it are left out.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from logflow.session import materialize

SHARD_ROWS = 4096
QUERY_ROWS = 16_384
LEAF_ROWS = 256
MAX_PIVOTS = 1024


class Shards:
    """Balls around pivots, each split into as many shards as its vectors fill. Vectors without a
    pivot of their length share one more ball, which has no bound."""

    def __init__(self, pivots: list[list[float]]):
        self.pivots = [np.array(pivot, np.float64) for pivot in pivots]
        self.radii, self.parts = np.full(len(pivots) + 1, np.inf), np.ones(len(pivots) + 1, int)

    def _own(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Which pivots have this length, and the pivots."""
        own = np.array([i for i, pivot in enumerate(self.pivots) if len(pivot) == width], int)
        return own, np.array([self.pivots[i] for i in own]).reshape(len(own), width)

    def balls(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest pivot of each vector and the distance to it."""
        own, pivots = self._own(vectors.shape[1])
        if not len(own):
            return np.full(len(vectors), len(self.pivots)), np.zeros(len(vectors))
        near = ((pivots ** 2).sum(axis=1) - 2 * vectors @ pivots.T).argmin(axis=1)
        return own[near], np.sqrt(((vectors - pivots[near]) ** 2).sum(axis=1))

    def fit(self, sizes: dict[int, tuple[int, float]]) -> None:
        """Take each ball's number of vectors and largest distance."""
        self.radii[:-1] = 0
        for ball, (rows, radius) in sizes.items():
            self.parts[ball] = -(-rows // SHARD_ROWS)
            self.radii[ball] = max(self.radii[ball], radius)

    def first(self) -> np.ndarray:
        """The number of each ball's first shard, and of all shards at the end."""
        return np.concatenate([[0], np.cumsum(self.parts)])

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """Upper bounds of every query in every ball; -inf in those of other vector lengths."""
        own, pivots = self._own(queries.shape[1])
        length = np.sqrt((queries ** 2).sum(axis=1))[:, None]
        bound = np.full((len(queries), len(self.pivots) + 1), -np.inf)
        bound[:, own] = queries @ pivots.T + length * self.radii[own]
        bound[:, own] += 1e-9 * length * (np.sqrt((pivots ** 2).sum(axis=1)) + self.radii[own]) + 1e-6
        if not len(own):
            bound[:, -1] = np.inf
        return bound


def _spread(ids: np.ndarray, parts: np.ndarray) -> np.ndarray:
    """A part below ``parts`` for each id, by a multiplicative hash."""
    mixed = ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return ((mixed >> np.uint64(33)) % parts.astype(np.uint64)).astype(np.int64)


class BallTree:
    """Balls around ranges of the rows of ``vectors``, split where they spread most."""

    def __init__(self, vectors: np.ndarray, leaf_rows: int = LEAF_ROWS):
        self.order = np.arange(len(vectors))
        self.levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        ranges = [(0, len(vectors))]
        while True:
            balls = []
            for start, end in ranges:
                own = vectors[self.order[start:end]].astype(np.float64)
                centre = own.mean(axis=0)
                balls.append((centre, np.sqrt(((own - centre) ** 2).sum(axis=1).max())))
                if len(ranges) * leaf_rows < len(vectors) and vectors.shape[1]:
                    along = own[:, own.var(axis=0).argmax()]
                    middle = (end - start) // 2
                    self.order[start:end] = self.order[start:end][np.argpartition(along, middle)]
            self.levels.append((np.array(ranges), np.array([ball[0] for ball in balls]),
                                np.array([ball[1] for ball in balls])))
            if len(ranges) * leaf_rows >= len(vectors) or not vectors.shape[1]:
                break
            ranges = [half for start, end in ranges for half in (
                (start, start + (end - start) // 2), (start + (end - start) // 2, end))]

    def bounds(self, queries: np.ndarray, floor: np.ndarray) -> np.ndarray:
        """Upper bounds of every query in every leaf; -inf below nodes that cannot reach
        ``floor``. A margin covers rounding."""
        length = np.sqrt((queries.astype(np.float64) ** 2).sum(axis=1))
        alive = np.ones((len(queries), 1), bool)
        for depth, (_, centres, radii) in enumerate(self.levels):
            if depth:
                alive = np.repeat(alive, 2, axis=1)
            bound = queries @ centres.T + length[:, None] * radii
            bound += 1e-9 * length[:, None] * (np.sqrt((centres ** 2).sum(axis=1)) + radii) + 1e-6
            alive &= bound >= floor[:, None]
        return np.where(alive, bound, -np.inf)


def search(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray,
           floor: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k largest inner products of each query, ties to smaller ids: ids and scores, with
    score -inf where there are fewer. Only scores of at least ``floor`` are sure to be found."""
    tree = BallTree(vectors)
    leaves = tree.levels[-1][0]
    bound = tree.bounds(queries, floor)
    preference = np.argsort(-bound, axis=1, kind="stable")
    best_ids = np.full((len(queries), k), np.iinfo(np.int64).max)
    best = np.full((len(queries), k), -np.inf)
    active = np.arange(len(queries))
    for turn in range(len(leaves)):
        leaf = preference[active, turn]
        reach = np.maximum(best[active, -1], floor[active])
        wanted = (bound[active, leaf] >= reach) & (bound[active, leaf] > -np.inf)
        active, leaf = active[wanted], leaf[wanted]
        for node in np.unique(leaf):
            rows, own = active[leaf == node], tree.order[slice(*leaves[node])]
            score = queries[rows] @ vectors[own].T
            score = np.where(query_ids[rows][:, None] == ids[own], -np.inf, score)
            score = np.hstack([best[rows], score])
            named = np.hstack([best_ids[rows], np.broadcast_to(ids[own], (len(rows), len(own)))])
            first = np.lexsort((named, -score), axis=-1)[:, :k]
            best[rows] = np.take_along_axis(score, first, axis=1)
            best_ids[rows] = np.take_along_axis(named, first, axis=1)
    return best_ids, best


def top_inner_products(df: DataFrame, id_column: str, vector_column: str, is_query: Column,
                       k: int) -> DataFrame:
    """``query_id``, ``rank`` (from 1), the id column and ``score``: for each row where
    ``is_query`` holds, the k rows but itself with the largest inner product; all, if fewer.

    Vectors are arrays of whole numbers; scores are exact while they stay below 2**53. Null
    vectors and those that hold nulls take no part. Vectors meet only those of their own
    length. Ties go to the smaller id. Ids are numbers; rows that repeat a query's id are
    that query once, and rows with a null id take no part.
    """
    vector = df[vector_column].cast("array<double>")
    rows = df.select(df[id_column].cast("long").alias("id"), vector.alias("vector"),
                     F.size(vector).alias("width"), is_query.alias("asks")).where(
        "id IS NOT NULL AND vector IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")
    rows_n, queries_n = rows.agg(F.count("*"), F.count_if("asks")).first()
    pivots = min(MAX_PIVOTS, -(-rows_n // SHARD_ROWS))
    shards = Shards([row.vector for row in rows.orderBy(F.xxhash64("id", F.lit(3)), "id")
                     .limit(pivots).select("vector").collect()])
    blocks = -(-queries_n // QUERY_ROWS) or 1

    def by_width(found: Callable[[np.ndarray, np.ndarray, pd.DataFrame], dict]):
        """Applies a function of ids and equally long vectors to batches of rows."""
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for _, part in batch.groupby("width"):
                    yield part.assign(**found(part["id"].to_numpy(), np.stack(part["vector"]), part))
        return run

    row_schema = "id long, vector array<double>, width int"
    sized = rows.select("id", "vector", "width").mapInPandas(
        by_width(lambda ids, vectors, _: dict(zip(("ball", "distance"), shards.balls(vectors)))),
        f"{row_schema}, ball int, distance double")
    shards.fit({row.ball: (row.n, row.radius) for row in sized.groupBy("ball").agg(
        F.count("*").alias("n"), F.max("distance").alias("radius")).collect()})

    def shard_of(ids: np.ndarray, balls: np.ndarray) -> np.ndarray:
        return shards.first()[balls] + _spread(ids, shards.parts[balls])

    vectors = rows.select("id", "vector", "width").mapInPandas(
        by_width(lambda ids, vectors, _: {"shard": shard_of(ids, shards.balls(vectors)[0])}),
        f"{row_schema}, shard int").withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    block = F.pmod(F.xxhash64("id", F.lit(2)), F.lit(blocks)).cast("int")
    queries = rows.where("asks").dropDuplicates(["id"]).select("id", "vector", "width").mapInPandas(
        by_width(lambda ids, vectors, _: {"home": shard_of(ids, shards.bounds(vectors).argmax(axis=1))}),
        f"{row_schema}, home int").withColumn("block", block)

    def reached(ids: np.ndarray, vectors: np.ndarray, part: pd.DataFrame) -> dict:
        """The other shards in which a query may find a score of at least its floor."""
        ball = np.repeat(np.arange(len(shards.parts)), shards.parts)
        reach = (shards.bounds(vectors) >= part["floor"].to_numpy()[:, None]) & (
            shards.bounds(vectors) > -np.inf)
        return {"shards": [[shard for shard in np.flatnonzero(own[ball]) if shard != home]
                           for own, home in zip(reach, part["home"])]}

    schema = T.StructType([T.StructField("id", T.LongType()),
                           T.StructField("ids", T.ArrayType(T.LongType())),
                           T.StructField("scores", T.ArrayType(T.DoubleType()))])

    def meet(shard: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if shard.empty or asked.empty:
            return pd.DataFrame({"id": [], "ids": [], "scores": []}, dtype=object)
        ids, scores = search(shard["id"].to_numpy(), np.stack(shard["vector"]),
                             asked["id"].to_numpy(), np.stack(asked["vector"]),
                             asked["floor"].to_numpy(), k)
        found = scores > -np.inf
        return pd.DataFrame({"id": asked["id"],
                             "ids": [row[some] for row, some in zip(ids, found)],
                             "scores": [row[some] for row, some in zip(scores, found)]})

    def searched(asked: DataFrame) -> DataFrame:
        keys = ["width", "shard", "block"]
        return vectors.groupBy(keys).cogroup(asked.groupBy(keys)).applyInPandas(meet, schema)

    at_home = materialize(searched(queries.withColumns(
        {"shard": F.col("home"), "floor": F.lit(float("-inf"))})))
    floors = at_home.select("id", F.when(F.size("scores") == k, F.element_at("scores", -1))
                            .otherwise(F.lit(float("-inf"))).alias("floor"))
    asked = queries.join(floors, "id", "left").fillna(float("-inf"), "floor")
    asked = asked.select("id", "vector", "width", "home", "block", "floor").mapInPandas(
        by_width(reached), f"{row_schema}, home int, block int, floor double, shards array<int>")
    elsewhere = searched(asked.withColumn("shard", F.explode("shards")).drop("shards"))
    found = at_home.unionByName(elsewhere).select(
        F.col("id").alias("query_id"), F.inline(F.arrays_zip("ids", "scores")))
    order = Window.partitionBy("query_id").orderBy(F.desc("scores"), "ids")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("ids").alias(id_column),
                    F.col("scores").cast("long").alias("score")))
