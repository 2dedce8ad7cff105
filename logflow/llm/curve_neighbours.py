"""Approximate nearest neighbours along shifted Hilbert curves.

Vectors are projected onto a few random directions and ordered along a Hilbert curve through
the grid of the projections, several times with other directions and shifts. Spark
range-partitions all curves into blocks of about ``BLOCK_ROWS`` rows. A query is compared with
its own block and some on both sides, on every curve; the windows' results are merged and
ranked by the exact cosine. Vectors never move for a query, only the queries do.

How well few directions separate the data decides how wide the windows must be. So the true
neighbours of up to ``CHECKED`` queries are found first, and their distances along the curves
give the number of curves and the width that reach ``RECALL`` of them at the least cost. Where
such windows would be as much work as the whole table, queries meet the whole table.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from logflow.session import materialize

CURVES = 8
BLOCK_ROWS = 8192
QUERY_ROWS = 16_384
CHECKED = 200
#: Aimed at for the checked queries; the margin over 0.9 covers the error of so few.
RECALL = 0.95
DIRECTIONS, BITS = 8, 7
SAMPLE_ROWS = 10_000


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Positions on the Hilbert curve of grid cells (rows of coordinates below 2**bits)."""
    axes = [cells[:, i].astype(np.int64) for i in range(cells.shape[1])]
    for level in range(bits - 1, 0, -1):  # undo each level's rotation and reflection
        below = (1 << level) - 1
        for i, axis in enumerate(axes):
            high = (axis >> level) & 1 == 1
            swap = np.where(high, 0, (axes[0] ^ axis) & below)
            axes[0] = np.where(high, axes[0] ^ below, axes[0] ^ swap)
            if i:
                axes[i] = axis ^ swap
    for before, i in enumerate(range(1, len(axes))):  # Gray code across the axes
        axes[i] = axes[i] ^ axes[before]
    turn = np.zeros(len(cells), np.int64)
    for level in range(bits - 1, 0, -1):
        turn = np.where((axes[-1] >> level) & 1 == 1, turn ^ ((1 << level) - 1), turn)
    keys = np.zeros(len(cells), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            keys = keys << 1 | ((axis ^ turn) >> level) & 1
    return keys


class Curves:
    """Random directions and shifts per curve; ranges fitted on a sample of unit vectors."""

    def __init__(self, sample: np.ndarray, curves: int = CURVES, seed: int = 7):
        random, width = np.random.default_rng(seed), sample.shape[1]
        directions = min(DIRECTIONS, width)
        self.bases = [np.linalg.qr(random.normal(size=(width, width)))[0][:, :directions]
                      for _ in range(curves)]
        self.shifts = random.uniform(size=(curves, directions))
        self.lows = [np.quantile(sample @ basis, 0.001, axis=0) for basis in self.bases]
        self.spans = [np.quantile(sample @ basis, 0.999, axis=0) - low + 1e-12
                      for basis, low in zip(self.bases, self.lows)]

    def keys(self, unit: np.ndarray) -> np.ndarray:
        """A row of keys, one per curve, for each unit vector."""
        found = []
        for basis, shift, low, span in zip(self.bases, self.shifts, self.lows, self.spans):
            place = (np.clip((unit @ basis - low) / span, 0, 1) + shift) / 2
            found.append(hilbert_keys((place * ((1 << BITS) - 1)).astype(np.int64), BITS))
        return np.stack(found, axis=1)


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy()).astype(np.float64)


def _unit(matrix: np.ndarray) -> np.ndarray:
    matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _windows(vectors: DataFrame, rows: int, k: int, most: int) -> tuple[Curves, int] | None:
    """The curves, at most ``most``, and the blocks to each side of a query's own that find
    ``RECALL`` of the neighbours; None if the whole table is no more work."""
    def some(chosen: DataFrame, n: int) -> np.ndarray:
        return _unit(_matrix(chosen.orderBy(F.xxhash64("twins")).limit(n).select("vector")
                             .toPandas()["vector"]))

    sample, asked = some(vectors, SAMPLE_ROWS), some(vectors.where("asks"), CHECKED)
    layout = Curves(sample, most)
    marks = np.sort(layout.keys(sample), axis=0).T

    def places(unit: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(*pair) for pair in zip(marks, layout.keys(unit).T)], axis=1)

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = np.full((len(asked), k), -np.inf)
        found = np.zeros((len(asked), k, most), np.int64)
        for frame in frames:
            if frame.empty:
                continue
            unit = _unit(_matrix(frame["vector"]))
            cosine = asked @ unit.T
            cosine[cosine > 1 - 1e-12] = -np.inf  # the query itself
            near = np.argsort(-cosine, axis=1)[:, :k]
            best = np.hstack([best, np.take_along_axis(cosine, near, axis=1)])
            found = np.hstack([found, places(unit[near.ravel()]).reshape(*near.shape, most)])
            first = np.argsort(-best, axis=1)[:, :k]
            best = np.take_along_axis(best, first, axis=1)
            found = np.take_along_axis(found, first[:, :, None], axis=1)
        query, at = np.nonzero(best > -np.inf)
        yield pd.DataFrame({"query": query, "score": best[query, at],
                            "places": list(found[query, at])})

    order = Window.partitionBy("query").orderBy(F.desc("score"))
    true = (vectors.select("vector").mapInPandas(search, "query int, score double, places array<long>")
            .withColumn("n", F.row_number().over(order)).where(F.col("n") <= k).toPandas())
    if true.empty:
        return None
    apart = np.abs(np.stack(true["places"]) - places(asked)[true["query"]])
    least, chosen = rows / BLOCK_ROWS, None
    for curves in range(1, most + 1):
        far = np.quantile(apart[:, :curves].min(axis=1), RECALL, method="higher") + 1
        reach = int(np.ceil(far * rows / len(sample) / BLOCK_ROWS))
        if curves * (2 * reach + 1) < least:
            least, chosen = curves * (2 * reach + 1), (curves, reach)
    return chosen and (Curves(sample, chosen[0]), chosen[1])


def _along_curves(vectors: DataFrame, rows: int, layout: Curves, reach: int) -> DataFrame:
    """Each vector in its block of every curve, and each query in ``reach`` more on both sides."""
    shared = vectors.sparkSession.sparkContext.broadcast(layout)

    @F.pandas_udf("array<long>")
    def keys(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for some in batches:
            yield pd.Series(list(shared.value.keys(_unit(_matrix(some)))) if len(some) else [],
                            dtype=object)

    blocks = -(-rows * len(layout.bases) // BLOCK_ROWS)
    return (vectors.select("*", F.posexplode(keys("vector")))
            .repartitionByRange(blocks, "pos", "col", F.col("ids")[0])
            .withColumn("own", F.spark_partition_id())
            .select("twins", "vector", "ids", "width", F.expr(f"""inline(concat(
                array(struct(own AS block, 0 AS part, false AS asks)),
                if(asks, transform(sequence(-{reach}, {reach}),
                                   step -> struct(own + step AS block, 0 AS part, true AS asks)), array())))""")))


def _everywhere(vectors: DataFrame, rows: int, queries: int) -> DataFrame:
    """Each vector in one block, and each query in all of them. Many queries are dealt to
    parts, and every part meets all blocks."""
    blocks, parts = -(-rows // BLOCK_ROWS) or 1, -(-queries // QUERY_ROWS) or 1
    return vectors.select("twins", "vector", "ids", "width", F.expr(f"""inline(concat(
        transform(sequence(0, {parts - 1}), part -> struct(
            cast(pmod(xxhash64(twins), {blocks}) AS int) AS block, part AS part, false AS asks)),
        if(asks, transform(sequence(0, {blocks - 1}), block -> struct(
            block AS block, cast(pmod(xxhash64(twins, 1), {parts}) AS int) AS part, true AS asks)), array())))"""))


def nearest_by_cosine(df: DataFrame, id_column: str, vector_column: str, is_query: Column,
                      k: int, curves: int = CURVES) -> DataFrame:
    """``query_id``, ``rank`` (from 1), the id column and ``score``, the cosine in double
    precision: the k nearest rows found for each row where ``is_query`` holds, but itself.

    At most ``curves`` curves are used. Equal vectors are searched once, with the k + 1
    smallest ids of each, so copies cost nothing and ties go to the smaller id. Vectors that
    are null, all zero, or hold null or non-finite components take no part, nor do rows with a
    null id. Vectors meet only those of their own length. Ids are numbers.
    """
    vector = df[vector_column].cast("array<double>")
    valid = df.select(df[id_column].cast("long").alias("id"), vector.alias("vector"),
                      F.coalesce(is_query, F.lit(False)).alias("asks")).where(
        "id IS NOT NULL AND forall(vector, x -> x IS NOT NULL AND abs(x) < double('inf'))"
        " AND exists(vector, x -> x != 0)")
    valid = valid.withColumn("twins", F.md5(F.col("vector").cast("string")))
    copies = Window.partitionBy("twins", "asks").orderBy("id")
    distinct = materialize(
        valid.withColumn("n", F.row_number().over(copies)).where(F.col("n") <= k + 1)
        .groupBy("twins").agg(F.any_value("vector").alias("vector"),
                              F.slice(F.sort_array(F.collect_list("id")), 1, k + 1).alias("ids"),
                              F.bool_or("asks").alias("asks"))
        .withColumn("width", F.size("vector")))

    met, on_curves, all_rows, all_queries = [], [], 0, 0
    for width, rows, queries in distinct.groupBy("width").agg(
            F.count("*"), F.count_if("asks")).collect():
        own = distinct.where(F.col("width") == width)
        found = _windows(own, rows, k, curves) if queries and rows > 3 * BLOCK_ROWS else None
        if found:
            met.append(_along_curves(own, rows, *found))
            on_curves.append(width)
        else:
            all_rows, all_queries = all_rows + rows, all_queries + queries
    met.append(_everywhere(distinct.where(~F.col("width").isin(on_curves)), all_rows, all_queries))
    schema = T.StructType([T.StructField("twins", T.StringType()),
                           T.StructField("id", T.LongType()),
                           T.StructField("score", T.DoubleType())])

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        # A block may hold the end of one curve and the start of the next.
        here = rows[~rows["asks"]].drop_duplicates("twins")
        asked = rows[rows["asks"]].drop_duplicates("twins")
        found = []
        if not here.empty and not asked.empty:
            b, ids, most = _matrix(here["vector"]), here["ids"].to_numpy(), min(k + 1, len(here))
            for start in range(0, len(asked), 1024):
                some = asked[start:start + 1024]
                a = _matrix(some["vector"])
                cosine = a @ b.T / (np.linalg.norm(a, axis=1)[:, None] * np.linalg.norm(b, axis=1))
                best = np.argpartition(-cosine, most - 1, axis=1)[:, :most]
                found += [(twins, id_, cosine[row, near])
                          for row, twins in enumerate(some["twins"])
                          for near in best[row] for id_ in ids[near]]
        return pd.DataFrame(found, columns=["twins", "id", "score"])

    near = (reduce(DataFrame.unionByName, met).groupBy("width", "block", "part")
            .applyInPandas(compare, schema)
            .groupBy("twins", "id").agg(F.max("score").alias("score")))
    nearest = Window.partitionBy("twins").orderBy(F.desc("score"), "id")
    near = near.withColumn("n", F.row_number().over(nearest)).where(F.col("n") <= k + 1)
    queries = valid.where("asks").select(F.col("id").alias("query_id"), "twins").distinct()
    own = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (queries.join(near.drop("n"), "twins").where("id != query_id")
            .withColumn("rank", F.row_number().over(own)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id_column), "score"))
