"""Hard negatives: rows of another label that score nearly as high as an anchor's positives.

Rows are dealt by a hash to shards of about ``SHARD_ROWS``, anchors to blocks of about
``BLOCK_ANCHORS``, and each task meets one shard with one block. It clusters the block's anchors by
direction. For each cluster it sorts the shard once, by an upper bound of the inner product with
any member: the angle to the cluster's centre less the cluster's own width. Every member walks that
list from the top and stops where the bound shows that no later row can count.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from logflow.session import materialize

SHARD_ROWS = 8192
BLOCK_ANCHORS = 8192
CLUSTER_ANCHORS = 64
STEP_ROWS = 256
_ANGLE_MARGIN = 1e-6  # covers the rounding of angles
NO_ID = np.iinfo(np.int64).max


def _directions(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    length = np.sqrt((vectors ** 2).sum(axis=1))
    return vectors / np.maximum(length, 1e-300)[:, None], length


def cluster_anchors(directions: np.ndarray, rounds: int = 4) -> tuple[np.ndarray, np.ndarray]:
    """A cluster for each unit vector, and the clusters' centres: spherical k-means from evenly
    spaced rows."""
    count = -(-len(directions) // CLUSTER_ANCHORS)
    centres = directions[np.linspace(0, len(directions) - 1, count).astype(int)]
    for _ in range(rounds):
        nearest = (directions @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, directions)
        means, length = _directions(sums)
        centres = np.where(length[:, None] > 0, means, centres)
    return (directions @ centres.T).argmax(axis=1), centres


class Best:
    """The k best rows of each query so far, ties to smaller ids."""

    def __init__(self, queries: int, k: int):
        self.scores = np.full((queries, k), -np.inf)
        self.ids = np.full((queries, k), NO_ID)

    def add(self, query: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        held, k = np.unique(query), self.scores.shape[1]
        query = np.concatenate([np.repeat(held, k), query])
        scores = np.concatenate([self.scores[held].ravel(), scores])
        ids = np.concatenate([self.ids[held].ravel(), ids])
        order = np.lexsort((ids, -scores, query))
        place = np.arange(len(order)) - np.searchsorted(query[order], query[order])
        order, place = order[place < k], place[place < k]
        self.scores[query[order], place] = scores[order]
        self.ids[query[order], place] = ids[order]


def walk(rows: tuple[np.ndarray, np.ndarray, np.ndarray],
         anchors: tuple[np.ndarray, np.ndarray, np.ndarray], anchor_of: np.ndarray,
         low: np.ndarray, high: np.ndarray, same_label: bool, k: int) -> tuple[Best, int]:
    """For each query the k best rows whose score lies from ``low`` to ``high``, and how many rows
    the anchors met. ``rows`` and ``anchors`` are ids, vectors and labels; query i belongs to
    anchor ``anchor_of[i]``. Rows have the anchor's label or, if not ``same_label``, another."""
    ids, vectors, labels = rows
    own_ids, own, own_labels = anchors
    best, met = Best(len(anchor_of), k), 0
    toward, length = _directions(vectors)
    facing, reach = _directions(own)
    cluster, centres = cluster_anchors(facing)
    for c in np.unique(cluster):
        width = np.arccos(np.clip(facing[cluster == c] @ centres[c], -1, 1)).max()
        angle = np.arccos(np.clip(toward @ centres[c], -1, 1)) - width - _ANGLE_MARGIN
        bound = length * np.cos(np.maximum(angle, 0))
        order = np.argsort(-bound, kind="stable")
        active = np.flatnonzero(cluster[anchor_of] == c)
        for start in range(0, len(order), STEP_ROWS):
            top = reach[anchor_of[active]] * bound[order[start]]
            wanted = np.maximum(best.scores[active, -1], low[active])
            active = active[top + 1e-9 * np.abs(top) + 1e-6 >= wanted]
            if not len(active):
                break
            step = order[start:start + STEP_ROWS]
            members, at = np.unique(anchor_of[active], return_inverse=True)
            met += len(members) * len(step)
            score = own[members] @ vectors[step].T
            allowed = ((own_labels[members][:, None] == labels[step]) == same_label) & (
                own_ids[members][:, None] != ids[step])
            floor = np.maximum(best.scores[active, -1], low[active])[:, None]
            query, row = np.nonzero(allowed[at] & (score[at] >= floor)
                                    & (score[at] <= high[active][:, None]))
            best.add(active[query], score[at[query], row], ids[step[row]])
    return best, met


def _nearest(rows: DataFrame, anchors: DataFrame, shards: int, same_label: bool,
             k: int) -> DataFrame:
    """``id``, ``goal``, ``row_id`` and ``score``: the k best rows for each goal of each anchor.
    ``anchors`` has arrays ``goals``, ``lows`` and ``highs``: a goal's number and score range."""
    def meet(shard: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if shard.empty or asked.empty:
            return pd.DataFrame({c: [] for c in ("id", "goal", "ids", "scores")}, dtype=object)
        anchor_of = np.repeat(np.arange(len(asked)), asked["goals"].map(len))
        best, _ = walk(*((part["id"].to_numpy(), np.stack(part["vector"]), part["label"].to_numpy())
                         for part in (shard, asked)), anchor_of,
                       np.concatenate(asked["lows"].to_numpy()),
                       np.concatenate(asked["highs"].to_numpy()), same_label, k)
        found = best.scores > -np.inf
        return pd.DataFrame({
            "id": asked["id"].to_numpy()[anchor_of], "goal": np.concatenate(asked["goals"].to_numpy()),
            "ids": [ids[some] for ids, some in zip(best.ids, found)],
            "scores": [scores[some] for scores, some in zip(best.scores, found)]})

    keys = ["width", "shard", "block"]
    everywhere = anchors.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
    everywhere = everywhere.toDF(*everywhere.columns)  # both sides stem from the same table
    found = rows.groupBy(keys).cogroup(everywhere.groupBy(keys)).applyInPandas(
        meet, "id long, goal long, ids array<long>, scores array<double>")
    each = found.select("id", "goal", F.inline(F.arrays_zip("ids", "scores"))).toDF(
        "id", "goal", "row_id", "score")
    order = Window.partitionBy("id", "goal").orderBy(F.desc("score"), "row_id")
    return each.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_negatives(df: DataFrame, id_column: str, vector_column: str, label_column: str,
                   is_anchor: Column, positives: int = 5, negatives: int = 3,
                   low_percent: int = 50, high_percent: int = 95) -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score`` and
    ``negative_score``.

    An anchor's positives are the rows of its label with the largest inner product. For each of
    them come the first rows of other labels, by falling score, whose score lies between the two
    percentages of the positive's. Ties go to the smaller id; no row meets itself.

    Vectors are arrays of whole numbers; scores are exact while they stay below 2**53. Rows with a
    null id, label or vector, or a null in it, take no part. Vectors meet only those of their own
    length. Ids and labels are numbers. Rows that repeat an anchor's id are that anchor once.
    """
    vector = df[vector_column].cast("array<double>")
    rows = df.select(df[id_column].cast("long").alias("id"), vector.alias("vector"),
                     F.size(vector).alias("width"), df[label_column].cast("long").alias("label"),
                     is_anchor.alias("asks")).where(
        "id IS NOT NULL AND label IS NOT NULL AND vector IS NOT NULL "
        "AND forall(vector, x -> x IS NOT NULL)")
    rows_n, anchors_n = rows.agg(F.count("*"), F.count_if("asks")).first()
    shards, blocks = -(-rows_n // SHARD_ROWS) or 1, -(-anchors_n // BLOCK_ANCHORS) or 1

    def part(n: int, seed: int) -> Column:
        return F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(n)).cast("int")

    dealt = rows.select("id", "vector", "width", "label", part(shards, 1).alias("shard"),
                        F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    anchors = rows.where("asks").dropDuplicates(["id"]).select(
        "id", "vector", "width", "label", part(blocks, 2).alias("block"))
    any_score = {"goals": F.array(F.lit(0).cast("long")), "lows": F.array(F.lit(float("-inf"))),
                 "highs": F.array(F.lit(float("inf")))}
    found = materialize(_nearest(dealt, anchors.withColumns(any_score), shards, True, positives)
                        .select("id", F.col("row_id").alias("goal"),
                                F.col("score").cast("long").alias("positive_score")))
    # Below a positive score of 0 the range is empty.
    ranges = found.where("positive_score >= 0").groupBy("id").agg(F.collect_list(F.struct(
        "goal", F.expr(f"double(({low_percent} * positive_score + 99) div 100)").alias("low"),
        F.expr(f"double({high_percent} * positive_score div 100)").alias("high"))).alias("goals"))
    asked = anchors.join(ranges, "id").withColumns(
        {"lows": F.col("goals.low"), "highs": F.col("goals.high"), "goals": F.col("goals.goal")})
    hard = _nearest(dealt, asked, shards, False, negatives)
    return hard.join(found, ["id", "goal"]).select(
        F.col("id").alias("anchor_id"), F.col("goal").alias("positive_id"), "rank",
        F.col("row_id").alias("negative_id"), "positive_score",
        F.col("score").cast("long").alias("negative_score"))
