"""Ranked lexical search: each item's best documents by weighted term frequencies.

Only the items' own vocabulary matters to a score, so each document shrinks to its bag: how often
it holds each of those terms. Documents with equal bags and equal length norm score alike for
every item. They form a class, told apart by a hash first and by the bags themselves, and only
classes are scored. Their members follow in ascending order of ids.

Items come in blocks of about ``BLOCK_TERMS`` terms, so what tasks are given has a bound.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from logflow.llm.chunks import text_slices
from logflow.session import materialize

BLOCK_TERMS = 200_000
PART_BYTES = 4 << 20
#: Terms are runs of ASCII letters and digits and of all characters beyond ASCII.
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_TO_TERMS = bytes(ord(chr(b).lower()) if chr(b).isalnum() else 32
                  for b in range(128)) + bytes(range(128, 256))
BAG_SCHEMA = "doc_id long, n long, terms array<int>, counts array<int>"


def term_counts(text: bytes, places: dict[bytes, int]) -> tuple[int, list[tuple[int, int]]]:
    """How many terms a UTF-8 text has, and the place and count of each one in ``places``.
    The text is cut into terms part by part."""
    n, held, start = 0, Counter(), 0
    text = text.translate(_TO_TERMS)
    while start < len(text):
        end = text.find(b" ", start + PART_BYTES)
        end = len(text) if end < 0 else end
        terms = text[start:end].split()
        n += len(terms)
        held.update(map(places.get, terms))
        start = end
    held.pop(None, None)
    return n, sorted(held.items())


def _bags(documents: DataFrame, places: dict[bytes, int]) -> DataFrame:
    def bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            found = [term_counts(text.as_py(), places) for text in part["text"]]
            ends = np.cumsum([0, *(len(held) for _, held in found)]).astype(np.int32)
            flat = np.array([pair for _, held in found for pair in held], np.int32).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], pa.array([n for n, _ in found], pa.int64()),
                 *(pa.ListArray.from_arrays(ends, np.ascontiguousarray(flat[:, i]))
                   for i in (0, 1))], ["doc_id", "n", "terms", "counts"])

    return documents.mapInArrow(bags, BAG_SCHEMA).where("n > 0")


def _class_scores(classes: DataFrame, items: list[tuple[int, np.ndarray]], weights: np.ndarray,
                  k: int) -> DataFrame:
    """For each item, the k best classes of each task: item_id, score, members."""
    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best: list[list[tuple[int, list[int]]]] = [[] for _ in items]
        for part in batches:
            if part.empty:
                continue
            term, held = (np.concatenate(part[c].to_numpy()).astype(np.int64)
                          for c in ("terms", "counts"))
            row = np.repeat(np.arange(len(part)), part["terms"].map(len))
            gain = weights[term] * (1_000_000_000 * held
                                    // (1000 * held + 8 * part["m"].to_numpy()[row]))
            order = np.argsort(term, kind="stable")
            row, gain = row[order], gain[order]
            starts = np.searchsorted(term[order], np.arange(len(weights) + 1))
            members = part["members"].to_numpy()
            first = np.array([ids[0] for ids in members])
            for own, (_, terms) in zip(best, items):
                total = np.zeros(len(part), np.int64)
                for t in terms:  # a class has a term once, so no row repeats in a slice
                    total[row[starts[t]:starts[t + 1]]] += gain[starts[t]:starts[t + 1]]
                hits = np.flatnonzero(total >= (own[-1][0] if len(own) == k else 1))
                hits = hits[np.lexsort((first[hits], -total[hits]))[:k]]
                own += [(int(total[hit]), members[hit]) for hit in hits]
                own.sort(key=lambda found: (-found[0], found[1][0]))
                del own[k:]
        yield pd.DataFrame([(item, *found) for (item, _), own in zip(items, best) for found in own],
                           columns=["item_id", "score", "members"])

    return classes.mapInPandas(score, "item_id long, score long, members array<long>")


def _search_block(documents: DataFrame, asked: list[Row], k: int) -> DataFrame:
    places = {term: i for i, term in enumerate(sorted({row["term"].encode() for row in asked}))}
    terms_of: dict[int, list[int]] = {}
    for row in asked:
        terms_of.setdefault(row["item_id"], []).append(places[row["term"].encode()])
    bags = materialize(_bags(documents, places))
    documents_n, terms_n = bags.agg(F.count("*"), F.sum("n")).first()
    weights = np.zeros(len(places), np.int64)
    for term, df in bags.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[term] = math.floor(1000 * math.log((2 * documents_n + 2) / (2 * df + 1)))
    norm = F.expr(f"10 + (90 * cast(n AS decimal(20)) * {documents_n}) div {terms_n or 1}")
    bag = ["mark", "m", "terms", "counts"]
    alike = (bags.where("size(terms) > 0").withColumn("m", norm)
             .withColumn("mark", F.xxhash64("m", "terms", "counts")))
    # An item's k best documents hold at most the k smallest ids of a class.
    place = F.row_number().over(Window.partitionBy(*bag).orderBy("doc_id"))
    classes = (alike.withColumn("place", place).where(F.col("place") <= k).groupBy(*bag)
               .agg(F.sort_array(F.collect_list("doc_id")).alias("members")))
    items = [(item, np.array(terms)) for item, terms in terms_of.items()]
    return _class_scores(classes, items, weights, k)


def best_documents(documents: DataFrame, id_column: str, text_column: str, items: DataFrame,
                   item_column: str, item_text_column: str, k: int = 10) -> DataFrame:
    """``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``: the k documents with the highest
    score above 0 for each item; all, if fewer. Equal scores go by ascending id.

    A term counts once per item. It weighs ``floor(1000 ln((2 N + 2) / (2 df + 1)))`` and adds
    that times ``10^9 tf div (1000 tf + 8 m)``; ``m`` is 10 plus 90 times the document's length
    over the mean length. N counts documents with terms, df those with the term.

    Ids are numbers; rows with a null id take no part. Null and empty texts have no terms. Rows
    that repeat a document's id are documents of their own; those of one item id are one item.
    """
    texts = documents.select(F.col(id_column).cast("long").alias("doc_id"),
                             F.coalesce(F.col(text_column), F.lit("")).cast("binary")
                             .alias("text")).where("doc_id IS NOT NULL")
    lower = F.translate(F.col(item_text_column), UPPER, LOWER)
    asked = materialize(items.select(
        F.col(item_column).cast("long").alias("item_id"),
        F.explode(F.regexp_extract_all(lower, F.lit(TERM), F.lit(0))).alias("term"))
        .where("item_id IS NOT NULL").distinct())
    blocks = -(-asked.count() // BLOCK_TERMS) or 1
    block = F.pmod(F.xxhash64("item_id"), F.lit(blocks))
    found = reduce(DataFrame.unionByName, (
        _search_block(texts, asked.where(block == i).collect(), k) for i in range(blocks)))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return (found.select("item_id", F.explode("members").alias("doc_id"), "score")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("item_id", "rank", "doc_id", "score"))
