"""Ranked search, hard negatives and source mixing on small rows made up here, and against SQL."""

from __future__ import annotations

import math
import re
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from logflow.llm import hard_negatives, jobs, mixing, ranked_search

from ..conftest import assert_same_rows, data_root, duckdb_rows, spark_rows

SQL_DIR = Path(ranked_search.__file__).parent


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name, job", [("ranked_search", jobs.benchmark_matches),
                                       ("hard_negatives", jobs.labelled_hard_negatives)])
def test_job_matches_its_sql(spark, name, job, sf):
    found = job(spark, data_root(sf))
    want = duckdb_rows((SQL_DIR / f"{name}.sql").read_text(), data_root(sf), found.columns)
    assert_same_rows(spark_rows(found), want)


def _terms(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def _ranked(documents, items, k):
    bags = [(doc, Counter(_terms(text))) for doc, text in documents]
    bags = [(doc, bag) for doc, bag in bags if bag]
    total = sum(bag.total() for _, bag in bags)
    held = Counter(term for _, bag in bags for term in bag)
    found = []
    for item in sorted({item for item, _ in items}):
        terms = {term for other, text in items if other == item for term in _terms(text)}
        scored = []
        for doc, bag in bags:
            m = 10 + 90 * bag.total() * len(bags) // total
            scored.append((-sum(
                math.floor(1000 * math.log((2 * len(bags) + 2) / (2 * held[t] + 1)))
                * (10 ** 9 * bag[t] // (1000 * bag[t] + 8 * m)) for t in terms if t in bag), doc))
        found += [(item, rank, doc, -score)
                  for rank, (score, doc) in enumerate(sorted(s for s in scored if s[0])[:k], 1)]
    return found


@pytest.mark.parametrize("block_terms", [3, 1000])
def test_ranked_search_equals_scoring_every_document(spark, monkeypatch, block_terms):
    monkeypatch.setattr(ranked_search, "BLOCK_TERMS", block_terms)
    documents = [(i, "red fox") for i in range(30)]  # one class with more members than places
    documents += [(100 + i, f"Fox{' fox' * (i % 4)} été-{i} den 日本") for i in range(40)]
    documents += [(-1, None), (-2, ""), (-3, "?!"), (-4, "den " * 300), (7, "red fox"), (7, "den")]
    items = [(1, "RED fox fox"), (2, "Été, den!"), (2, "日本"), (3, None), (4, "nowhere"), (5, "--")]
    texts = spark.createDataFrame([*documents, (None, "red")], "doc_id long, text string")
    got = ranked_search.best_documents(
        texts.withColumn("score", F.lit("x")), "doc_id", "text",
        spark.createDataFrame([*items, (None, "red")], "item_id long, text string"), "item_id",
        "text", k=7)
    assert sorted(map(tuple, got.collect())) == _ranked(documents, items, 7)


def test_long_texts_are_counted_in_parts(monkeypatch):
    monkeypatch.setattr(ranked_search, "PART_BYTES", 5)
    text = "One two-two " + "x" * 40 + " one"
    assert ranked_search.term_counts(text.encode(), {b"one": 0, b"two": 1, b"x" * 40: 2}) == (
        5, [(0, 2), (1, 2), (2, 1)])


def test_ranked_search_of_empty_tables(spark):
    documents = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    for asked in (items, items.where("false")):
        assert not ranked_search.best_documents(documents, "doc_id", "text", asked, "item_id",
                                                "text").collect()


def _mined(rows, asks):
    found = []
    for anchor, a, label in (row for row in rows if asks(row[0])):
        scored = sorted((-sum(map(int.__mul__, a, b)), other, own == label)
                        for other, b, own in rows if other != anchor)
        for p, positive, _ in [s for s in scored if s[2]][:5]:
            fits = [(n, other) for n, other, same in scored
                    if not same and 50 * -p <= 100 * -n <= 95 * -p]
            found += [(anchor, positive, rank, other, -p, -n)
                      for rank, (n, other) in enumerate(fits[:3], 1)]
    return sorted(found)


def test_hard_negatives_equal_brute_force(spark, monkeypatch):
    for name, value in (("SHARD_ROWS", 90), ("BLOCK_ANCHORS", 20), ("CLUSTER_ANCHORS", 6),
                        ("STEP_ROWS", 16)):
        monkeypatch.setattr(hard_negatives, name, value)
    rng = np.random.default_rng(1)
    rows = [(i, rng.integers(-9, 10, 4).tolist(), int(i % 3)) for i in range(300)]
    rows += [(300 + i, rows[0][1], i % 2) for i in range(60)]  # one vector many times
    rows += [(420, [0, 0, 0, 0], 1)]
    odd = [(-7, None, 1), (-14, [1, None, 1, 1], 1), (-21, [1, 1, 1, 1], None)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<long>, label int")
    got = hard_negatives.mine_negatives(df.withColumn("rank", F.lit("x")), "vec_id", "embedding",
                                        "label", F.col("vec_id") % 7 == 0)
    assert sorted(map(tuple, got.collect())) == _mined(rows, lambda i: i % 7 == 0)
    assert not hard_negatives.mine_negatives(df.where("false"), "vec_id", "embedding", "label",
                                             F.lit(True)).collect()


def test_walks_end_early_among_clustered_vectors():
    rng = np.random.default_rng(2)
    vectors = np.repeat(rng.normal(size=(40, 8)) * 100, 100, axis=0) + rng.normal(size=(4000, 8))
    rows = (np.arange(4000), vectors, np.zeros(4000, int))
    anchors = tuple(part[::20] for part in rows)
    everything = np.full(200, np.inf)
    best, met = hard_negatives.walk(rows, anchors, np.arange(200), -everything, everything, True, 5)
    scores = anchors[1] @ vectors.T
    scores[np.arange(200), anchors[0]] = -np.inf
    assert np.allclose(best.scores, -np.sort(-scores)[:, :5])
    assert met < scores.size / 2


@pytest.fixture()
def sources(spark):
    # A hot source, small ones, one without words, and one without a name.
    rows = [(i, "w " * (i % 9), "b") for i in range(1000)]
    rows += [(1000 + i, "w\tw w " * 20, source) for i in range(20) for source in ("a", "c", None)]
    rows += [(2000, None, "d"), (2001, " ", "d"), (None, "w w", "b"), (5, "w", "b")]
    return spark.createDataFrame(rows, "doc_id long, text string, source string")


def _mix(documents):
    sizes = documents.withColumn("words", mixing.word_count(F.col("text")))
    mixed = mixing.mix_sources(sizes, "doc_id", "words", "source",
                               F.when(F.col("doc_id") % 2 == 0, 9.0), [3, 1, 2])
    return sorted(map(tuple, mixed.collect()), key=str)


@pytest.mark.parametrize("bucket", [7, 4096])
def test_mix_meets_its_targets(sources, monkeypatch, bucket):
    monkeypatch.setattr(mixing, "BUCKET_DOCUMENTS", bucket)
    rows = _mix(sources)
    assert len(rows) == sources.count()
    # "b" weighs 1 and comes once and in part; the others weigh 3, 2, 3 and 1 and come twice.
    words = sum(i % 9 for i in range(1000)) + 3
    sizes = {size: target for _, _, size, target, _ in rows}
    assert sizes == {0: 0, 800: 1600, words: pytest.approx(1.5 * (words + 2400) - 4800)}
    for size, target in sizes.items():
        own = [row for row in rows if row[2] == size]
        n = 3 if size == 800 else 1  # three sources of that size
        assert abs(sum(row[4] for row in own) - n * target) < n
        assert all(0 <= row[4] <= 2 * row[1] for row in own)
    hot = [row for row in rows if row[2] == words and row[1]]
    share = [np.mean([taken > size for doc, size, *_, taken in hot if doc and doc % 2 == odd])
             for odd in (0, 1)]
    assert share[0] > share[1] + 0.2  # those of higher quality come again first
    assert _mix(sources.repartition(5)) == rows


def test_mix_of_an_empty_table(sources):
    assert not _mix(sources.where("false"))
    assert [row[1:] for row in _mix(sources.where("source = 'd'"))] == [(0, 0, 0.0, 0)] * 2
