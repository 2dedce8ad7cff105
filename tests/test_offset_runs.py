"""Runs of offsets and the as-of join against row-by-row versions, on made-up rows."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from logflow.operators import blacklist, offset_runs
from logflow.operators.asof import as_of_join
from logflow.sources.schemas import SCHEMAS
from logflow.streaming.progress import record_progress, unseen_messages

T0 = dt.datetime(2026, 3, 5, 12)


def runs_of(offsets):
    runs = []
    for offset in sorted(set(offsets)):
        if runs and runs[-1][1] == offset:
            runs[-1][1] += 1
        else:
            runs.append([offset, offset + 1])
    return [tuple(run) for run in runs]


def messages(spark, offsets):
    return spark.createDataFrame([("log", 0, o) for o in offsets],
                                 "topic string, partition int, offset long")


def test_runs_join_across_buckets_and_keep_gaps(spark):
    offsets = [*range(0, 70_000), 70_001, 70_003, 70_004, *range(98_300, 98_310)] * 2
    found = offset_runs.offset_runs(messages(spark, offsets).repartition(5))
    assert sorted((r.from_offset, r.until_offset) for r in found.collect()) == runs_of(offsets)


def test_progress_keeps_one_short_record_in_any_order(spark, scratch):
    offsets = random.Random(1).sample(range(200_000), 600)
    seen: set[int] = set()
    for batch in range(6):
        new = offsets[batch * 100:(batch + 1) * 100] + offsets[:batch]  # with copies of old ones
        rows = messages(spark, new)
        for _ in range(2):  # the second time as after a crash
            fresh = unseen_messages(spark, rows, f"{scratch}/progress", batch)
            assert {r.offset for r in fresh.collect()} == set(new) - seen
            record_progress(rows, f"{scratch}/progress", batch)
        seen |= set(new)
    filled = messages(spark, range(200_000))
    record_progress(filled, f"{scratch}/progress", 6)
    assert spark.read.parquet(f"{scratch}/progress/batch_id=6").count() == 1
    assert unseen_messages(spark, filled, f"{scratch}/progress", 7).isEmpty()


def test_commit_coverage_equals_counting_every_offset(spark):
    rng = random.Random(2)
    held = {p: rng.sample(range(5, 60), 30) for p in (0, 1)}
    rows = [("log", p, o, T0, None, None) for p, own in held.items() for o in own]
    commits = [("log", group, p, start, start + rng.randint(0, 20), T0 + dt.timedelta(minutes=i))
               for group in ("a", "b") for p in (0, 2)
               for i, start in enumerate(rng.sample(range(50), 8))]
    store = spark.createDataFrame([*commits, commits[0]], SCHEMAS["offset_store"])
    want = []
    for group in ("a", "b"):
        for p in (0, 1, 2):
            own = [c for c in commits if c[1] == group and c[2] == p and c[4] > c[3]]
            reach = [*held.get(p, []), *(o for c in own for o in range(c[3], c[4]))]
            last = None
            for o in range(min(reach), max(reach) + 1):
                depth = sum(c[3] <= o < c[4] for c in own)
                if depth != last:
                    want.append(["log", group, p, o, o, depth, 0])
                want[-1][4] += 1
                want[-1][6] += o in held.get(p, [])
                last = depth
    got = offset_runs.commit_coverage(store, spark.createDataFrame(rows * 2,
                                                                   SCHEMAS["weblog_messages"]))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want))


@pytest.mark.parametrize("partitions", [1, 16])
def test_as_of_join_equals_a_nested_loop(spark, partitions):
    rng = random.Random(3)
    at = lambda: T0 + dt.timedelta(seconds=rng.randint(0, 40))
    rows = [(rng.choice("aaaab") if i % 9 else None, at(), i // 2) for i in range(400)]
    rows += [("hot", T0, 7)] * 150  # one key and instant, more than a partition holds
    states = [(rng.choice(["a", "b", "c", None]), at(), rng.randint(0, 3)) for _ in range(60)]
    states += [("hot", T0, 1), ("hot", T0, 5), ("hot", T0 + dt.timedelta(seconds=1), 9)]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        got = as_of_join(spark.createDataFrame(rows, "key string, seen timestamp, n int"),
                         spark.createDataFrame(states, "key string, since timestamp, level int"),
                         "key", "seen", "since").collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", True)
    want = [(*row, *max(((s[1], s[2]) for s in states
                         if row[0] and s[0] == row[0] and s[1] <= row[1]), default=(None, None)))
            for row in rows]
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))


def test_a_listing_blocks_from_its_instant_on(spark):
    later = T0 + dt.timedelta(minutes=5)
    visits = spark.createDataFrame(
        [(t, f"20260305,{name}") for t in (T0, later) for name in ("ann", "bob", "cy")]
        + [(T0, "no name")], SCHEMAS["visit_lines"])
    blocked = spark.createDataFrame([("ann", T0), ("ann", T0), ("bob", later)],
                                    SCHEMAS["blocked_names"])
    got = blacklist.flag_visits_as_of_arrival(visits, blocked)
    assert {(r.name, r.arrived_at): r.listed_at for r in got.collect()} == {
        ("ann", T0): T0, ("ann", later): T0, ("bob", T0): None, ("bob", later): later,
        ("cy", T0): None, ("cy", later): None}
    assert got.where(F.col("blocked") != F.col("listed_at").isNotNull()).isEmpty()
