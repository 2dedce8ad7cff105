"""Counter store, compaction, archive and cell resolution: replays change nothing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from logflow.operators import counters as co
from logflow.plans import counters as counter_jobs
from logflow.sinks import counter_store as cs
from logflow.sources.schemas import SCHEMAS

from .conftest import assert_same_rows, data_root, spark_rows

T0 = dt.datetime(2026, 3, 5, 12, 0, 0)


def cell(store, key, value, version, family="info", qualifier="click_count"):
    return (store, key, family, qualifier, bytearray(value), version)


def be(n: int) -> bytes:
    return n.to_bytes(8, "big", signed=True)


def test_counter_increment_applies_a_batch_once(spark, scratch):
    root = data_root("sf0.01")
    first = counter_jobs.counter_increment(spark, root, store_root=f"{scratch}/store")
    again = counter_jobs.counter_increment(spark, root, store_root=f"{scratch}/store")
    assert_same_rows(spark_rows(again), spark_rows(first))
    assert cs.current_version(spark, f"{scratch}/store")[0] == 2


def test_typed_counters_and_conflicts(spark):
    # Made-up counter cells: valid, stale, conflicting, malformed and foreign ones.
    cells = spark.createDataFrame([
        cell("course_clicks", "20260301_7", be(5), 10),
        cell("course_clicks", "20260301_7", be(9), 20),
        cell("course_clicks", "20260301_7", be(9), 20),          # repeated row, no conflict
        cell("course_clicks", "20260301_8", be(1), 30),
        cell("course_clicks", "20260301_8", be(2), 30),          # conflict at the top version
        cell("course_clicks", "20260301_9", b"12", 40),          # not 8 bytes: ignored
        cell("course_clicks", "2026031_9", be(3), 40),           # day not 8 digits
        cell("search_clicks", "20260301_a.example_7", be(-2), 5),
        cell("search_clicks", "20260301_a_b.example_8", be(4), 5),
        cell("search_clicks", "20260301_7", be(6), 5),           # no host: not a key of this store
        cell("course_clicks", "20260301", be(6), 5),             # no course
        cell("course_clicks", "20260301_7", b"1.2.3.4", 99, qualifier="last_ip"),
    ], SCHEMAS["counter_cells"])
    typed = {(r.store, r.row_key): r for r in co.typed_counters(cells).collect()}
    assert set(typed) == {("course_clicks", "20260301_7"), ("search_clicks", "20260301_a.example_7"),
                          ("search_clicks", "20260301_a_b.example_8")}
    assert typed[("search_clicks", "20260301_a_b.example_8")].host == "a_b.example"
    assert typed[("course_clicks", "20260301_7")].click_count == 9
    assert typed[("course_clicks", "20260301_7")].host is None
    assert typed[("search_clicks", "20260301_a.example_7")].host == "a.example"
    assert typed[("search_clicks", "20260301_a.example_7")].click_count == -2
    assert [r.row_key for r in co.conflicting_counters(cells).collect()] == ["20260301_8"]
    lookup = {r.row_key: r.click_count for r in co.lookup_counters(
        spark.createDataFrame([("20260301_7",), ("20260301_7",), ("nope",)], "row_key string"),
        co.typed_counters(cells)).collect()}
    assert lookup == {"20260301_7": 9, "nope": 0}


def test_lookup_reads_the_store_of_written_values(spark, scratch):
    # Made-up counters: one current, one in conflict, others never written.
    rows = [(*cell("course_clicks", "20260216_145", be(n), n), n) for n in (3, 8)]
    rows += [(*cell("course_clicks", "20260216_1", be(n), 9), n) for n in (3, 8)]
    spark.createDataFrame(rows, SCHEMAS["counter_versions"]).write.parquet(
        f"{scratch}/counter_versions.parquet")
    found = {r.row_key: r.click_count
             for r in counter_jobs.counter_lookup(spark, scratch).collect()}
    assert len(found) == 32
    assert {key: n for key, n in found.items() if n} == {"20260216_145": 8}


def test_cell_put_replaces_lower_versions(spark):
    old = spark.createDataFrame([cell("course_clicks", "20260312_31", b"5", 1)],
                                SCHEMAS["counter_cells"])
    new = spark.createDataFrame([cell("course_clicks", "20260312_31", b"6", 2),
                                 cell("course_clicks", "20260312_32", b"1", 1)],
                                SCHEMAS["counter_cells"])
    got = {r.row_key: (bytes(r.value), r.version, r.conflict)
           for r in co.upsert_cells(old, new).collect()}
    assert got == {"20260312_31": (b"6", 2, False), "20260312_32": (b"1", 1, False)}


def test_compaction_adds_only_later_batches(spark, scratch):
    schema = counter_jobs.DELTA_SCHEMA
    b = lambda s: T0 + dt.timedelta(seconds=s)
    first = spark.createDataFrame([(b(0), "course_clicks", "20260305_1", "20260305", 2),
                                   (b(10), "course_clicks", "20260305_1", "20260305", 3)], schema)
    totals = counter_jobs.compact_deltas(spark, first, f"{scratch}/store").collect()
    assert [(r.click_count, r.last_batch_start) for r in totals] == [(5, b(10))]
    # The same deltas again plus one later batch: only the later one is added.
    more = first.unionByName(spark.createDataFrame(
        [(b(20), "course_clicks", "20260305_1", "20260305", 4)], schema))
    totals = counter_jobs.compact_deltas(spark, more, f"{scratch}/store").collect()
    assert [(r.click_count, r.last_batch_start) for r in totals] == [(9, b(20))]
    again = counter_jobs.compact_deltas(spark, more, f"{scratch}/store").collect()
    assert [(r.click_count, r.last_batch_start) for r in again] == [(9, b(20))]


def test_archive_keeps_stored_clicks_and_takes_each_once(spark, scratch):
    clicks = spark.createDataFrame(
        [("weblog", 0, 1, "1.1.1.1", "20260305120000", T0, "20260305", 7, 200, '"-"'),
         ("weblog", 0, 2, "1.1.1.1", "20260306120000", T0, "20260306", 8, 200, '"-"')],
        "topic string, partition int, offset long, ip string, time string, ts timestamp, "
        "day string, course_id int, status_code int, referer string")
    path = f"{scratch}/archive"
    counter_jobs.archive_clicks(clicks, path)
    counter_jobs.archive_clicks(clicks, path)
    stored = spark.read.schema(clicks.schema).parquet(path)
    assert stored.count() == 2
    late = clicks.limit(1).withColumn("offset", F.lit(9).cast("long"))
    counter_jobs.archive_clicks(late, path)  # a late click alone leaves the rest of its day
    assert sorted(r.offset for r in spark.read.schema(clicks.schema).parquet(path).collect()) == [1, 2, 9]
    assert counter_jobs.today_from_archive(spark, path, "20260306") \
        .agg(F.sum("click_count")).first()[0] == 1
