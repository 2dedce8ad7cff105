"""Storage helpers: per-batch folders, snapshots, input spreading, table streams."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

from logflow.session import materialize
from logflow.sinks.batch_dirs import batch_ids, read_batches, read_latest_before, write_batch
from logflow.sources.schemas import SCHEMAS
from logflow.sources.tables import spread_input, stream_table

SCHEMA = T.StructType([T.StructField("k", T.StringType()), T.StructField("n", T.LongType())])


def test_batches_overwrite_and_latest_snapshot(spark, scratch):
    table = f"{scratch}/t"
    assert batch_ids(spark, table) == []
    assert read_latest_before(spark, table, SCHEMA, 5).count() == 0
    write_batch(spark.createDataFrame([("a", 1)], SCHEMA), table, 0)
    write_batch(spark.createDataFrame([("a", 2)], SCHEMA), table, 3)
    write_batch(spark.createDataFrame([("a", 9)], SCHEMA), table, 3)  # a replay replaces
    assert sorted(batch_ids(spark, table)) == [0, 3]
    assert [r.n for r in read_latest_before(spark, table, SCHEMA, 3).collect()] == [1]
    assert [r.n for r in read_latest_before(spark, table, SCHEMA, 4).collect()] == [9]
    assert sorted((r.batch_id, r.n) for r in read_batches(spark, table, SCHEMA).collect()) == \
        [(0, 1), (3, 9)]


def test_spread_input_only_when_narrow(spark, scratch):
    path = f"{scratch}/one"
    spark.range(1000).coalesce(1).write.parquet(path)
    df = spark.read.parquet(path)
    target = spark.sparkContext.defaultParallelism
    assert spread_input(df).rdd.getNumPartitions() == target
    wide = spark.range(0, 1000, numPartitions=target * 2)
    assert spread_input(wide) is wide


def test_stream_table_reads_a_folder_table(spark, scratch):
    root = f"{scratch}/tables"
    rows = [(dt.datetime(2026, 3, 5, 12, 0, s), "a b") for s in range(3)]
    spark.createDataFrame(rows, SCHEMAS["socket_lines"]).write.parquet(f"{root}/socket_lines.parquet")
    stream = stream_table(spark, root, "socket_lines")
    assert stream.isStreaming
    query = (stream.writeStream.format("memory").queryName("socket_lines_probe")
             .option("checkpointLocation", f"{scratch}/ck").trigger(availableNow=True).start())
    query.awaitTermination()
    assert spark.table("socket_lines_probe").count() == 3


def test_materialize_cuts_lineage(spark):
    df = spark.range(100).selectExpr("id % 7 AS k").groupBy("k").count()
    kept = materialize(df)
    assert kept.count() == 7
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan


def test_parquet_sql_table_upsert_keeps_latest_row_per_key(spark, scratch):
    from logflow.sinks.sql_tables import SqlTarget, append_rows, read_upserted, upsert_rows
    from logflow.streaming.wordcount import WORDCOUNT_UPSERT_SCHEMA
    target = SqlTarget(table="wordcount", path=f"{scratch}/wordcount")
    batch0 = spark.createDataFrame([("a", 2), ("b", 1)], WORDCOUNT_UPSERT_SCHEMA)
    batch1 = spark.createDataFrame([("b", 2), ("c", 1)], WORDCOUNT_UPSERT_SCHEMA)
    upsert_rows(spark, batch0, target, "word", 0)
    upsert_rows(spark, batch1, target, "word", 1)
    upsert_rows(spark, batch1, target, "word", 1)  # a replayed batch changes nothing
    got = {r.word: r.wordcount for r in read_upserted(spark, target, "word",
                                                      WORDCOUNT_UPSERT_SCHEMA).collect()}
    assert got == {"a": 2, "b": 2, "c": 1}
    appended = SqlTarget(table="wordcount", path=f"{scratch}/appended")
    append_rows(batch0, appended, 0)
    append_rows(batch0, appended, 0)
    assert spark.read.parquet(appended.path).count() == 2
