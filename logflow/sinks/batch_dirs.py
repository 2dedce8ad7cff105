"""Idempotent per-batch outputs.

A streaming batch writes its rows to ``<table>/batch_id=<n>`` with overwrite,
so replaying batch ``n`` after a failure replaces its own output instead of
adding to it. Readers see the folder as one table partitioned by ``batch_id``
and combine the batches (sum deltas, take the latest row per key, ...).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def batch_path(table: str, batch_id: int) -> str:
    return f"{table.rstrip('/')}/batch_id={int(batch_id)}"


def write_batch(df: DataFrame, table: str, batch_id: int,
                partition_by: list[str] | None = None) -> None:
    """Replace batch ``batch_id`` of ``table`` with ``df``."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(batch_path(table, batch_id))


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def read_batches(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """All batches of ``table`` with a ``batch_id`` column; empty when nothing was written.

    ``schema`` lists the data columns (without ``batch_id``).
    """
    full = T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())])
    if not path_exists(spark, table):
        return spark.createDataFrame([], full)
    return spark.read.schema(full).parquet(table)


def read_batches_before(spark: SparkSession, table: str, schema: T.StructType,
                        batch_id: int) -> DataFrame:
    """Batches with an id below ``batch_id`` (partition pruning skips the rest)."""
    return read_batches(spark, table, schema).where(F.col("batch_id") < F.lit(batch_id))


def batch_ids(spark: SparkSession, table: str) -> list[int]:
    """Ids of the batches written to ``table`` (folder listing only)."""
    if not path_exists(spark, table):
        return []
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(table)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    ids = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("batch_id="):
            ids.append(int(name.split("=", 1)[1]))
    return ids


def _finished(spark: SparkSession, table: str, batch_id: int) -> bool:
    """Whether the batch was written whole: Spark marks finished folders."""
    return path_exists(spark, f"{batch_path(table, batch_id)}/_SUCCESS")


def read_latest_before(spark: SparkSession, table: str, schema: T.StructType,
                       batch_id: int) -> DataFrame:
    """The newest batch below ``batch_id`` of a table whose batches are cumulative
    snapshots; only that one folder is read, however many batches exist."""
    earlier = sorted((i for i in batch_ids(spark, table) if i < batch_id), reverse=True)
    newest = next((i for i in earlier if _finished(spark, table, i)), None)
    if newest is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(batch_path(table, newest))
