"""A versioned counter table with a ledger of what has been applied.

Counter totals are rewritten as a new version folder on every change; the
ledger records, per version, which delta batch was applied and the latest
batch start it includes. Applying a batch that the ledger already lists is a
no-op, so retries never double-count, and readers always see one complete
version. Totals are partitioned by day, so a reader of one day reads one
folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .batch_dirs import path_exists

LEDGER_SCHEMA = T.StructType([
    T.StructField("version", T.LongType()),
    T.StructField("batch", T.StringType()),
    T.StructField("last_batch_start", T.TimestampType()),
    T.StructField("applied_at", T.TimestampType()),
])


def ledger(spark: SparkSession, root: str) -> DataFrame:
    path = f"{root}/ledger"
    if not path_exists(spark, path):
        return spark.createDataFrame([], LEDGER_SCHEMA)
    return spark.read.schema(LEDGER_SCHEMA).parquet(path)


def current_version(spark: SparkSession, root: str) -> tuple[int, object]:
    """(latest version, its last batch start); (0, None) for an empty store."""
    row = ledger(spark, root).orderBy(F.col("version").desc()).select(
        "version", "last_batch_start").first()
    return (0, None) if row is None else (int(row[0]), row[1])


def read_totals(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """Totals of the latest version (empty before the first)."""
    version, _ = current_version(spark, root)
    if version == 0:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{root}/totals/version={version}")


def write_version(spark: SparkSession, root: str, totals: DataFrame, batch: str,
                  last_batch_start=None, partition_by: list[str] | None = None) -> int:
    """Write ``totals`` as the next version and record it in the ledger; returns it."""
    version, _ = current_version(spark, root)
    new = version + 1
    writer = totals.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{root}/totals/version={new}")
    entry = spark.createDataFrame(
        [(new, batch, last_batch_start, dt.datetime.now(dt.timezone.utc))], LEDGER_SCHEMA)
    entry.write.mode("append").parquet(f"{root}/ledger")
    return new
