"""Readers for a folder of Parquet tables, as batch or as a stream of files.

A table named ``t`` lives at ``<root>/t.parquet``: either one Parquet file or a
folder of Parquet part files. Reads use the fixed schema of ``schemas.SCHEMAS``
so that a stream and a batch over the same table see the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from .schemas import SCHEMAS

MAX_BATCH_BYTES = 64 << 30


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Batch read of table ``name`` under ``root``."""
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def _limited(reader: DataStreamReader, max_files: int | None) -> DataStreamReader:
    """Bound a micro-batch by files, or else by bytes, so that a backlog comes in parts."""
    if max_files:
        return reader.option("maxFilesPerTrigger", max_files)
    return reader.option("maxBytesPerTrigger", MAX_BATCH_BYTES)


def stream_table(spark: SparkSession, root: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of table ``name`` under ``root``: each new Parquet file is new input.

    A folder table streams its part files; a single-file table is picked out of
    ``root`` with a file-name filter.
    """
    path = table_path(root, name)
    reader = _limited(spark.readStream.schema(SCHEMAS[name]), max_files_per_trigger)
    if _is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root.rstrip("/"))


def stream_parquet_dir(spark: SparkSession, path: str, name: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of a landing folder of Parquet files holding rows of table ``name``."""
    reader = _limited(spark.readStream.schema(SCHEMAS[name]), max_files_per_trigger)
    return reader.parquet(path)


def spread_input(df: DataFrame) -> DataFrame:
    """Spread an input over all cores before CPU-heavy parsing, when it arrives in fewer
    partitions than there are cores, e.g. as one file that cannot be split."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df if df.rdd.getNumPartitions() >= cores else df.repartition(cores)
