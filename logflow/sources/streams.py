"""Live stream sources: text sockets, watched text-file folders, and a JDBC offset store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .schemas import OFFSET_STORE_SCHEMA


def socket_stream(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Lines typed into a text socket, with their arrival instant (``arrived_at, value``).

    A socket cannot be replayed, so a restart loses the lines in flight; use a
    topic when that matters.
    """
    lines = (spark.readStream.format("socket").option("host", host).option("port", port)
             .option("includeTimestamp", True).load())
    return lines.select(F.col("timestamp").alias("arrived_at"), "value")


def text_file_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None,
                     glob: str | None = None) -> DataFrame:
    """Lines of text files arriving in ``folder`` (``path, modified_at, value``).

    Files already present are read too; a file is read once, when first seen,
    and later appends to it are ignored. Each line keeps its file's path and
    modification time, so jobs can batch by arrival of files.
    """
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    lines = reader.load(folder)
    return lines.select(F.col("_metadata.file_path").alias("path"),
                        F.col("_metadata.file_modification_time").alias("modified_at"),
                        "value")


def read_text_file(spark: SparkSession, path: str) -> DataFrame:
    """Lines of a text file or folder of files as ``value``."""
    return spark.read.text(path)


def read_offset_store_jdbc(spark: SparkSession, url: str, table: str,
                           options: dict[str, str] | None = None) -> DataFrame:
    """The offset store kept in a SQL database, with the store's column names."""
    rows = (spark.read.format("jdbc").option("url", url).option("dbtable", table)
            .options(**(options or {})).load())
    renames = {"groupid": "group_id", "partitions": "partition", "fromoffset": "from_offset",
               "untiloffset": "until_offset"}
    for old, new in renames.items():
        if old in rows.columns:
            rows = rows.withColumnRenamed(old, new)
    return rows.select(*[F.col(f.name).cast(f.dataType) for f in OFFSET_STORE_SCHEMA.fields
                         if f.name in rows.columns])
