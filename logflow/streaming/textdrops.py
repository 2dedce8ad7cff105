"""Streaming jobs over text files landed in a directory, delivered as line rows
(path, modified_at, line_no, value).

A path counts at its earliest version, read whole: its lines may arrive in any order and
over any number of batches, and later versions are ignored. Batches record the version they
took of each path, one row per file, and skip later ones. Outputs carry the version as well,
so should an earlier version arrive after a later one, readers keep the earlier.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.text import COMMA, split_tokens
from ..functions.timebuckets import epoch_floor
from ..operators.tokens import earliest_versions
from ..sinks.batch_dirs import read_batches, write_batch
from ..sinks.topics import publish_batch
from ..sources.growing_logs import growing_log_lines
from .progress import compact_records, records_before
from .runner import drain, run_batches, start_batches
from .wordcount import BATCH_COUNT_SCHEMA

SEEN_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modified_at", T.TimestampType()),
])
FILE_COUNT_SCHEMA = T.StructType([*SEEN_SCHEMA.fields, *BATCH_COUNT_SCHEMA.fields])
RELAYED_SCHEMA = T.StructType([
    *SEEN_SCHEMA.fields,
    T.StructField("line_no", T.IntegerType()),
    T.StructField("topic", T.StringType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
])


def earliest_lines(spark: SparkSession, batch: DataFrame, seen: str,
                   batch_id: int) -> DataFrame:
    """Lines of ``batch`` that belong to the earliest version of their path known so far."""
    known = records_before(spark, seen, SEEN_SCHEMA, batch_id)
    first = (batch.select("path", "modified_at").unionByName(known)
             .groupBy("path").agg(F.min("modified_at").alias("modified_at")))
    return batch.join(first, ["path", "modified_at"], "left_semi")


def record_seen(files: DataFrame, seen: str, batch_id: int) -> None:
    write_batch(files.select("path", "modified_at").distinct(), seen, batch_id)


def compact_seen(spark: SparkSession, run: str) -> None:
    """Fold the version records of committed batches into one list."""
    compact_records(spark, run, f"{run}/seen", SEEN_SCHEMA, lambda rows: rows.groupBy("path").agg(
        F.min("modified_at").alias("modified_at")))


def _file_counts(files: DataFrame, seconds: int, delimiter: str) -> DataFrame:
    """Token counts per file version and ``seconds``-long batch of its arrival."""
    words = files.select("path", "modified_at",
                         epoch_floor("modified_at", seconds).alias("batch_start"),
                         F.explode(split_tokens("value", delimiter)).alias("word"))
    return words.groupBy(*words.columns).agg(F.count(F.lit(1)).alias("count"))


def directory_counts(stream: DataFrame, run: str, suffix: str = ".csv",
                     delimiter: str = COMMA, seconds: int = 10,
                     processing_time: str | None = None):
    """Token counts per ``seconds``-long batch of file arrival (``modified_at``)."""
    spark = stream.sparkSession

    def handle(batch: DataFrame, batch_id: int) -> None:
        files = earliest_lines(spark, batch.where(F.col("path").endswith(suffix)),
                               f"{run}/seen", batch_id).persist()
        try:
            write_batch(_file_counts(files, seconds, delimiter), f"{run}/counts", batch_id)
            record_seen(files, f"{run}/seen", batch_id)
        finally:
            files.unpersist()

    return run_batches(stream, handle, f"{run}/checkpoint", processing_time)


def read_directory_counts(spark: SparkSession, run: str) -> DataFrame:
    rows = earliest_versions(read_batches(spark, f"{run}/counts", FILE_COUNT_SCHEMA))
    return rows.groupBy("batch_start", "word").agg(F.sum("count").alias("count"))


def relay_lines(stream: DataFrame, run: str, topic: str, format: str = "parquet",
                options: dict[str, str] | None = None,
                processing_time: str | None = None):
    """Publish every line of each new file as one message (NULL key, UTF-8 value)."""
    spark = stream.sparkSession

    def handle(batch: DataFrame, batch_id: int) -> None:
        files = earliest_lines(spark, batch, f"{run}/seen", batch_id).persist()
        try:
            messages = (files.select("path", "modified_at", "line_no", F.lit(topic).alias("topic"),
                                     F.lit(None).cast("binary").alias("key"),
                                     F.col("value").cast("binary").alias("value"))
                        .sortWithinPartitions("path", "line_no"))
            publish_batch(messages, f"{run}/topic", batch_id, format, options)
            record_seen(files, f"{run}/seen", batch_id)
        finally:
            files.unpersist()

    return run_batches(stream, handle, f"{run}/checkpoint", processing_time)


def read_relayed(spark: SparkSession, run: str) -> DataFrame:
    rows = earliest_versions(read_batches(spark, f"{run}/topic", RELAYED_SCHEMA))
    return rows.select("path", "line_no", "topic", "key", "value")


def watch_directory_counts(spark: SparkSession, folder: str, run: str, glob: str = "*.csv",
                           delimiter: str = COMMA, seconds: int = 10,
                           processing_time: str | None = None):
    """Count tokens of text files arriving in ``folder``, per ``seconds``-long batch of
    file modification time. The file source remembers the files it has read in the
    checkpoint, so files present at start are read, each file once, across restarts."""
    from ..sources.streams import text_file_stream
    stream = text_file_stream(spark, folder, glob=glob)

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(_file_counts(batch, seconds, delimiter), f"{run}/counts", batch_id)

    if processing_time:
        return start_batches(stream, handle, f"{run}/checkpoint", processing_time)
    drain(stream, handle, f"{run}/checkpoint")
    return None


# ------------------------------------------------------------ growing files

LIVE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()), T.StructField("range_start", T.LongType()),
    T.StructField("line_in_range", T.IntegerType()), T.StructField("topic", T.StringType()),
    T.StructField("key", T.BinaryType()), T.StructField("value", T.BinaryType())])


def relay_growing_logs(spark: SparkSession, folder: str, run: str, topic: str,
                       format: str = "parquet", options: dict[str, str] | None = None,
                       processing_time: str | None = None):
    """Publish each finished line of the log files in ``folder`` as one message while they grow."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        messages = batch.select("path", "range_start", "line_in_range", F.lit(topic).alias("topic"),
                                F.lit(None).cast("binary").alias("key"), "value")
        publish_batch(messages, f"{run}/topic", batch_id, format, options)

    return run_batches(growing_log_lines(spark, folder), handle, f"{run}/checkpoint",
                       processing_time)


def read_live_relay(spark: SparkSession, run: str) -> DataFrame:
    """The landed messages with ``line_no``, their line's place in its file."""
    rows = read_batches(spark, f"{run}/topic", LIVE_SCHEMA)
    ranges = rows.groupBy("path", "range_start").agg(F.max("line_in_range").alias("lines"))
    before = F.sum("lines").over(Window.partitionBy("path").orderBy("range_start")
                                 .rowsBetween(Window.unboundedPreceding, -1))
    placed = ranges.select("path", "range_start", F.coalesce(before, F.lit(0)).alias("before"))
    return rows.join(placed, ["path", "range_start"]).select(
        "path", (F.col("before") + F.col("line_in_range")).cast("int").alias("line_no"), "topic",
        "key", "value")
