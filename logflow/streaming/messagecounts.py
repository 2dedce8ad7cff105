"""Streaming message counts and offset bookkeeping over a topic.

Each job reads a message stream (a Kafka subscription in production, landed
topic files in tests), drops redelivered copies with ``progress``, and writes
its per-batch results under the batch id, so replays are harmless and a
restart from the checkpoint neither loses nor repeats messages.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.offsets import STORE_KEY, batch_offset_ranges as offset_ranges_of
from ..operators.offsets import current_offsets, from_start_offsets
from ..sinks.batch_dirs import read_batches, read_latest_before, write_batch
from ..sources.schemas import OFFSET_STORE_SCHEMA
from ..functions.timebuckets import epoch_floor
from ..sinks.sql_tables import SqlTarget, upsert_rows
from .progress import record_progress, unseen_messages
from .runner import drain, run_batches, start_batches

PARTITION_COUNT_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("messages", T.LongType()),
])
BATCH_MESSAGES_SCHEMA = T.StructType([
    T.StructField("batch_start", T.TimestampType()),
    T.StructField("messages", T.LongType()),
])
RANGE_SCHEMA = T.StructType([
    T.StructField("batch_start", T.TimestampType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("from_offset", T.LongType()),
    T.StructField("until_offset", T.LongType()),
    T.StructField("messages", T.LongType()),
])


def _fresh(spark: SparkSession, batch: DataFrame, run: str, batch_id: int,
           topic: str) -> tuple[DataFrame, DataFrame]:
    messages = batch.where(F.col("topic") == topic)
    fresh = (unseen_messages(spark, messages, f"{run}/progress", batch_id)
             .select("topic", "partition", "offset", "timestamp").distinct())
    return messages, fresh


def count_from_start(stream: DataFrame, run: str, topic: str,
                     processing_time: str | None = None):
    """Count a topic's messages per partition from its earliest offset.

    Nothing outlives the launch: the run folder is new for every launch, so
    each launch sees the whole topic. Empty batches are skipped.
    """
    spark = stream.sparkSession

    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        messages, fresh = _fresh(spark, batch, run, batch_id, topic)
        counts = fresh.groupBy("topic", "partition").agg(F.count(F.lit(1)).alias("messages"))
        write_batch(counts, f"{run}/counts", batch_id)
        record_progress(messages, f"{run}/progress", batch_id)

    return run_batches(stream, handle, f"{run}/checkpoint", processing_time)


def read_partition_counts(spark: SparkSession, run: str) -> DataFrame:
    rows = read_batches(spark, f"{run}/counts", PARTITION_COUNT_SCHEMA)
    return rows.groupBy("topic", "partition").agg(F.sum("messages").alias("messages"))


def batch_message_counts(stream: DataFrame, run: str, topic: str, seconds: int = 10,
                         processing_time: str | None = None):
    """Messages per ``seconds``-long batch of message time, each message once."""
    spark = stream.sparkSession

    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        messages, fresh = _fresh(spark, batch, run, batch_id, topic)
        counts = fresh.groupBy(epoch_floor("timestamp", seconds).alias("batch_start")).agg(
            F.count(F.lit(1)).alias("messages"))
        write_batch(counts, f"{run}/counts", batch_id)
        record_progress(messages, f"{run}/progress", batch_id)

    return run_batches(stream, handle, f"{run}/checkpoint", processing_time)


def read_batch_message_counts(spark: SparkSession, run: str) -> DataFrame:
    rows = read_batches(spark, f"{run}/counts", BATCH_MESSAGES_SCHEMA)
    return rows.groupBy("batch_start").agg(F.sum("messages").alias("messages"))


def batch_offset_ranges(stream: DataFrame, run: str, topic: str, seconds: int = 10,
                        processing_time: str | None = None):
    """Offset range consumed per ``seconds``-long batch and partition, computed
    from the delivered rows before any filtering."""
    spark = stream.sparkSession

    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        messages, fresh = _fresh(spark, batch, run, batch_id, topic)
        write_batch(offset_ranges_of(fresh, seconds), f"{run}/ranges", batch_id)
        record_progress(messages, f"{run}/progress", batch_id)

    return run_batches(stream, handle, f"{run}/checkpoint", processing_time)


def read_batch_offset_ranges(spark: SparkSession, run: str) -> DataFrame:
    rows = read_batches(spark, f"{run}/ranges", RANGE_SCHEMA)
    return rows.groupBy("batch_start", "topic", "partition").agg(
        F.min("from_offset").alias("from_offset"), F.max("until_offset").alias("until_offset"),
        F.sum("messages").alias("messages"))


# ------------------------------------------------------------ resume from an offset table

def _positions(store: DataFrame, saved: DataFrame, group_id: str, topic: str) -> DataFrame:
    """Current (topic, group, partition) rows: those the job saved, whatever their time, and
    the store's latest for partitions without one."""
    mine = store.where((F.col("group_id") == group_id) & (F.col("topic") == topic))
    return saved.select(*OFFSET_STORE_SCHEMA.fieldNames()).unionByName(
        current_offsets(mine).select(*OFFSET_STORE_SCHEMA.fieldNames())
        .join(saved.select(*STORE_KEY), STORE_KEY, "left_anti"))


def resume_with_offset_table(stream: DataFrame, store: DataFrame, run: str, group_id: str,
                             topic: str, processing_time: str | None = None,
                             offset_table: SqlTarget | None = None) -> None:
    """Consume ``topic`` from the positions stored for ``group_id``, batch by batch.

    The job starts every partition at the store's latest row for the group and
    topic, or at the earliest offset if there is none, and takes each message
    from there on once, in whatever order they arrive. Start offsets are part
    of the stream's filter, so the scan skips what was consumed before. Each
    batch counts its messages, is skipped when there are none, and saves all
    positions together after the count, one row per partition. With a
    JDBC ``offset_table`` the same rows are also merged into the database table
    keyed by (topic, group_id, partition), in one statement per batch.
    """
    spark = stream.sparkSession
    saved_path = f"{run}/offsets"
    store = store.select(*OFFSET_STORE_SCHEMA.fieldNames()).persist()
    stored = current_offsets(store.where((F.col("group_id") == group_id)
                                         & (F.col("topic") == topic)))
    stream = stream.where(F.col("topic") == topic).where(
        from_start_offsets(stored.select("partition", "until_offset").collect()))

    def handle(batch: DataFrame, batch_id: int) -> None:
        saved = read_latest_before(spark, saved_path, OFFSET_STORE_SCHEMA, batch_id)
        positions = _positions(store, saved, group_id, topic).persist()
        starts = positions.select("partition", F.col("until_offset").alias("_start"))
        messages = batch.select("topic", "partition", "offset")
        fresh = (unseen_messages(spark, messages, f"{run}/progress", batch_id).distinct()
                 .join(starts, "partition", "left").persist())
        try:
            if fresh.isEmpty():
                return
            ranges = (fresh.groupBy("topic", "partition")
                      .agg(F.coalesce(F.first("_start"), F.min("offset")).alias("from_offset"),
                           F.greatest(F.first("_start"), F.max("offset") + 1)
                           .alias("until_offset"),
                           F.count(F.lit(1)).alias("messages")))
            now = dt.datetime.now(dt.timezone.utc)
            report = ranges.agg(F.sum("messages").alias("messages"))
            report.show()
            write_batch(report, f"{run}/batch_counts", batch_id)
            rows = ranges.select("topic", F.lit(group_id).alias("group_id"), "partition",
                                 "from_offset", "until_offset",
                                 F.lit(now).cast("timestamp").alias("committed_at"))
            # Save the whole position table: this batch's ranges replace their
            # partitions' rows, other partitions keep theirs.
            snapshot = rows.unionByName(
                positions.join(rows.select(*STORE_KEY), STORE_KEY, "left_anti"))
            write_batch(snapshot.select(*OFFSET_STORE_SCHEMA.fieldNames()), saved_path, batch_id)
            record_progress(fresh, f"{run}/progress", batch_id)
            if offset_table is not None:
                upsert_rows(spark, rows, offset_table, STORE_KEY, batch_id)
        finally:
            fresh.unpersist()
            positions.unpersist()

    if processing_time:
        return start_batches(stream, handle, f"{run}/checkpoint", processing_time)
    try:
        drain(stream, handle, f"{run}/checkpoint")
    finally:
        store.unpersist()
    return None


def read_offset_table(spark: SparkSession, store: DataFrame, run: str, group_id: str,
                      topic: str) -> DataFrame:
    """The group's offset rows for the topic after the job: one per partition."""
    saved = read_latest_before(spark, f"{run}/offsets", OFFSET_STORE_SCHEMA, 1 << 62)
    return (_positions(store.select(*OFFSET_STORE_SCHEMA.fieldNames()), saved, group_id, topic)
            .select(*STORE_KEY, "from_offset", "until_offset"))


def read_batch_reports(spark: SparkSession, run: str) -> DataFrame:
    """Messages consumed by each non-empty batch (``batch_id``, ``messages``)."""
    return read_batches(spark, f"{run}/batch_counts",
                        T.StructType([T.StructField("messages", T.LongType())]))
