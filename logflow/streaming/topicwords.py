"""Word counts over a topic of text messages, per 10-second batch of message time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import SPACE, decode_utf8
from ..operators.offsets import from_start_offsets
from ..operators.tokens import batch_word_counts
from ..sinks.batch_dirs import read_batches, read_latest_before, write_batch
from .progress import PROGRESS_SCHEMA, record_progress, unseen_messages
from .runner import run_batches
from .wordcount import BATCH_COUNT_SCHEMA


def from_first_end(messages: DataFrame, run: str) -> Column:
    """A filter for messages behind those that ``messages`` of one topic hold when the job in
    ``run`` first starts; later starts use the positions saved then."""
    spark, saved = messages.sparkSession, f"{run}/start"
    if read_latest_before(spark, saved, PROGRESS_SCHEMA, 1).isEmpty():
        ends = messages.groupBy("topic", "partition").agg(
            F.min("offset").alias("from_offset"), (F.max("offset") + 1).alias("until_offset"))
        write_batch(ends, saved, 0)
    starts = read_latest_before(spark, saved, PROGRESS_SCHEMA, 1)
    return from_start_offsets(starts.select("partition", "until_offset").collect())


def topic_word_counts(stream: DataFrame, run: str, topic: str, seconds: int = 10,
                      show_raw: int = 10,
                      processing_time: str | None = None):
    """Count space-separated words of each message once, per ``seconds``-long batch
    of the message timestamp; optionally print each batch's first raw records."""
    spark = stream.sparkSession

    def handle(batch: DataFrame, batch_id: int) -> None:
        messages = batch.where(F.col("topic") == topic)
        if show_raw:
            messages.select(decode_utf8("key").alias("key"),
                            decode_utf8("value").alias("value")).show(show_raw, truncate=False)
        fresh = (unseen_messages(spark, messages, f"{run}/progress", batch_id)
                 .select("topic", "partition", "offset", "timestamp",
                         decode_utf8("value").alias("value"))
                 .where(F.col("value").isNotNull())
                 .distinct())
        write_batch(batch_word_counts(fresh, "timestamp", seconds, SPACE),
                    f"{run}/counts", batch_id)
        record_progress(messages, f"{run}/progress", batch_id)

    return run_batches(stream, handle, f"{run}/checkpoint", processing_time)


def read_topic_word_counts(spark: SparkSession, run: str) -> DataFrame:
    rows = read_batches(spark, f"{run}/counts", BATCH_COUNT_SCHEMA)
    return rows.groupBy("batch_start", "word").agg(F.sum("count").alias("count"))
