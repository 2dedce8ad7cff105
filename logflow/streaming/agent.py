"""Word counts over log-agent events landed with a fixed envelope schema.

The agent lands events (headers and a byte body) in a folder or topic; the job
reads them as a stream, so an event is processed once: the checkpoint marks it
as taken only after its batch has been written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import SPACE
from ..operators.agent import body_lines
from ..operators.tokens import batch_word_counts
from ..sinks.batch_dirs import read_batches, write_batch
from .runner import drain, start_batches
from .wordcount import BATCH_COUNT_SCHEMA


def push_word_counts(events: DataFrame, run: str, seconds: int = 10,
                     processing_time: str | None = None):
    """Words of event bodies per ``seconds``-long batch of receipt time."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        counts = batch_word_counts(body_lines(batch), "received_at", seconds, SPACE, "line")
        write_batch(counts, f"{run}/counts", batch_id)

    if processing_time:
        return start_batches(events, handle, f"{run}/checkpoint", processing_time)
    drain(events, handle, f"{run}/checkpoint")
    return None


def drain_word_counts(events: DataFrame, run: str) -> None:
    """One run: process every event available now, then stop. Later runs with the
    same ``run`` folder take only events not yet processed."""
    push_word_counts(events, run)


def read_batch_counts(spark: SparkSession, run: str) -> DataFrame:
    rows = read_batches(spark, f"{run}/counts", BATCH_COUNT_SCHEMA)
    return rows.groupBy("batch_start", "word").agg(F.sum("count").alias("count"))


def read_totals(spark: SparkSession, run: str) -> DataFrame:
    rows = read_batches(spark, f"{run}/counts", BATCH_COUNT_SCHEMA)
    return rows.groupBy("word").agg(F.sum("count").alias("total"))
