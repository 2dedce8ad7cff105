"""Streaming token counts: per arrival batch, running totals, custom per-word state,
and SQL-table sinks.

Lines arrive with an arrival instant (``time_col``). A "batch" of the count is
the epoch-aligned interval of that instant (5 or 10 seconds), which is what a
processing-time trigger of that length cuts from a live stream. Each
micro-batch counts per interval and writes under its batch id; readers add up
the rows of an interval that happened to straddle two micro-batches.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from ..functions.text import SPACE, split_tokens
from ..functions.timebuckets import epoch_floor
from ..operators.tokens import batch_word_counts
from ..sinks.batch_dirs import read_batches, read_latest_before, write_batch
from ..sinks.console import show_batch
from ..sinks.sql_tables import SqlTarget, append_rows, read_upserted, upsert_rows
from .runner import run_batches

# The pandas functions below run on executors; shipping them by value means
# executors need pandas but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BATCH_COUNT_SCHEMA = T.StructType([
    T.StructField("batch_start", T.TimestampType()),
    T.StructField("word", T.StringType()),
    T.StructField("count", T.LongType()),
])
TOTAL_SCHEMA = T.StructType([
    T.StructField("word", T.StringType()),
    T.StructField("total", T.LongType()),
])


def _show(df: DataFrame, header: str, rows: int) -> None:
    show_batch(df, header, rows)


# ------------------------------------------------------------ counts per batch

def per_batch_counts(stream: DataFrame, out: str, checkpoint: str, time_col: str = "arrived_at",
                     seconds: int = 5, delimiter: str = SPACE, value_col: str = "value",
                     show_rows: int = 10,
                     processing_time: str | None = None):
    """Count tokens per ``seconds``-long arrival batch and print each batch's first counts."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        counts = batch_word_counts(batch, time_col, seconds, delimiter, value_col).persist()
        try:
            if show_rows:
                _show(counts, f"Batch {batch_id}", show_rows)
            write_batch(counts, out, batch_id)
        finally:
            counts.unpersist()

    return run_batches(stream, handle, checkpoint, processing_time)


def read_per_batch_counts(spark: SparkSession, out: str, count_col: str = "count") -> DataFrame:
    rows = read_batches(spark, out, BATCH_COUNT_SCHEMA)
    return (rows.groupBy("batch_start", "word").agg(F.sum("count").alias(count_col)))


def sql_view_counts(stream: DataFrame, out: str, checkpoint: str, time_col: str = "arrived_at",
                    seconds: int = 10, view: str = "words", show_rows: int = 20,
                    processing_time: str | None = None):
    """Register each batch's tokens as a view and count them with SQL, showing the result."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        words = batch.select(epoch_floor(time_col, seconds).alias("batch_start"),
                             F.explode(split_tokens("value", SPACE)).alias("word"))
        words.createOrReplaceTempView(view)
        counts = batch.sparkSession.sql(
            f"SELECT batch_start, word, count(*) AS count FROM {view} GROUP BY batch_start, word"
        ).persist()
        try:
            _show(counts, f"Batch {batch_id}", show_rows)
            write_batch(counts, out, batch_id)
        finally:
            counts.unpersist()

    return run_batches(stream, handle, checkpoint, processing_time)


# ------------------------------------------------------------ running totals

def running_totals(stream: DataFrame, out: str, checkpoint: str, value_col: str = "value",
                   delimiter: str = SPACE,
                   processing_time: str | None = None):
    """Running count of every token since the stream started.

    The count lives in the streaming state of the checkpoint; after each batch
    every token seen so far is written with its total (complete output).
    """
    counts = (stream.select(F.explode(split_tokens(value_col, delimiter)).alias("word"))
              .groupBy("word").agg(F.count(F.lit(1)).alias("total")))
    return run_batches(counts, lambda batch, batch_id: write_batch(batch, out, batch_id),
                       checkpoint, processing_time, output_mode="complete")


def read_running_totals(spark: SparkSession, out: str) -> DataFrame:
    """The newest totals; only their folder is read."""
    return read_latest_before(spark, out, TOTAL_SCHEMA, 1 << 62)


# ------------------------------------------------------------ custom per-word state

_PARTIAL_SCHEMA = T.StructType([
    T.StructField("batch_start", T.TimestampType()),
    T.StructField("word", T.StringType()),
    T.StructField("n", T.LongType()),
])
_STATE_OUT_SCHEMA = T.StructType([*_PARTIAL_SCHEMA.fields, T.StructField("total", T.LongType())])
_STATE_SCHEMA = T.StructType([T.StructField("total", T.LongType())])


def _combine_partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Map-side combine inside each Arrow batch: (batch_start, word) -> n."""
    for pdf in batches:
        if len(pdf):
            yield (pdf.groupby(["batch_start", "word"], sort=False, dropna=False).size()
                   .rename("n").reset_index())


def _update_word_total(key, partials: Iterator[pd.DataFrame], state):
    """Add a word's new occurrences to its stored total, emitting for every arrival batch
    how often the word occurred and the total that was reached. Takes one frame at a time."""
    (word,) = key
    total = state.get[0] if state.exists else 0
    for partial in partials:
        counts = partial.groupby("batch_start", sort=True)["n"].sum()
        running = counts.cumsum() + total
        total = int(running.iloc[-1]) if len(running) else total
        yield pd.DataFrame({"batch_start": counts.index, "word": word, "n": counts.to_numpy(),
                            "total": running.to_numpy()})
    state.update((total,))


def custom_state_totals(stream: DataFrame, out: str, checkpoint: str,
                        time_col: str = "arrived_at", seconds: int = 10,
                        value_col: str = "value",
                        processing_time: str | None = None):
    """Per arrival batch, the running total of each token that occurred in it.

    Each word's total is kept in the query's state by a user update function
    (no timeout, so a word's state is visited only when it occurs again).
    Occurrences are combined per task before the state step, so a frequent
    word reaches its update function as a handful of partial counts.
    """
    words = stream.select(epoch_floor(time_col, seconds).alias("batch_start"),
                          F.explode(split_tokens(value_col, SPACE)).alias("word"))
    partial = words.mapInPandas(_combine_partial, _PARTIAL_SCHEMA)
    totals = partial.groupBy("word").applyInPandasWithState(
        _update_word_total, _STATE_OUT_SCHEMA, _STATE_SCHEMA, "append",
        GroupStateTimeout.NoTimeout)
    return run_batches(totals, lambda batch, batch_id: write_batch(batch, out, batch_id),
                       checkpoint, processing_time)


def read_custom_state_totals(spark: SparkSession, out: str) -> DataFrame:
    """The totals in order of arrival batches, also if their lines were read out of order."""
    counts = (read_batches(spark, out, _STATE_OUT_SCHEMA)
              .groupBy("batch_start", "word").agg(F.sum("n").alias("n")))
    so_far = Window.partitionBy("word").orderBy("batch_start")
    return counts.select("batch_start", "word", F.sum("n").over(so_far).alias("total"))


# ------------------------------------------------------------ SQL table sinks

WORDCOUNT_APPEND_SCHEMA = T.StructType([
    T.StructField("batch_start", T.TimestampType()),
    T.StructField("word", T.StringType()),
    T.StructField("wordcount", T.IntegerType()),
])
WORDCOUNT_UPSERT_SCHEMA = T.StructType([
    T.StructField("word", T.StringType()),
    T.StructField("wordcount", T.LongType()),
])


def append_batch_counts(stream: DataFrame, target: SqlTarget, checkpoint: str,
                        time_col: str = "arrived_at", seconds: int = 10,
                        processing_time: str | None = None):
    """Append each arrival batch's (batch_start, word, wordcount) rows to a SQL table. An
    arrival batch that falls into two micro-batches has rows from both, to be added up."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        counts = batch_word_counts(batch, time_col, seconds)
        append_rows(counts.select("batch_start", "word", F.col("count").cast("int").alias("wordcount")),
                    target, batch_id)

    return run_batches(stream, handle, checkpoint, processing_time)


def upsert_running_totals(stream: DataFrame, target: SqlTarget, checkpoint: str,
                          processing_time: str | None = None):
    """Keep one row per word with its running total in a SQL table.

    The totals are streaming state; each batch writes the words whose total
    changed (update output). Writing totals rather than increments makes a
    replayed batch leave the table unchanged.
    """
    spark = stream.sparkSession
    counts = (stream.select(F.explode(split_tokens("value", SPACE)).alias("word"))
              .groupBy("word").agg(F.count(F.lit(1)).alias("wordcount")))

    def handle(batch: DataFrame, batch_id: int) -> None:
        upsert_rows(spark, batch, target, "word", batch_id)

    return run_batches(counts, handle, checkpoint, processing_time, output_mode="update")


def read_sql_table(spark: SparkSession, target: SqlTarget, upserted: bool) -> DataFrame:
    """``word`` and ``wordcount``: one row per word, or per arrival batch and word."""
    if target.is_jdbc:
        rows = (spark.read.format("jdbc")
                .options(url=target.url, dbtable=target.table, **target.options).load())
    elif upserted:
        rows = read_upserted(spark, target, "word", WORDCOUNT_UPSERT_SCHEMA)
    else:
        rows = read_batches(spark, target.path, WORDCOUNT_APPEND_SCHEMA)
    if upserted:
        return rows
    return (rows.groupBy("batch_start", "word")
            .agg(F.sum("wordcount").cast("int").alias("wordcount")).drop("batch_start"))
