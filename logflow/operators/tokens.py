"""Token counting over text lines: per file set, per arrival batch, per window, top-k.

Tokens are produced with ``functions.text.split_tokens`` (JVM line-splitting
rules) and counted with ``groupBy().count()``, which aggregates partially in
every task before the shuffle, so a very frequent token costs one partial row
per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import SPACE, split_tokens, split_tokens_by_path
from ..functions.timebuckets import epoch_floor


def tokens(lines: DataFrame, value_col: str = "value", delimiter: str = SPACE,
           keep: list[str] | None = None) -> DataFrame:
    """One row per token (column ``word``), with the ``keep`` columns of its line."""
    return lines.select(*(keep or []), F.explode(split_tokens(value_col, delimiter)).alias("word"))


def word_counts(words: DataFrame, total_col: str = "total") -> DataFrame:
    """Occurrences of each distinct token."""
    return words.groupBy("word").agg(F.count(F.lit(1)).alias(total_col))


def batch_word_counts(lines: DataFrame, time_col: str, seconds: int,
                      delimiter: str = SPACE, value_col: str = "value",
                      count_col: str = "count") -> DataFrame:
    """Token counts per epoch-aligned ``seconds``-long batch of ``time_col``."""
    words = lines.select(epoch_floor(time_col, seconds).alias("batch_start"),
                         F.explode(split_tokens(value_col, delimiter)).alias("word"))
    return words.groupBy("batch_start", "word").agg(F.count(F.lit(1)).alias(count_col))


def sliding_word_counts(lines: DataFrame, time_col: str, length: str = "30 seconds",
                        slide: str = "10 seconds", delimiter: str = SPACE,
                        value_col: str = "value") -> DataFrame:
    """Token counts over sliding windows whose length is a multiple of the slide. Tokens are
    counted once per slide; only these counts are spread over the windows."""
    words = lines.select(F.window(time_col, slide).start.alias("at"),
                         F.explode(split_tokens(value_col, delimiter)).alias("word"))
    counts = words.groupBy("at", "word").agg(F.count(F.lit(1)).alias("n"))
    return (counts.groupBy(F.window("at", length, slide).start.alias("window_start"), "word")
            .agg(F.sum("n").alias("count")))


def line_tokens(drops: DataFrame) -> DataFrame:
    """Every token of every landed line with its 0-based position, the delimiter
    chosen by the file suffix (.csv comma, .tsv tab, .txt space)."""
    return drops.select("path", "modified_at", "line_no",
                        F.posexplode(split_tokens_by_path("value", "path")).alias("pos", "token"))


def _version_of_each_path(drops: DataFrame, pick) -> DataFrame:
    chosen = drops.groupBy("path").agg(pick("modified_at").alias("modified_at"))
    return drops.join(chosen, ["path", "modified_at"], "left_semi")


def latest_versions(drops: DataFrame) -> DataFrame:
    """Lines of each path's version with the latest ``modified_at``.

    The per-path choice is an aggregate with one row per file; joining it back
    is a semi join that adaptive execution broadcasts when the file list is small.
    """
    return _version_of_each_path(drops, F.max)


def earliest_versions(drops: DataFrame) -> DataFrame:
    """Lines of each path's first version: later rewrites of a seen path are ignored."""
    return _version_of_each_path(drops, F.min)


def top_words(counts: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most frequent tokens, ties by token in UTF-8 byte order, ranked from 1."""
    w = Window.orderBy(F.col("total").desc(), F.col("word"))
    return (counts.orderBy(F.col("total").desc(), F.col("word")).limit(k)
            .withColumn("rank", F.row_number().over(w).cast("int"))
            .select("rank", "word", "total"))


def export_lines(counts: DataFrame, total_col: str = "total") -> DataFrame:
    """``word:count`` text lines of a count table."""
    return counts.select(F.concat_ws(":", "word", F.col(total_col).cast("string")).alias("value"))
