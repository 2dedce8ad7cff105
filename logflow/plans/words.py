"""Token-count jobs over typed socket lines, landed text files and word topics.

Streaming jobs run over the table as a stream of its Parquet files, or over any ``stream`` of the same
columns, such as a socket or a Kafka subscription. They drain it and return what their
sinks hold; batch jobs return a DataFrame directly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import COMMA, TAB
from ..operators import tokens as tk
from ..session import new_run_dir
from ..sinks.sql_tables import SqlTarget
from ..sources.streams import read_text_file
from ..sources.tables import read_table, stream_table
from ..streaming import textdrops as td
from ..streaming import topicwords as tw
from ..streaming import wordcount as wc

SOCKET = "socket_lines"
DROPS = "text_drops"
WORDFEED = "wordfeed_messages"


def _input(spark: SparkSession, root: str, table: str, stream: DataFrame | None) -> DataFrame:
    return stream_table(spark, root, table) if stream is None else stream


# ------------------------------------------------------------ socket lines

def socket_word_count(spark: SparkSession, root: str,
                      run: str | None = None, stream: DataFrame | None = None) -> DataFrame:
    """Tokens per 5-second arrival batch of socket lines; prints each batch's first counts."""
    run = run or new_run_dir(spark, "socket_word_count")
    wc.per_batch_counts(_input(spark, root, SOCKET, stream), f"{run}/counts", f"{run}/checkpoint",
                        seconds=5)
    return wc.read_per_batch_counts(spark, f"{run}/counts")


def running_word_count(spark: SparkSession, root: str,
                       run: str | None = None, stream: DataFrame | None = None) -> DataFrame:
    """Running total of every token since the stream started, kept in checkpointed state."""
    run = run or new_run_dir(spark, "running_word_count")
    wc.running_totals(_input(spark, root, SOCKET, stream), f"{run}/totals", f"{run}/checkpoint")
    return wc.read_running_totals(spark, f"{run}/totals")


def custom_state_word_count(spark: SparkSession, root: str,
                            run: str | None = None, stream: DataFrame | None = None) -> DataFrame:
    """Per 10-second arrival batch, the running total of each token occurring in it."""
    run = run or new_run_dir(spark, "custom_state_word_count")
    wc.custom_state_totals(_input(spark, root, SOCKET, stream), f"{run}/totals",
                           f"{run}/checkpoint")
    return wc.read_custom_state_totals(spark, f"{run}/totals")


def word_count_sql_append(spark: SparkSession, root: str,
                          run: str | None = None, stream: DataFrame | None = None,
                          target: SqlTarget | None = None) -> DataFrame:
    """Each 10-second batch's word counts appended to a SQL table (word, wordcount)."""
    run = run or new_run_dir(spark, "word_count_sql_append")
    target = target or SqlTarget(table="wordcount", path=f"{run}/wordcount")
    wc.append_batch_counts(_input(spark, root, SOCKET, stream), target, f"{run}/checkpoint")
    return wc.read_sql_table(spark, target, upserted=False)


def word_count_sql_upsert(spark: SparkSession, root: str,
                          run: str | None = None, stream: DataFrame | None = None,
                          target: SqlTarget | None = None) -> DataFrame:
    """One row per word with its running total, updated in place after each batch."""
    run = run or new_run_dir(spark, "word_count_sql_upsert")
    target = target or SqlTarget(table="wordcount", path=f"{run}/wordcount")
    wc.upsert_running_totals(_input(spark, root, SOCKET, stream), target, f"{run}/checkpoint")
    return wc.read_sql_table(spark, target, upserted=True)


def word_count_sql_view(spark: SparkSession, root: str,
                        run: str | None = None, stream: DataFrame | None = None) -> DataFrame:
    """Each 10-second batch counted by SQL over a per-batch view."""
    run = run or new_run_dir(spark, "word_count_sql_view")
    wc.sql_view_counts(_input(spark, root, SOCKET, stream), f"{run}/counts", f"{run}/checkpoint")
    return wc.read_per_batch_counts(spark, f"{run}/counts", count_col="total")


def windowed_word_count(spark: SparkSession, root: str) -> DataFrame:
    """Socket tokens over 30-second windows sliding every 10 seconds."""
    return tk.sliding_word_counts(read_table(spark, root, SOCKET), "arrived_at")


# ------------------------------------------------------------ landed text files

def line_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Every token of every landed line, by the delimiter of its file type."""
    return tk.line_tokens(read_table(spark, root, DROPS))


def file_word_count(spark: SparkSession, root: str, files: str | None = None) -> DataFrame:
    """Tab-separated token counts over the current .tsv files, exported as word:count lines; or
    over the text file or folder ``files``."""
    drops = read_table(spark, root, DROPS).where(F.col("path").endswith(".tsv"))
    lines = read_text_file(spark, files) if files else tk.latest_versions(drops)
    counts = tk.word_counts(tk.tokens(lines, delimiter=TAB))
    run = new_run_dir(spark, "file_word_count")
    counts.write.parquet(f"{run}/counts")
    stored = spark.read.parquet(f"{run}/counts")
    tk.export_lines(stored).write.text(f"{run}/export")
    return stored


def top_words(spark: SparkSession, root: str) -> DataFrame:
    """The hundred most frequent non-empty tokens over the current landed files."""
    current = tk.latest_versions(read_table(spark, root, DROPS))
    words = tk.line_tokens(current).select(F.col("token").alias("word")).where(F.col("word") != "")
    return tk.top_words(tk.word_counts(words))


def directory_word_count(spark: SparkSession, root: str,
                         run: str | None = None) -> DataFrame:
    """Comma-separated tokens per 10-second batch of newly arrived .csv files."""
    run = run or new_run_dir(spark, "directory_word_count")
    td.directory_counts(stream_table(spark, root, DROPS), run, suffix=".csv", delimiter=COMMA)
    return td.read_directory_counts(spark, run)


def log_relay_to_topic(spark: SparkSession, root: str, topic: str = "relay",
                       run: str | None = None) -> DataFrame:
    """Lines of newly closed files relayed to a topic, one message per line."""
    run = run or new_run_dir(spark, "log_relay_to_topic")
    td.relay_lines(stream_table(spark, root, DROPS), run, topic)
    return td.read_relayed(spark, run)


def growing_log_relay(spark: SparkSession, root: str, topic: str = "live",
                      run: str | None = None) -> DataFrame:
    """Finished lines of the log files in folder ``root`` relayed to a topic, each once, while
    the files grow; launch it again with the same ``run`` to go on."""
    run = run or new_run_dir(spark, "growing_log_relay")
    td.relay_growing_logs(spark, root, run, topic)
    return td.read_live_relay(spark, run)


# ------------------------------------------------------------ word topics

def topic_receiver_word_count(spark: SparkSession, root: str,
                              run: str | None = None, stream: DataFrame | None = None) -> DataFrame:
    """Words per 10-second batch of the word topic, consumed as a group; prints raw records."""
    run = run or new_run_dir(spark, "topic_receiver_word_count")
    tw.topic_word_counts(_input(spark, root, WORDFEED, stream), run, "wordfeed",
                         show_raw=10)
    return tw.read_topic_word_counts(spark, run)


def topic_direct_word_count(spark: SparkSession, root: str, run: str | None = None,
                            stream: DataFrame | None = None, start: str = "earliest") -> DataFrame:
    """Words per 10-second batch of the word topic, read by partition from the ``earliest`` offset
    or, with ``start="latest"``, from where the topic ends when the job is first run."""
    run = run or new_run_dir(spark, "topic_direct_word_count")
    messages = _input(spark, root, WORDFEED, stream)
    if start == "latest":
        messages = messages.where(tw.from_first_end(
            read_table(spark, root, WORDFEED).where(F.col("topic") == "wordfeed"), run))
    tw.topic_word_counts(messages, run, "wordfeed", show_raw=0)
    return tw.read_topic_word_counts(spark, run)
