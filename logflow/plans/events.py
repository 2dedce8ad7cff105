"""Jobs over visit records with a block list, and over log-agent events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import agent as ag
from ..operators import blacklist as bl
from ..session import new_run_dir
from ..sinks.topics import publish
from ..sources.tables import read_table, stream_table
from ..streaming import agent as agent_jobs
from ..streaming import blacklist as blacklist_jobs

VISITS = "visit_lines"
BLOCKED = "blocked_names"
AGENT = "agent_events"


def blacklist_flag(spark: SparkSession, root: str) -> DataFrame:
    """Every valid visit record marked with whether its name is listed."""
    return bl.flag_visits(read_table(spark, root, VISITS), read_table(spark, root, BLOCKED))


def visits_blocked_as_of_arrival(spark: SparkSession, root: str) -> DataFrame:
    """Every valid visit record checked against the block list as it stood on arrival."""
    return bl.flag_visits_as_of_arrival(read_table(spark, root, VISITS),
                                        read_table(spark, root, BLOCKED))


def blacklist_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Visit records too malformed to check against the list."""
    return bl.visit_rejects(read_table(spark, root, VISITS))


def blocked_visit_counts(spark: SparkSession, root: str) -> DataFrame:
    """Records dropped per listed name, with first and last arrival."""
    return bl.blocked_visit_counts(blacklist_flag(spark, root))


def allowed_visits_daily(spark: SparkSession, root: str) -> DataFrame:
    """Passing visits per day and name."""
    kept = bl.filter_visits(read_table(spark, root, VISITS), read_table(spark, root, BLOCKED))
    return bl.allowed_visits_daily(kept)


def blacklist_filter_stream(spark: SparkSession, root: str,
                            run: str | None = None) -> DataFrame:
    """Visit records streamed through the block list loaded once at start."""
    run = run or new_run_dir(spark, "blacklist_filter_stream")
    blacklist_jobs.filter_stream(stream_table(spark, root, VISITS),
                                 read_table(spark, root, BLOCKED), run)
    return blacklist_jobs.read_kept(spark, run)


def table_to_topic_publish(spark: SparkSession, root: str,
                           topic: str = "visits-allowed") -> DataFrame:
    """Passing visit records published to a topic keyed by name; returns what was published."""
    run = new_run_dir(spark, "table_to_topic_publish")
    kept = bl.filter_visits(read_table(spark, root, VISITS), read_table(spark, root, BLOCKED))
    publish(bl.as_topic_messages(kept, topic), f"{run}/topic")
    return spark.read.parquet(f"{run}/topic").select("topic", "key", "value")


def agent_body_decode(spark: SparkSession, root: str) -> DataFrame:
    """Decoded, trimmed body lines of the agent's events."""
    return ag.body_lines(read_table(spark, root, AGENT))


def agent_events_by_source(spark: SparkSession, root: str) -> DataFrame:
    """Agent events per minute and source, with the count of unusable bodies."""
    return ag.events_by_source(read_table(spark, root, AGENT))


def agent_push_word_count(spark: SparkSession, root: str,
                          run: str | None = None) -> DataFrame:
    """Words of pushed event bodies per 10-second batch."""
    run = run or new_run_dir(spark, "agent_push_word_count")
    agent_jobs.push_word_counts(stream_table(spark, root, AGENT), run)
    return agent_jobs.read_batch_counts(spark, run)


def agent_pull_word_count(spark: SparkSession, root: str,
                          run: str | None = None) -> DataFrame:
    """Totals of words over all drained events, each event taken once."""
    run = run or new_run_dir(spark, "agent_pull_word_count")
    agent_jobs.drain_word_counts(stream_table(spark, root, AGENT), run)
    return agent_jobs.read_totals(spark, run)
