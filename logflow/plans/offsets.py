"""Offset-tracking jobs over the offset store and the landed topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import offsets as off
from ..operators.offset_runs import commit_coverage
from ..session import new_run_dir
from ..sources.tables import read_table, stream_table
from ..streaming import messagecounts as mc

STORE = "offset_store"
TOPIC_TABLES = ["weblog_messages", "wordfeed_messages"]


def _all_messages(spark: SparkSession, root: str, columns: list[str]) -> DataFrame:
    frames = [read_table(spark, root, t).select(*columns) for t in TOPIC_TABLES]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _bounds(spark: SparkSession, root: str) -> DataFrame:
    return off.partition_bounds(_all_messages(spark, root, ["topic", "partition", "offset"]))


def current_offsets(spark: SparkSession, root: str) -> DataFrame:
    """Current position of each group, topic and partition from the commit history."""
    return off.current_offsets(read_table(spark, root, STORE))


def stored_offsets_load(spark: SparkSession, root: str, group_id: str = "clicks-counter",
                        topic: str = "weblog") -> DataFrame:
    """Where a consumer group resumes in each partition of a topic."""
    return off.resume_points(read_table(spark, root, STORE), _bounds(spark, root), group_id, topic)


def resume_from_stored_offsets(spark: SparkSession, root: str, group_id: str = "clicks-counter",
                               topic: str = "weblog") -> DataFrame:
    """Exactly the messages a restarted consumer group still has to read."""
    starts = stored_offsets_load(spark, root, group_id, topic)
    messages = _all_messages(spark, root, ["topic", "partition", "offset", "timestamp", "key",
                                           "value"]).where(F.col("topic") == topic)
    return off.messages_from(messages, starts)


def consumer_lag(spark: SparkSession, root: str) -> DataFrame:
    """How far each group's stored position trails the end of each partition."""
    return off.consumer_lag(read_table(spark, root, STORE), _bounds(spark, root))


def offset_commit_audit(spark: SparkSession, root: str) -> DataFrame:
    """Commit history checked for repeats, empty ranges, gaps, overlaps and impossible positions."""
    return off.commit_audit(read_table(spark, root, STORE), _bounds(spark, root))


def offset_commit_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Which offsets each consumer group committed never, once or several times."""
    return commit_coverage(read_table(spark, root, STORE),
                           _all_messages(spark, root, ["topic", "partition", "offset"]))


def duplicate_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Landed messages delivered more than once, per topic partition."""
    return off.duplicate_deliveries(_all_messages(spark, root, ["topic", "partition", "offset"]))


def keyed_message_counts(spark: SparkSession, root: str, topic: str = "burst") -> DataFrame:
    """Distinct messages per message key of the keyed topic."""
    messages = read_table(spark, root, "wordfeed_messages").where(F.col("topic") == topic)
    return off.keyed_message_counts(messages)


def topic_message_count(spark: SparkSession, root: str, topic: str = "ticks") -> DataFrame:
    """Messages per 10-second interval, zero for idle intervals."""
    messages = read_table(spark, root, "wordfeed_messages").where(F.col("topic") == topic)
    return off.interval_counts(messages, 10)


def replay_from_start_count(spark: SparkSession, root: str, topic: str = "burst") -> DataFrame:
    """One launch that reads the topic from its earliest offset and saves no progress."""
    run = new_run_dir(spark, "replay_from_start_count")
    mc.count_from_start(stream_table(spark, root, "wordfeed_messages"), run, topic)
    return mc.read_partition_counts(spark, run)


def checkpoint_resume_count(spark: SparkSession, root: str, topic: str = "burst",
                            run: str | None = None) -> DataFrame:
    """Messages per 10-second batch, resumable from a checkpoint without loss or repeats."""
    run = run or new_run_dir(spark, "checkpoint_resume_count")
    mc.batch_message_counts(stream_table(spark, root, "wordfeed_messages"), run, topic)
    return mc.read_batch_message_counts(spark, run)


def offset_range_report(spark: SparkSession, root: str, topic: str = "burst",
                        run: str | None = None) -> DataFrame:
    """Offset range each 10-second batch consumed from each topic partition."""
    run = run or new_run_dir(spark, "offset_range_report")
    mc.batch_offset_ranges(stream_table(spark, root, "wordfeed_messages"), run, topic)
    return mc.read_batch_offset_ranges(spark, run)


def offset_table_resume(spark: SparkSession, root: str, group_id: str = "clicks-counter",
                        topic: str = "weblog", run: str | None = None) -> DataFrame:
    """Resume from stored offsets, count messages per batch, store each batch's ranges."""
    run = run or new_run_dir(spark, "offset_table_resume")
    store = read_table(spark, root, STORE)
    mc.resume_with_offset_table(stream_table(spark, root, "weblog_messages"), store, run,
                                group_id, topic)
    return mc.read_offset_table(spark, store, run, group_id, topic)


def restart_positions(spark: SparkSession, root: str) -> DataFrame:
    """Start positions for a live reader of each consumer group and topic, with its backlog."""
    return off.restart_positions(read_table(spark, root, STORE),
                                 _all_messages(spark, root, ["topic", "partition", "offset"]))


def commit_rate_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Commits and committed offsets per consumer group, topic and hour."""
    return off.commit_rate_hourly(read_table(spark, root, STORE))
