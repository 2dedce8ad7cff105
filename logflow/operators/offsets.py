"""Consumer offsets: current positions, resume points, lag, commit audits and the
ranges each batch consumed.

Offsets are exclusive at the top: ``until_offset`` is the next offset to read.
The offset store keeps a history of commits per (topic, group, partition);
the current position is the latest commit. Everything here aggregates per
topic partition, so results are small however large the topics are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.timebuckets import epoch_floor
from .offset_runs import PARTITION_KEY, offset_runs

STORE_KEY = ["topic", "group_id", "partition"]


def current_offsets(store: DataFrame) -> DataFrame:
    """The current row of each (topic, group_id, partition): latest ``committed_at``,
    ties by larger ``until_offset``, then larger ``from_offset``."""
    latest = F.max_by(F.struct("from_offset", "until_offset", "committed_at"),
                      F.struct("committed_at", "until_offset", "from_offset"))
    return (store.groupBy(*STORE_KEY).agg(latest.alias("_c"))
            .select(*STORE_KEY, "_c.from_offset", "_c.until_offset", "_c.committed_at"))


def partition_bounds(messages: DataFrame) -> DataFrame:
    """Per topic partition present in the messages: smallest offset and end (largest + 1)."""
    return messages.groupBy(*PARTITION_KEY).agg(
        F.min("offset").alias("first_offset"), (F.max("offset") + 1).alias("end_offset"))


def resume_points(store: DataFrame, bounds: DataFrame, group_id: str, topic: str) -> DataFrame:
    """Where ``group_id`` resumes in each partition of ``topic``: the stored position
    ('stored') or, for a partition it never committed, the earliest offset ('earliest').
    Stored rows of partitions absent from the topic are ignored."""
    current = (current_offsets(store.where((F.col("group_id") == group_id)
                                           & (F.col("topic") == topic)))
               .select("topic", "partition", "until_offset"))
    parts = bounds.where(F.col("topic") == topic)
    joined = parts.join(current, PARTITION_KEY, "left")
    return joined.select(
        "topic", "partition",
        F.coalesce("until_offset", "first_offset").alias("start_offset"),
        F.when(F.col("until_offset").isNotNull(), F.lit("stored"))
        .otherwise(F.lit("earliest")).alias("source"))


def from_start_offsets(starts: list[tuple[int, int]]) -> Column:
    """A filter for messages from their partition's start offset on, made of constants so
    that it reaches the scan; partitions without a start pass whole. ``starts`` holds a
    (partition, offset) pair per partition of one topic."""
    keep = F.lit(True)
    for partition, offset in starts:
        keep &= (F.col("partition") != partition) | (F.col("offset") >= offset)
    return keep


def messages_from(messages: DataFrame, starts: DataFrame) -> DataFrame:
    """Distinct messages at or above their partition's start offset.

    ``starts`` has one row per partition of one topic, few by the topic's nature; they
    become constants of the scan's filter. Partitions without a start are left out.
    """
    rows = starts.select("partition", "start_offset").collect()
    known = F.col("partition").isin([partition for partition, _ in rows])
    return messages.where(known & from_start_offsets(rows)).distinct()


def consumer_lag(store: DataFrame, bounds: DataFrame) -> DataFrame:
    """Per (group, topic) in the store and partition of that topic: end, committed
    position and lag (end minus committed, or minus the first offset if never committed)."""
    current = current_offsets(store).select("group_id", "topic", "partition", "until_offset")
    pairs = store.select("group_id", "topic").distinct()
    grid = pairs.join(bounds, "topic")
    joined = grid.join(current, ["group_id", "topic", "partition"], "left")
    lag = F.col("end_offset") - F.coalesce(F.col("until_offset"), F.col("first_offset"))
    return joined.select("group_id", "topic", "partition", "end_offset",
                         F.col("until_offset").alias("committed_offset"), lag.alias("lag"))


def commit_audit(store: DataFrame, bounds: DataFrame) -> DataFrame:
    """Classify each distinct commit against the one before it for the same key.

    status is the first that applies: unknown_partition, empty, beyond_end,
    repeat, gap, overlap, ok.
    """
    commits = store.groupBy(*STORE_KEY, "from_offset", "until_offset", "committed_at").agg(
        F.count(F.lit(1)).alias("copies"))
    w = Window.partitionBy(*STORE_KEY).orderBy("committed_at", "from_offset", "until_offset")
    with_prev = (commits
                 .withColumn("_prev_from", F.lag("from_offset").over(w))
                 .withColumn("_prev_until", F.lag("until_offset").over(w))
                 .join(bounds, PARTITION_KEY, "left"))
    status = (F.when(F.col("end_offset").isNull(), F.lit("unknown_partition"))
              .when(F.col("from_offset") == F.col("until_offset"), F.lit("empty"))
              .when(F.col("until_offset") > F.col("end_offset"), F.lit("beyond_end"))
              .when((F.col("from_offset") == F.col("_prev_from"))
                    & (F.col("until_offset") == F.col("_prev_until")), F.lit("repeat"))
              .when(F.col("from_offset") > F.col("_prev_until"), F.lit("gap"))
              .when(F.col("from_offset") < F.col("_prev_until"), F.lit("overlap"))
              .otherwise(F.lit("ok")))
    return with_prev.select(*STORE_KEY, "from_offset", "until_offset", "committed_at",
                            "copies", status.alias("status"))


def duplicate_deliveries(messages: DataFrame) -> DataFrame:
    """Per topic partition: rows, distinct offsets, offsets delivered more than once,
    and the extra rows. Counted in two partial aggregations, per offset and then per
    partition, so no partition's offsets are gathered in one place."""
    per_offset = messages.groupBy(*PARTITION_KEY, "offset").agg(F.count(F.lit(1)).alias("n"))
    return (per_offset.groupBy(*PARTITION_KEY)
            .agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("messages"),
                 F.sum((F.col("n") > 1).cast("long")).alias("duplicated"))
            .withColumn("extra_rows", F.col("rows") - F.col("messages")))


def batch_offset_ranges(messages: DataFrame, seconds: int = 10) -> DataFrame:
    """Per epoch-aligned batch of message time and topic partition: first offset,
    end (largest + 1) and distinct messages."""
    distinct = messages.select(epoch_floor("timestamp", seconds).alias("batch_start"),
                               *PARTITION_KEY, "offset").distinct()
    return distinct.groupBy("batch_start", *PARTITION_KEY).agg(
        F.min("offset").alias("from_offset"), (F.max("offset") + 1).alias("until_offset"),
        F.count(F.lit(1)).alias("messages"))


def interval_counts(messages: DataFrame, seconds: int = 10,
                    fill_idle: bool = True) -> DataFrame:
    """Distinct messages per epoch-aligned interval of message time; with
    ``fill_idle`` every interval between the first and the last is reported, 0 when idle.

    The interval grid is a distributed ``range`` over the interval numbers
    between the first and last busy interval; only those two numbers pass
    through the driver.
    """
    distinct = messages.select("topic", "partition", "offset", "timestamp").distinct()
    step = seconds * 1_000_000
    micros = F.unix_micros("timestamp")
    slot = ((micros - F.pmod(micros, F.lit(step))) / F.lit(step)).cast("long")
    counts = distinct.groupBy(slot.alias("slot")).agg(F.count(F.lit(1)).alias("messages"))
    as_start = F.timestamp_micros(F.col("slot") * F.lit(step)).alias("batch_start")
    if not fill_idle:
        return counts.select(as_start, "messages")
    lo, hi = messages.agg(F.min(slot), F.max(slot)).first()
    if lo is None:
        return counts.select(as_start, "messages")
    grid = counts.sparkSession.range(lo, hi + 1).withColumnRenamed("id", "slot")
    return (grid.join(counts, "slot", "left")
            .select(as_start, F.coalesce("messages", F.lit(0)).cast("long").alias("messages")))


def keyed_message_counts(messages: DataFrame) -> DataFrame:
    """Distinct messages per decoded key (NULL keys form one group), first and last time."""
    from ..functions.text import decode_utf8
    distinct = messages.select("partition", "offset", "timestamp",
                               decode_utf8("key").alias("key")).distinct()
    return distinct.groupBy("key").agg(F.count(F.lit(1)).alias("messages"),
                                       F.min("timestamp").alias("first_ts"),
                                       F.max("timestamp").alias("last_ts"))


def commit_rate_hourly(store: DataFrame) -> DataFrame:
    """Per consumer group, topic and UTC hour of commit: distinct commits and the offsets
    they cover (until - from), to spot stalled or lagging consumers."""
    commits = store.select(*STORE_KEY, "from_offset", "until_offset", "committed_at").distinct()
    return (commits.groupBy("group_id", "topic", epoch_floor("committed_at", 3600).alias("hour"))
            .agg(F.count(F.lit(1)).alias("commits"),
                 F.sum(F.col("until_offset") - F.col("from_offset")).alias("offsets_committed")))


EARLIEST = -2


def restart_positions(store: DataFrame, messages: DataFrame) -> DataFrame:
    """What a live reader needs to go on where each consumer group stopped.

    Per ``group_id`` and ``topic``: ``positions``, the reader's starting offsets as JSON with
    every partition of the topic (-2, the earliest, where the group has none), and ``unread``,
    the distinct messages from there on. Topics without messages are left out, as are names
    that no broker accepts.
    """
    runs = offset_runs(messages)
    current = current_offsets(store).select("group_id", *PARTITION_KEY, "until_offset")
    groups = (store.select("group_id", "topic").distinct()
              .where(F.col("topic").rlike(r"^[A-Za-z0-9._-]*\z")))
    parts = (groups.join(runs.toDF(*PARTITION_KEY, "first", "end"), "topic")
             .join(current, ["group_id", *PARTITION_KEY], "left"))
    start = F.coalesce("until_offset", F.lit(EARLIEST))
    unread = parts.groupBy("group_id", *PARTITION_KEY, start.alias("start")).agg(
        F.sum(F.greatest(F.lit(0), F.col("end") - F.greatest("first", start))).alias("n"))
    listed = F.array_sort(F.collect_list(F.struct("partition", "start")))
    named = F.transform(listed, lambda p: F.concat(
        F.lit('"'), p["partition"].cast("string"), F.lit('":'), p["start"].cast("string")))
    return unread.groupBy("group_id", "topic").agg(
        F.concat(F.lit('{"'), "topic", F.lit('":{'), F.array_join(named, ","), F.lit("}}"))
        .alias("positions"), F.sum("n").alias("unread"))
