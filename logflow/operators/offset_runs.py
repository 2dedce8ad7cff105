"""Sets of message offsets as runs ``[from_offset, until_offset)`` per topic partition.

A topic's offsets are nearly gapless, so a set of any size is a short table with one row per
stretch between gaps. Offsets are gathered in buckets first, so that no task holds a whole partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PARTITION_KEY = ["topic", "partition"]
RUN = ["from_offset", "until_offset"]
_BUCKET_BITS = 15


def _bucket(offset: str = "offset") -> Column:
    return F.shiftright(offset, _BUCKET_BITS)


def merge_runs(runs: DataFrame) -> DataFrame:
    """The same offsets in as few runs as possible: those that overlap or adjoin become one."""
    order = Window.partitionBy(*PARTITION_KEY).orderBy(*RUN)
    before = F.max("until_offset").over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce((F.col("from_offset") > before).cast("int"), F.lit(1))
    return (runs.withColumn("_begins", begins).withColumn("_run", F.sum("_begins").over(order))
            .groupBy(*PARTITION_KEY, "_run")
            .agg(F.min("from_offset").alias("from_offset"),
                 F.max("until_offset").alias("until_offset"))
            .select(*PARTITION_KEY, *RUN))


def offset_runs(messages: DataFrame) -> DataFrame:
    """The distinct offsets of ``messages`` as runs."""
    gathered = messages.groupBy(*PARTITION_KEY, _bucket().alias("_bucket")).agg(
        F.sort_array(F.collect_set("offset")).alias("o"))
    ends = F.expr("arrays_zip(filter(o, (x, i) -> i = 0 OR get(o, i - 1) < x - 1), transform("
                  "filter(o, (x, i) -> i = size(o) - 1 OR get(o, i + 1) > x + 1), x -> x + 1))")
    runs = gathered.select(*PARTITION_KEY, F.inline(ends)).toDF(*PARTITION_KEY, *RUN)
    return merge_runs(runs)


def outside_runs(messages: DataFrame, runs: DataFrame) -> DataFrame:
    """The messages whose offset lies in none of ``runs``, repeats kept."""
    first = F.shiftleft(F.col("_bucket"), _BUCKET_BITS)
    known = (messages.select(*PARTITION_KEY, _bucket().alias("_bucket")).distinct()
             .join(runs.select(*PARTITION_KEY, *RUN), PARTITION_KEY)
             .where((F.col("until_offset") > first)
                    & (F.col("from_offset") < first + (1 << _BUCKET_BITS)))
             .groupBy(*PARTITION_KEY, "_bucket")
             .agg(F.collect_list(F.struct(*RUN)).alias("_known")))
    within = F.exists("_known", lambda run: (F.col("offset") >= run["from_offset"])
                      & (F.col("offset") < run["until_offset"]))
    return (messages.withColumn("_bucket", _bucket())
            .join(known, [*PARTITION_KEY, "_bucket"], "left")
            .where(~F.coalesce(within, F.lit(False))).select(*messages.columns))


def commit_coverage(store: DataFrame, messages: DataFrame) -> DataFrame:
    """How often each consumer group committed which offsets.

    Per topic, group and partition: runs of offsets that equally many commits cover, from the
    smallest to the largest offset that has a message or a commit, with the distinct ``messages``
    in each. A commit is a distinct row of ``store`` that covers at least one offset. The ends of
    commits and of message runs are swept in order; no single offset is looked at.
    """
    owner = ["topic", "group_id", "partition"]
    commits = store.select(*owner, *RUN, "committed_at").distinct().where(
        "until_offset > from_offset").select(*owner, *RUN, F.lit(1).alias("commits"),
                                             F.lit(0).alias("held"))
    stored = (store.select("topic", "group_id").distinct().join(offset_runs(messages), "topic")
              .select(*owner, *RUN, F.lit(0).alias("commits"), F.lit(1).alias("held")))
    ends = (commits.unionByName(stored).select(*owner, F.inline(F.array(
        F.struct(F.col("from_offset").alias("at"), "commits", "held"),
        F.struct(F.col("until_offset").alias("at"), (-F.col("commits")).alias("commits"),
                 (-F.col("held")).alias("held")))))
        .groupBy(*owner, "at").agg(F.sum("commits").alias("commits"), F.sum("held").alias("held")))
    order = Window.partitionBy(*owner).orderBy("at")
    parts = ends.select(*owner, "at", F.lead("at").over(order).alias("next"),
                        F.sum("commits").over(order).alias("commits"),
                        F.sum("held").over(order).alias("held")).where("next IS NOT NULL")
    begins = F.coalesce((F.col("commits") != F.lag("commits").over(order)).cast("int"), F.lit(1))
    return (parts.withColumn("_begins", begins).withColumn("_run", F.sum("_begins").over(order))
            .groupBy(*owner, "_run", "commits")
            .agg(F.min("at").alias("from_offset"), F.max("next").alias("until_offset"),
                 F.sum(F.col("held") * (F.col("next") - F.col("at"))).alias("messages"))
            .select(*owner, *RUN, "commits", "messages"))
