"""Block-list filtering of visit records ``<yyyyMMdd>,<name>[,...]``.

A record is valid when a non-comma character follows its first run of commas;
its name is then the second comma field (empty when two commas meet). Names
match the list exactly, byte for byte. Malformed records are separated out
before matching, because an anti join would let a NULL name through.

The list is de-duplicated, and Spark picks the join by its size in bytes: a short
list is broadcast, and for a long one skewed partitions of heavy names are split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .asof import as_of_join

VALID_VISIT_PATTERN = r"^[^,]*,+[^,]"


def is_valid_visit(value: str = "value"):
    return F.col(value).rlike(VALID_VISIT_PATTERN)


def visit_name(value: str = "value"):
    """Second comma field of a valid record."""
    return F.get(F.split(F.col(value), ","), F.lit(1))


def visit_day(value: str = "value"):
    """First comma field as written (may be empty)."""
    return F.get(F.split(F.col(value), ","), F.lit(0))


def valid_visits(visits: DataFrame) -> DataFrame:
    """Valid records with their ``name``."""
    return visits.where(is_valid_visit()).withColumn("name", visit_name())


def visit_rejects(visits: DataFrame) -> DataFrame:
    """Records too malformed to check (NULL values included)."""
    return visits.where(~F.coalesce(is_valid_visit(), F.lit(False)))


def listed_names(blocked: DataFrame, name_col: str = "name") -> DataFrame:
    """The block list as distinct names (repeats are irrelevant)."""
    return blocked.select(F.col(name_col).alias("name")).where(F.col("name").isNotNull()).distinct()


def flag_visits(visits: DataFrame, blocked: DataFrame) -> DataFrame:
    """Every valid record with ``name`` and ``blocked`` (true when the name is listed)."""
    names = listed_names(blocked).withColumn("blocked", F.lit(True))
    flagged = valid_visits(visits).join(names, ["name"], "left")
    return flagged.select(*visits.columns, "name",
                          F.coalesce(F.col("blocked"), F.lit(False)).alias("blocked"))


def flag_visits_as_of_arrival(visits: DataFrame, blocked: DataFrame) -> DataFrame:
    """Every valid record with ``name``, ``blocked`` and ``listed_at``: the latest listing of its
    name made by the time the record arrived. Only records of names that are listed at some
    time are sorted by time."""
    flagged = flag_visits(visits, blocked)
    never = flagged.where(~F.col("blocked")).withColumn("listed_at", F.lit(None).cast("timestamp"))
    found = as_of_join(flagged.where(F.col("blocked")).drop("blocked"),
                       blocked.select("name", "listed_at"), "name", "arrived_at", "listed_at")
    return never.unionByName(found.withColumn("blocked", F.col("listed_at").isNotNull()))


def filter_visits(visits: DataFrame, blocked: DataFrame) -> DataFrame:
    """Valid records whose name is not listed, passed through unchanged."""
    kept = valid_visits(visits).join(listed_names(blocked), ["name"], "left_anti")
    return kept.select(*visits.columns)


def blocked_visit_counts(flagged: DataFrame) -> DataFrame:
    """Per listed name: dropped records and the first and last arrival among them."""
    return (flagged.where(F.col("blocked"))
            .groupBy("name")
            .agg(F.count(F.lit(1)).alias("dropped"), F.min("arrived_at").alias("first_arrival"),
                 F.max("arrived_at").alias("last_arrival")))


def allowed_visits_daily(kept: DataFrame) -> DataFrame:
    """Passing records per (day as written, name)."""
    return (kept.select(visit_day().alias("day"), visit_name().alias("name"))
            .groupBy("day", "name").agg(F.count(F.lit(1)).alias("visits")))


def as_topic_messages(kept: DataFrame, topic: str) -> DataFrame:
    """Passing records as topic messages keyed by name (UTF-8 key and value)."""
    return kept.select(F.lit(topic).alias("topic"),
                       visit_name().cast("binary").alias("key"),
                       F.col("value").cast("binary").alias("value"))


def blacklist_transform(blocked: DataFrame):
    """The filter as a per-batch hook: ``batch.transform(blacklist_transform(blocked))``."""
    return lambda visits: filter_visits(visits, blocked)
