"""Events delivered by a log agent: byte bodies with headers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import decode_utf8, trim_control
from ..functions.timebuckets import epoch_floor


def body_lines(events: DataFrame) -> DataFrame:
    """Decoded, trimmed body line and ``source`` header of every event with a body."""
    return (events.where(F.col("body").isNotNull())
            .select("received_at", F.col("headers").getItem("source").alias("source"),
                    trim_control(decode_utf8("body")).alias("line")))


def events_by_source(events: DataFrame) -> DataFrame:
    """Events per (minute of receipt, source), and how many had no usable body."""
    line = trim_control(decode_utf8("body"))
    empty = (F.col("body").isNull() | (line == "")).cast("long")
    return (events.groupBy(epoch_floor("received_at", 60).alias("minute"),
                           F.col("headers").getItem("source").alias("source"))
            .agg(F.count(F.lit(1)).alias("events"), F.sum(empty).alias("empty_bodies")))
