"""Topic consumers.

In production the messages come from Kafka through Spark's ``kafka`` source,
which yields the same columns as ``schemas.MESSAGE_SCHEMA`` (plus
``timestampType``). Landed copies of topics (Parquet files of those columns)
are read with the same schema, so every operator works on either.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MESSAGE_COLUMNS = ["topic", "partition", "offset", "timestamp", "key", "value"]


def kafka_options(bootstrap_servers: str, topics: list[str], group_id: str | None = None,
                  starting_offsets: str | dict = "latest",
                  min_partitions: int | None = None) -> dict[str, str]:
    """Options of a subscription to ``topics``.

    ``group_id`` names the consumer group. ``starting_offsets`` is ``"earliest"``, ``"latest"``, or
    positions as JSON or as a ``{topic: {partition: offset}}`` map; it counts only while the
    query has no checkpoint. ``min_partitions`` sets the read parallelism.
    """
    if isinstance(starting_offsets, dict):
        starting_offsets = json.dumps({t: {str(p): int(o) for p, o in parts.items()}
                                       for t, parts in starting_offsets.items()})
    found = {"kafka.bootstrap.servers": bootstrap_servers, "subscribe": ",".join(topics),
             "startingOffsets": starting_offsets, "kafka.group.id": group_id,
             "minPartitions": str(min_partitions) if min_partitions else None}
    return {name: value for name, value in found.items() if value}


def kafka_stream(spark: SparkSession, bootstrap_servers: str, topics: list[str],
                 group_id: str | None = None, starting_offsets: str | dict = "latest",
                 min_partitions: int | None = None, options: dict[str, str] | None = None
                 ) -> DataFrame:
    """Subscribe to ``topics`` as a stream of messages; see ``kafka_options``. ``options`` are
    passed on to the source as they are."""
    own = kafka_options(bootstrap_servers, topics, group_id, starting_offsets, min_partitions)
    return (spark.readStream.format("kafka").options(**own, **(options or {})).load()
            .select(*MESSAGE_COLUMNS))


def only_topics(messages: DataFrame, topics: list[str] | str) -> DataFrame:
    """Messages of the given topic(s); the filter reaches the Parquet scan."""
    topics = [topics] if isinstance(topics, str) else topics
    return messages.where(F.col("topic").isin(topics))
