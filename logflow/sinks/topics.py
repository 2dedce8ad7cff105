"""Publishing rows to a topic.

With ``format="kafka"`` the rows go to a broker through Spark's Kafka sink
(``topic``, ``key``, ``value`` columns; connection settings in ``options``).
With ``format="parquet"`` the same columns are landed as Parquet files in a
folder, which is how a topic is handed to a consumer that reads landed files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

MESSAGE_OUT_COLUMNS = ["topic", "key", "value"]


def publish(df: DataFrame, target: str, format: str = "parquet",
            options: dict[str, str] | None = None, mode: str = "append") -> None:
    """Write ``topic, key, value`` rows (plus any extra columns for landed files)."""
    if format == "kafka":
        (df.select(*MESSAGE_OUT_COLUMNS).write.format("kafka")
         .options(**(options or {})).save())
        return
    df.write.mode(mode).options(**(options or {})).format(format).save(target)


def publish_batch(df: DataFrame, target: str, batch_id: int, format: str = "parquet",
                  options: dict[str, str] | None = None) -> None:
    """Publish one streaming batch. Landed files are written per batch with
    overwrite, so a replayed batch is published once; a broker sink is
    at-least-once, like any Kafka producer."""
    if format == "kafka":
        publish(df, target, "kafka", options)
        return
    df.write.mode("overwrite").options(**(options or {})).format(format) \
        .save(f"{target.rstrip('/')}/batch_id={int(batch_id)}")
