"""Block-list filtering of a visit stream.

The list is read, de-duplicated and cached once when the job starts; every
batch first moves malformed records to a rejects table and then drops the
records whose name is listed, passing the rest through unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import blacklist as bl
from ..sinks.batch_dirs import read_batches, write_batch
from ..sources.schemas import VISIT_LINE_SCHEMA
from .runner import drain, start_batches


def filter_stream(visits: DataFrame, blocked: DataFrame, run: str,
                  processing_time: str | None = None):
    names = bl.listed_names(blocked).persist()

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(bl.visit_rejects(batch), f"{run}/rejects", batch_id)
        write_batch(batch.transform(bl.blacklist_transform(names)), f"{run}/kept", batch_id)

    if processing_time:
        return start_batches(visits, handle, f"{run}/checkpoint", processing_time)
    try:
        drain(visits, handle, f"{run}/checkpoint")
    finally:
        names.unpersist()
    return None


def read_kept(spark: SparkSession, run: str) -> DataFrame:
    return read_batches(spark, f"{run}/kept", VISIT_LINE_SCHEMA).drop("batch_id")


def read_rejects(spark: SparkSession, run: str) -> DataFrame:
    return read_batches(spark, f"{run}/rejects", VISIT_LINE_SCHEMA).drop("batch_id")
