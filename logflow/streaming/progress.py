"""Which topic messages a job has consumed, exactly, kept next to its outputs.

Every batch writes the whole set of consumed offsets as runs per topic partition. Offsets are nearly
gapless, so the record stays short however many messages it covers, and a batch reads only the
newest one. A message is new if no run holds its offset, in whatever order offsets arrive, so
redelivered copies are dropped and nothing else is. A replayed batch reads the record of the batch
before it and writes its own again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.offset_runs import merge_runs, offset_runs, outside_runs
from ..sinks import counter_store as cs
from ..sinks.batch_dirs import read_batches_before, read_latest_before, write_batch
from .runner import last_committed_batch

PROGRESS_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("from_offset", T.LongType()),
    T.StructField("until_offset", T.LongType()),
])


def _compacted_through(spark: SparkSession, table: str) -> int:
    row = cs.ledger(spark, f"{table}_compacted").orderBy(F.col("version").desc()) \
        .select("batch").first()
    return -1 if row is None else int(row[0].split(":", 1)[1])


def records_before(spark: SparkSession, table: str, schema: T.StructType,
                   batch_id: int) -> DataFrame:
    """Rows that batches before ``batch_id`` recorded in ``table``: the compacted rows (when
    they cover only earlier batches) and those of the batches after them."""
    through = _compacted_through(spark, table)
    names = schema.fieldNames()
    if through >= batch_id:
        return read_batches_before(spark, table, schema, batch_id).select(*names)
    later = (read_batches_before(spark, table, schema, batch_id)
             .where(F.col("batch_id") > F.lit(through)).select(*names))
    return cs.read_totals(spark, f"{table}_compacted", schema).unionByName(later)


def compact_records(spark: SparkSession, run: str, table: str, schema: T.StructType,
                    merge: Callable[[DataFrame], DataFrame],
                    partition_by: list[str] | None = None) -> None:
    """Fold the records of committed batches into one table, combined by ``merge``."""
    committed = last_committed_batch(spark, run)
    if committed > _compacted_through(spark, table):
        rows = merge(records_before(spark, table, schema, committed + 1))
        cs.write_version(spark, f"{table}_compacted", rows.select(*schema.fieldNames()),
                         f"through:{committed}", partition_by=partition_by)


def unseen_messages(spark: SparkSession, batch: DataFrame, progress: str,
                    batch_id: int) -> DataFrame:
    """Messages of ``batch`` that no batch before ``batch_id`` has recorded."""
    return outside_runs(batch, read_latest_before(spark, progress, PROGRESS_SCHEMA, batch_id))


def record_progress(batch: DataFrame, progress: str, batch_id: int) -> None:
    """Record the messages of ``batch`` with all earlier ones; call after the outputs are
    written."""
    before = read_latest_before(batch.sparkSession, progress, PROGRESS_SCHEMA, batch_id)
    write_batch(merge_runs(before.unionByName(offset_runs(batch))).coalesce(1), progress, batch_id)
