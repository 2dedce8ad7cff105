"""Starting ``foreachBatch`` streaming jobs.

Every job here writes through ``foreachBatch`` with a checkpoint, so a restart
resumes after the last committed batch and a batch interrupted by a failure is
replayed with the same id; the sinks overwrite per batch id, which makes the
replay harmless.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

BatchHandler = Callable[[DataFrame, int], None]


def start_batches(stream: DataFrame, handler: BatchHandler, checkpoint: str,
                  processing_time: str | None = None, output_mode: str = "append",
                  query_name: str | None = None) -> StreamingQuery:
    """Start ``handler(batch_df, batch_id)`` on each micro-batch of ``stream``.

    With ``processing_time`` (e.g. ``"10 seconds"``) the query runs until
    stopped; without it the query drains what is available and stops.
    """
    writer = (stream.writeStream.foreachBatch(handler)
              .option("checkpointLocation", checkpoint)
              .outputMode(output_mode))
    if query_name:
        writer = writer.queryName(query_name)
    writer = (writer.trigger(processingTime=processing_time) if processing_time
              else writer.trigger(availableNow=True))
    return writer.start()


def drain(stream: DataFrame, handler: BatchHandler, checkpoint: str,
          output_mode: str = "append", query_name: str | None = None) -> None:
    """Process everything available now, then stop; raise if a batch failed."""
    query = start_batches(stream, handler, checkpoint, None, output_mode, query_name)
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming job failed: {error}")


def run_batches(stream: DataFrame, handler: BatchHandler, checkpoint: str,
                processing_time: str | None = None, output_mode: str = "append",
                query_name: str | None = None) -> StreamingQuery | None:
    """Drain and stop (no ``processing_time``), or start a query that runs a batch every
    ``processing_time`` and return it."""
    if processing_time:
        return start_batches(stream, handler, checkpoint, processing_time, output_mode,
                             query_name)
    drain(stream, handler, checkpoint, output_mode, query_name)
    return None


def last_committed_batch(spark: SparkSession, run: str) -> int:
    """Highest batch id the stream's checkpoint has committed (-1 for none): its
    outputs are complete and will not be rewritten."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(f"{run}/checkpoint/commits")
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return -1
    ids = [int(st.getPath().getName()) for st in fs.listStatus(path)
           if st.getPath().getName().isdigit()]
    return max(ids, default=-1)
