"""Console previews of streams and batches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def console_preview(stream: DataFrame, rows: int = 10, output_mode: str = "append",
                    processing_time: str | None = "10 seconds") -> StreamingQuery:
    """Print the first ``rows`` records of every micro-batch; without ``processing_time``, of what
    is available now."""
    writer = (stream.writeStream.format("console").option("numRows", rows)
              .option("truncate", False).outputMode(output_mode))
    writer = (writer.trigger(processingTime=processing_time) if processing_time
              else writer.trigger(availableNow=True))
    return writer.start()


def show_batch(df: DataFrame, header: str, rows: int = 20) -> None:
    """Print a batch's table under a header line."""
    print("-" * 43)
    print(header)
    print("-" * 43)
    df.show(rows, truncate=False)
