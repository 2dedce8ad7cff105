"""The click-counter stream: access-log topics in, durable daily counters out.

Each micro-batch drops messages already counted (per-partition progress),
parses the rest once, keeps that parse in memory, and from it writes:
rejected lines with their reason, day-course count deltas, day-host-course
count deltas, and finally its progress. Every output is written under the
batch id with overwrite, so a batch replayed after a crash replaces its own
deltas instead of counting twice, and counters are the sums of the deltas
(a missing counter is simply 0). No watermark is used: a late line adds to
the day written in it, however late it arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import accesslog as al
from ..functions.timebuckets import epoch_floor
from ..operators import clicks as ck
from ..operators.clicks import row_key
from ..sinks import counter_store as cs
from ..sinks.batch_dirs import batch_ids, read_batches, write_batch
from ..sources.tables import spread_input
from .progress import record_progress, unseen_messages
from .runner import drain, last_committed_batch, run_batches, start_batches

COURSE_DELTA_SCHEMA = T.StructType([
    T.StructField("day", T.StringType()),
    T.StructField("course_id", T.IntegerType()),
    T.StructField("click_count", T.LongType()),
])
SEARCH_DELTA_SCHEMA = T.StructType([
    T.StructField("day", T.StringType()),
    T.StructField("host", T.StringType()),
    T.StructField("course_id", T.IntegerType()),
    T.StructField("click_count", T.LongType()),
])
HOURLY_DELTA_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType()),
    T.StructField("course_id", T.IntegerType()),
    T.StructField("clicks", T.LongType()),
])
REJECT_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("line", T.StringType()),
    T.StructField("reason", T.StringType()),
])


def click_counter_handler(spark: SparkSession, run: str, strict: bool = False):
    """The per-batch function of the click-counter stream, writing below ``run``."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        fresh = unseen_messages(spark, spread_input(batch), f"{run}/progress",
                                batch_id)
        parsed = ck.parse_access_log(fresh)
        if strict:
            parsed = ck.fail_on_reject(parsed)
        accepted = F.col("reason").isNull() & (F.col("course_id") != 0)
        # Keep in memory only what the outputs need: the raw line of rejects alone.
        verdicts = parsed.select(
            *ck.MESSAGE_KEY, "reason", "day", "course_id",
            F.when(accepted, al.referer_host("referer")).alias("host"),
            F.when(F.col("reason").isNotNull(), F.col("line")).alias("line")).persist()
        counts = None
        try:
            rejects = (verdicts.where(F.col("reason").isNotNull())
                       .select(*ck.MESSAGE_KEY, "line", "reason").distinct())
            write_batch(rejects, f"{run}/rejects", batch_id)
            counts = (verdicts.where(accepted)
                      .select(*ck.MESSAGE_KEY, "day", "course_id", "host").distinct()
                      .groupBy("day", "host", "course_id")
                      .agg(F.count(F.lit(1)).alias("click_count"))
                      .persist())
            course = counts.groupBy("day", "course_id").agg(
                F.sum("click_count").alias("click_count"))
            write_batch(course, f"{run}/course_deltas", batch_id)
            write_batch(counts.where(F.col("host") != ""), f"{run}/search_deltas", batch_id)
            record_progress(verdicts, f"{run}/progress", batch_id)
        finally:
            if counts is not None:
                counts.unpersist()
            verdicts.unpersist()

    return handle


def run_click_counters(stream: DataFrame, run: str, processing_time: str | None = None,
                       strict: bool = False):
    """Run the click-counter stream over ``stream`` (topic messages).

    Without ``processing_time`` it drains what is available and returns; with
    it (e.g. ``"10 seconds"``) it returns the running query.
    """
    handler = click_counter_handler(stream.sparkSession, run, strict)
    if processing_time:
        return start_batches(stream, handler, f"{run}/checkpoint", processing_time)
    drain(stream, handler, f"{run}/checkpoint")
    return None


def _compacted_through(spark: SparkSession, root: str) -> int:
    """Last batch id folded into the compacted totals under ``root`` (-1 for none)."""
    row = (cs.ledger(spark, root).orderBy(F.col("version").desc()).select("batch").first())
    return -1 if row is None else int(row[0].split(":", 1)[1])


def delta_totals(spark: SparkSession, run: str, name: str, schema: T.StructType,
                 keys: list[str], value: str = "click_count") -> DataFrame:
    """Totals of the delta table ``<run>/<name>_deltas``: its compacted totals plus the
    deltas of later batches, summed per key."""
    root = f"{run}/{name}_totals"
    through = _compacted_through(spark, root)
    later = (read_batches(spark, f"{run}/{name}_deltas", schema)
             .where(F.col("batch_id") > F.lit(through)).drop("batch_id"))
    both = cs.read_totals(spark, root, schema).unionByName(later)
    return both.groupBy(*keys).agg(F.sum(value).alias(value))


def compact_delta_table(spark: SparkSession, run: str, name: str, schema: T.StructType,
                        keys: list[str], value: str = "click_count",
                        partition_by: list[str] | None = None) -> None:
    """Fold the deltas of committed batches of ``<run>/<name>_deltas`` into the next
    version of its totals, recording the last batch id included."""
    committed = last_committed_batch(spark, run)
    ids = [i for i in batch_ids(spark, f"{run}/{name}_deltas") if i <= committed]
    root = f"{run}/{name}_totals"
    through = _compacted_through(spark, root)
    if not ids or max(ids) <= through:
        return
    last = max(ids)
    merged = (cs.read_totals(spark, root, schema)
              .unionByName(read_batches(spark, f"{run}/{name}_deltas", schema)
                           .where((F.col("batch_id") > F.lit(through))
                                  & (F.col("batch_id") <= F.lit(last))).drop("batch_id"))
              .groupBy(*keys).agg(F.sum(value).alias(value)))
    cs.write_version(spark, root, merged.select(*schema.fieldNames()), f"through:{last}",
                     partition_by=partition_by)


def compact_counters(spark: SparkSession, run: str) -> None:
    """Fold every committed batch's counter deltas into new day-partitioned totals.

    Run it from a separate job at any time, also while the stream runs: readers
    then touch one totals version plus the few newest delta folders.
    """
    compact_delta_table(spark, run, "course", COURSE_DELTA_SCHEMA, ["day", "course_id"],
                        partition_by=["day"])
    compact_delta_table(spark, run, "search", SEARCH_DELTA_SCHEMA, ["day", "host", "course_id"],
                        partition_by=["day"])


def course_counters(spark: SparkSession, run: str) -> DataFrame:
    """Day-course counters: compacted totals plus the deltas of later batches."""
    totals = delta_totals(spark, run, "course", COURSE_DELTA_SCHEMA, ["day", "course_id"])
    return totals.select("day", "course_id", row_key("day", "course_id").alias("row_key"),
                         "click_count")


def search_counters(spark: SparkSession, run: str) -> DataFrame:
    """Day-host-course counters: compacted totals plus the deltas of later batches."""
    totals = delta_totals(spark, run, "search", SEARCH_DELTA_SCHEMA,
                          ["day", "host", "course_id"])
    return totals.select("day", "host", "course_id",
                         row_key("day", "host", "course_id").alias("row_key"), "click_count")


def quarantined(spark: SparkSession, run: str) -> DataFrame:
    """Rejected messages of all batches with the first rule each one breaks."""
    return read_batches(spark, f"{run}/rejects", REJECT_SCHEMA).drop("batch_id")


# ------------------------------------------------------------ event-time hours

def run_hourly_clicks(stream: DataFrame, run: str, processing_time: str | None = None,
                      lateness: str | None = None):
    """Course clicks per event-time hour; late clicks add to their own hour.

    Each batch writes per-hour deltas; an hour's count is the sum of its
    deltas, so a window is updated whenever late clicks for it arrive. With
    ``lateness`` (e.g. ``"2 hours"``) an hour closes that long after its end:
    clicks whose message arrived later are dropped. The message's own arrival
    time decides, so the result does not depend on how messages fall into
    batches, and hours still open are reported too.
    """
    spark = stream.sparkSession

    def handle(batch: DataFrame, batch_id: int) -> None:
        fresh = unseen_messages(spark, spread_input(batch), f"{run}/progress",
                                batch_id)
        clicks = (ck.course_clicks(ck.parse_access_log(fresh))
                  .select(*ck.MESSAGE_KEY, "ts", "course_id", "timestamp").distinct())
        if lateness:
            closes = epoch_floor("ts", 3600) + F.expr(f"INTERVAL 1 hour + INTERVAL {lateness}")
            clicks = clicks.where(F.col("timestamp") <= closes)
        hourly = clicks.groupBy(epoch_floor("ts", 3600).alias("window_start"), "course_id") \
            .agg(F.count(F.lit(1)).alias("clicks"))
        write_batch(hourly, f"{run}/hourly_deltas", batch_id)
        record_progress(batch, f"{run}/progress", batch_id)

    return run_batches(stream, handle, f"{run}/checkpoint", processing_time)


def hourly_counts(spark: SparkSession, run: str) -> DataFrame:
    """Clicks per hour and course: compacted totals plus the deltas of later batches."""
    return delta_totals(spark, run, "hourly", HOURLY_DELTA_SCHEMA, ["window_start", "course_id"],
                        "clicks")


def compact_hourly(spark: SparkSession, run: str) -> None:
    """Fold committed batches' hourly deltas into the next version of the hourly totals."""
    compact_delta_table(spark, run, "hourly", HOURLY_DELTA_SCHEMA, ["window_start", "course_id"],
                        "clicks")
