"""Counter-store jobs: typed counters, increments, lookups, cell resolution,
delta compaction, the streaming click counters and the day-partitioned archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import accesslog as al
from ..functions.timebuckets import epoch_floor
from ..operators import clicks as ck
from ..operators import counters as co
from ..session import materialize, new_run_dir
from ..sinks import counter_store as cs
from ..sinks.batch_dirs import path_exists
from ..sources.tables import read_table, stream_table
from ..streaming import clickstream as stream_jobs
from ..streaming.progress import record_progress, unseen_messages
from . import clicks as click_jobs

CELLS = "counter_cells"
VERSIONS = "counter_versions"
TOTALS_SCHEMA = T.StructType([
    T.StructField("store", T.StringType()),
    T.StructField("row_key", T.StringType()),
    T.StructField("click_count", T.LongType()),
])


def counter_cells_typed(spark: SparkSession, root: str) -> DataFrame:
    """Every value written to the counter store as one typed current counter per row key."""
    return co.typed_counters(read_table(spark, root, VERSIONS))


def counter_store_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each stored click counter with the delta batch that it applied."""
    return co.counter_history(read_table(spark, root, VERSIONS))


def cell_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Every cell resolved to its latest written value, written to a new location."""
    run = new_run_dir(spark, "cell_upsert")
    co.resolve_cells(read_table(spark, root, CELLS)).write.mode("errorifexists") \
        .parquet(f"{run}/cells")
    return spark.read.parquet(f"{run}/cells")


def counter_lookup(spark: SparkSession, root: str, store: str = co.COURSE_STORE,
                   keys: DataFrame | None = None) -> DataFrame:
    """Stored counters for a list of row keys, 0 for keys never counted.

    Without ``keys``, asks for ``<day>_145`` and ``<day>_1`` of every day from
    2026-02-16 to 2026-03-03.
    """
    if keys is None:
        keys = co.day_keys(spark, "20260216", "20260303", [145, 1])
    counters = co.typed_counters(read_table(spark, root, VERSIONS)).where(F.col("store") == store)
    return co.lookup_counters(keys, counters)


def counter_increment(spark: SparkSession, root: str,
                      store_root: str | None = None) -> DataFrame:
    """Add the access log's day-course and day-host-course counts to the stored counters.

    The stored totals seed the counter store on first use; conflicting
    counters are reported and treated as absent. The store remembers which
    messages it has counted: a later call adds the new ones alone, and changes
    nothing if there are none. Messages recorded for a version that never
    reached the ledger, as after a crash, do not count as applied.
    """
    store_root = store_root or new_run_dir(spark, "counter_increment")
    cells = read_table(spark, root, VERSIONS)
    if cs.current_version(spark, store_root)[0] == 0:
        seeded = co.typed_counters(cells).select("store", "row_key", "click_count")
        cs.write_version(spark, store_root, seeded, "seed:counter_versions")
        co.conflicting_counters(cells).write.mode("overwrite").parquet(f"{store_root}/conflicts")
    progress, version = f"{store_root}/progress", cs.current_version(spark, store_root)[0] + 1
    fresh = unseen_messages(spark, click_jobs.weblog_messages(spark, root), progress, version)
    click = F.col("reason").isNull() & (F.col("course_id") != 0)
    verdicts = ck.parse_access_log(fresh).select(
        *ck.MESSAGE_KEY, *[F.when(click, F.col(c)).alias(c) for c in ("day", "course_id")],
        F.when(click, al.referer_host("referer")).alias("host")).persist()
    try:
        if not verdicts.isEmpty():
            record_progress(verdicts, progress, version)
            deltas = co.click_deltas(verdicts.where("day IS NOT NULL").distinct())
            totals = cs.read_totals(spark, store_root, TOTALS_SCHEMA)
            cs.write_version(spark, store_root, co.add_deltas(totals, deltas),
                             f"messages:{version}")
    finally:
        verdicts.unpersist()
    return cs.read_totals(spark, store_root, TOTALS_SCHEMA)


# ------------------------------------------------------------ delta compaction

DELTA_SCHEMA = T.StructType([
    T.StructField("batch_start", T.TimestampType()),
    T.StructField("store", T.StringType()),
    T.StructField("row_key", T.StringType()),
    T.StructField("day", T.StringType()),
    T.StructField("click_count", T.LongType()),
])
COMPACT_SCHEMA = T.StructType([
    T.StructField("store", T.StringType()),
    T.StructField("row_key", T.StringType()),
    T.StructField("click_count", T.LongType()),
    T.StructField("day", T.StringType()),
])


def click_batch_deltas(clicks: DataFrame, seconds: int = 10) -> DataFrame:
    """Counter deltas per ``seconds``-long batch of message arrival, for both stores,
    from one count per (batch, day, referring host, course)."""
    per = materialize(clicks.select(epoch_floor("timestamp", seconds).alias("batch_start"),
                                    "day", "course_id", al.referer_host("referer").alias("host"))
                      .groupBy("batch_start", "day", "host", "course_id")
                      .agg(F.count(F.lit(1)).alias("n")))
    course = per.groupBy("batch_start", "day", "course_id").agg(
        F.sum("n").alias("click_count")).select(
        "batch_start", F.lit(co.COURSE_STORE).alias("store"),
        ck.row_key("day", "course_id").alias("row_key"), "day", "click_count")
    search = per.where(F.col("host") != "").select(
        "batch_start", F.lit(co.SEARCH_STORE).alias("store"),
        ck.row_key("day", "host", "course_id").alias("row_key"), "day",
        F.col("n").alias("click_count"))
    return course.unionByName(search)


def compact_deltas(spark: SparkSession, deltas: DataFrame, store_root: str) -> DataFrame:
    """Fold the delta batches after the store's last included batch into day-partitioned
    totals; returns the totals with the last batch start included."""
    _, last = cs.current_version(spark, store_root)
    new = deltas if last is None else deltas.where(F.col("batch_start") > F.lit(last))
    new_last = new.agg(F.max("batch_start")).first()[0]
    if new_last is not None:
        summed = new.groupBy("store", "row_key", "day").agg(F.sum("click_count").alias("click_count"))
        old = cs.read_totals(spark, store_root, COMPACT_SCHEMA)
        merged = (old.unionByName(summed.select(*COMPACT_SCHEMA.fieldNames()))
                  .groupBy("store", "row_key", "day").agg(F.sum("click_count").alias("click_count")))
        cs.write_version(spark, store_root, merged.select(*COMPACT_SCHEMA.fieldNames()),
                         f"deltas-through:{new_last.isoformat()}", new_last, ["day"])
        last = new_last
    totals = cs.read_totals(spark, store_root, COMPACT_SCHEMA)
    return totals.select("store", "row_key", "day", "click_count",
                         F.lit(last).cast("timestamp").alias("last_batch_start"))


def counter_delta_compaction(spark: SparkSession, root: str) -> DataFrame:
    """Per-batch counter deltas of the access log rolled into day-partitioned totals."""
    run = new_run_dir(spark, "counter_delta_compaction")
    clicks = click_jobs.clicks(spark, root, ["day", "course_id", "referer", "timestamp"])
    click_batch_deltas(clicks).hint("rebalance", "day").write.partitionBy("day") \
        .parquet(f"{run}/deltas")
    deltas = spark.read.schema(DELTA_SCHEMA).parquet(f"{run}/deltas")
    return compact_deltas(spark, deltas, f"{run}/store")


# ------------------------------------------------------------ streaming counters and archive

def course_clicks_stream(spark: SparkSession, root: str, run: str | None = None,
                         stream: DataFrame | None = None) -> DataFrame:
    """Flagship: the access-log topics, as a table or any ``stream`` of messages, into durable
    day-course and day-host-course counters; returns the day-course counters."""
    run = run or new_run_dir(spark, "course_clicks_stream")
    if stream is None:
        stream = stream_table(spark, root, "weblog_messages")
    stream_jobs.run_click_counters(stream, run)
    return stream_jobs.course_counters(spark, run)


def hourly_course_clicks(spark: SparkSession, root: str,
                         run: str | None = None) -> DataFrame:
    """Course clicks per event-time hour from the stream; late clicks update their hour."""
    run = run or new_run_dir(spark, "hourly_course_clicks")
    stream_jobs.run_hourly_clicks(stream_table(spark, root, "weblog_messages"), run)
    return stream_jobs.hourly_counts(spark, run)


def hourly_course_clicks_watermarked(spark: SparkSession, root: str,
                                     lateness: str = "2 hours",
                                     run: str | None = None) -> DataFrame:
    """Course clicks per event-time hour, dropping clicks later than ``lateness``."""
    run = run or new_run_dir(spark, "hourly_course_clicks_watermarked")
    stream_jobs.run_hourly_clicks(stream_table(spark, root, "weblog_messages"), run,
                                  lateness=lateness)
    return stream_jobs.hourly_counts(spark, run)


def archive_clicks(clicks: DataFrame, path: str) -> None:
    """Add clicks to the archive, which is partitioned by day. Stored clicks of the same days stay, and
    those that are stored already are not added again, so a rerun changes nothing."""
    spark = clicks.sparkSession
    if path_exists(spark, path):
        stored = spark.read.schema(clicks.schema).parquet(path).select(*clicks.columns)
        days = [row.day for row in clicks.select("day").distinct().collect()]
        # Computed before the write, which replaces the days' folders.
        clicks = materialize(clicks.unionByName(stored.where(F.col("day").isin(days))).distinct())
    # Few files a day: rows are brought together by day, and large days split again.
    (clicks.hint("rebalance", "day").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path))


def click_archive_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned course clicks stored partitioned by day (rerun-safe), read back."""
    run = new_run_dir(spark, "click_archive_by_day")
    clicks = click_jobs.clean_access_log(spark, root)
    archive_clicks(clicks, f"{run}/archive")
    return spark.read.schema(clicks.schema).parquet(f"{run}/archive").select(*ck.CLICK_COLUMNS)


def archived_day_course_counts(spark: SparkSession, root: str,
                               day: str = "20260315") -> DataFrame:
    """Course hits of one day answered from the day-partitioned click archive: the
    archive is written once and the query reads only that day's folder."""
    run = new_run_dir(spark, "archived_day_course_counts")
    archive_clicks(click_jobs.clean_access_log(spark, root), f"{run}/archive")
    return today_from_archive(spark, f"{run}/archive", day)


def today_from_archive(spark: SparkSession, archive: str, day: str) -> DataFrame:
    """Course counts of one archived day; only that day's folder is read."""
    return (spark.read.parquet(archive).where(F.col("day") == F.lit(day))
            .groupBy("course_id").agg(F.count(F.lit(1)).alias("click_count")))

