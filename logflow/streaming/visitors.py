"""Streams of returning clients: profiles that survive replays, and who is active right now."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.timebuckets import utc_day_string
from ..operators import clicks as ck
from ..operators import visitors as vs
from ..operators.offset_runs import merge_runs, offset_runs, outside_runs
from ..sinks import committed_table as ct
from ..sinks.batch_dirs import read_batches, read_latest_before, write_batch
from ..sources.tables import spread_input
from .clickstream import REJECT_SCHEMA
from .progress import (
    PROGRESS_SCHEMA,
    compact_records,
    record_progress,
    records_before,
    unseen_messages,
)
from .runner import run_batches

FOLD_AFTER = 32
PROFILE_SCHEMA = T.StructType([
    T.StructField("ip", T.StringType()),
    T.StructField("clicks", T.LongType()),
    T.StructField("first_seen", T.TimestampType()),
    T.StructField("last", T.StructType([
        T.StructField("ts", T.TimestampType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("course_id", T.IntegerType())])),
])


# ------------------------------------------------------------ client profiles

def _consumed(spark: SparkSession, table: str, number: int) -> DataFrame:
    return ct.read_parts(spark, table, "offsets", PROGRESS_SCHEMA, max(number, 1), number)


def run_client_profiles(stream: DataFrame, table: str, checkpoint: str,
                        processing_time: str | None = None):
    """Keep one profile per client address below ``table``.

    Each batch commits its changes to the profiles, its rejected lines and all offsets consumed
    so far together. A message counts if its offset is not among those saved, so replayed
    batches, copies, and even a stream that starts afresh change nothing.
    """
    spark = stream.sparkSession

    def handle(batch: DataFrame, batch_id: int) -> None:
        now = ct.current_version(spark, table)
        consumed = _consumed(spark, table, now.number)
        parsed = ck.parse_access_log(outside_runs(spread_input(batch), consumed))
        rejected = F.col("reason").isNotNull()
        verdicts = parsed.select(*ck.MESSAGE_KEY, "ip", "ts", "course_id", "reason",
                                 F.when(rejected, F.col("line")).alias("line")).persist()
        try:
            if verdicts.isEmpty():
                return
            number, base = now.number + 1, now.base
            profiles = vs.client_profiles(ck.course_clicks(verdicts).distinct())
            if number - base >= FOLD_AFTER:
                older = ct.read_parts(spark, table, "profiles", PROFILE_SCHEMA, base, now.number)
                profiles, base = vs.merge_profiles(older.unionByName(profiles)), number
            ct.write_part(profiles, table, number, "profiles")
            ct.write_part(verdicts.where(rejected).select(*REJECT_SCHEMA.fieldNames()).distinct(),
                          table, number, "rejects")
            ct.write_part(merge_runs(consumed.unionByName(offset_runs(verdicts))), table, number,
                          "offsets")
            ct.publish(spark, table, ct.Version(number, base))
        finally:
            verdicts.unpersist()

    return run_batches(stream, handle, checkpoint, processing_time)


def read_client_profiles(spark: SparkSession, table: str) -> DataFrame:
    """One row per client: clicks, first and last time seen, and the last course."""
    now = ct.current_version(spark, table)
    rows = ct.read_parts(spark, table, "profiles", PROFILE_SCHEMA, now.base, now.number)
    return vs.merge_profiles(rows).select("ip", "clicks", "first_seen",
                                          F.col("last.ts").alias("last_seen"),
                                          F.col("last.course_id").alias("last_course_id"))


def read_profile_rejects(spark: SparkSession, table: str) -> DataFrame:
    """Messages that could not be parsed, with the first rule each one breaks."""
    return ct.read_parts(spark, table, "rejects", REJECT_SCHEMA, 1,
                         ct.current_version(spark, table).number)


def read_consumed_offsets(spark: SparkSession, table: str) -> DataFrame:
    """The offsets that the profiles stand for, as runs per topic partition."""
    return _consumed(spark, table, ct.current_version(spark, table).number)


# ------------------------------------------------------------ active visitors

MINUTE_SCHEMA = T.StructType([
    T.StructField("ip", T.StringType()),
    T.StructField("minute", T.LongType()),
    T.StructField("day", T.StringType()),
])
ACTIVE_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType()),
    T.StructField("visitors", T.LongType()),
])


def run_active_visitors(stream: DataFrame, run: str, processing_time: str | None = None):
    """Report for every minute how many clients were active in the five minutes from it on.

    What is kept is the set of minutes in which a client made a request, by day. A batch adds its own
    and counts the windows of the hours they touch again, so late requests correct windows that
    were reported before, and copies change nothing.
    """
    spark = stream.sparkSession

    def handle(batch: DataFrame, batch_id: int) -> None:
        requests = ck.accepted(ck.parse_access_log(spread_input(batch)))
        write_batch(requests.select("ip", vs.minute_of("ts").alias("minute"),
                                    utc_day_string("ts").alias("day")).distinct(),
                    f"{run}/minutes", batch_id, ["day"])
        minutes = records_before(spark, f"{run}/minutes", MINUTE_SCHEMA, batch_id + 1)
        own = read_batches(spark, f"{run}/minutes", MINUTE_SCHEMA).where(
            F.col("batch_id") == batch_id)
        touched = vs.by_window_hour(own).select("hour").distinct()
        # Windows of an hour reach into the first minutes of the next one, so perhaps of a day.
        edges = touched.select(F.explode(F.array(F.col("hour"), F.col("hour") + 1)).alias("hour"))
        days = [row.day for row in edges.select(utc_day_string(
            F.timestamp_seconds(F.col("hour") * 3600)).alias("day")).distinct().collect()]
        near = vs.by_window_hour(minutes.where(F.col("day").isin(days)).select("ip", "minute")
                                 .distinct()).join(touched, "hour", "left_semi")
        write_batch(vs.visitors_by_window(near), f"{run}/report", batch_id)

    return run_batches(stream, handle, f"{run}/checkpoint", processing_time)


def compact_active_visitors(spark: SparkSession, run: str) -> None:
    """Fold the minutes and reports of committed batches into one table each."""
    compact_records(spark, run, f"{run}/minutes", MINUTE_SCHEMA, DataFrame.distinct, ["day"])
    compact_records(spark, run, f"{run}/report", ACTIVE_SCHEMA, _latest)


def _latest(reports: DataFrame) -> DataFrame:
    # More requests never make fewer visitors, so the latest count is the largest.
    return reports.groupBy("window_start").agg(F.max("visitors").alias("visitors"))


def read_active_visitors(spark: SparkSession, run: str) -> DataFrame:
    """``window_start`` and ``visitors`` of every window with a request."""
    return _latest(records_before(spark, f"{run}/report", ACTIVE_SCHEMA, 1 << 62))


# ------------------------------------------------------------ course audiences

AUDIENCE_SCHEMA = T.StructType([
    T.StructField("course_id", T.IntegerType()),
    T.StructField("clients", T.BinaryType()),
    T.StructField("day", T.StringType()),
])


def run_course_audiences(stream: DataFrame, run: str, processing_time: str | None = None):
    """Keep a sketch of the clients of every course and day. Late clicks add one to their own day."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        clicks = ck.course_clicks(ck.parse_access_log(spread_input(batch)))
        write_batch(vs.course_audiences(clicks), f"{run}/audiences", batch_id, ["day"])

    return run_batches(stream, handle, f"{run}/checkpoint", processing_time)


def read_course_audiences(spark: SparkSession, run: str, first_day: str,
                          last_day: str) -> DataFrame:
    """The stored sketches of a range of days; only those days' folders are read."""
    return read_batches(spark, f"{run}/audiences", AUDIENCE_SCHEMA).where(
        F.col("day").between(first_day, last_day))


# ------------------------------------------------------------ finished visits

_PLACE = T.StructType([
    T.StructField("ts", T.TimestampType()), T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType()),
    T.StructField("url", T.StringType())])
OPEN_SCHEMA = T.StructType([
    T.StructField("ip", T.StringType()), T.StructField("bucket", T.LongType()),
    T.StructField("first_ts", T.TimestampType()), T.StructField("last_ts", T.TimestampType()),
    T.StructField("clicks", T.LongType()), T.StructField("entry", _PLACE),
    T.StructField("exit", _PLACE)])
CLOCK_SCHEMA = T.StructType([T.StructField("latest", T.TimestampType())])
VISIT_SCHEMA = T.StructType([
    T.StructField("ip", T.StringType()), T.StructField("visit_start", T.TimestampType()),
    T.StructField("visit_end", T.TimestampType()), T.StructField("requests", T.LongType()),
    T.StructField("entry_url", T.StringType()), T.StructField("exit_url", T.StringType())])
LATE_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()), T.StructField("timestamp", T.TimestampType()),
    T.StructField("ip", T.StringType()), T.StructField("ts", T.TimestampType()),
    T.StructField("url", T.StringType())])


def run_finished_visits(stream: DataFrame, run: str, processing_time: str | None = None,
                        lateness: str = "1 hour"):
    """Report each visit once, in the batch that shows that it is over.

    The stream comes in order of message time. Requests that arrive later than ``lateness`` go to a
    table of their own, so no request can join a visit that ended ``lateness`` and the
    idle half hour before the newest message. What is kept between batches is the summary of visits
    that are still open.
    """
    spark = stream.sparkSession

    def handle(batch: DataFrame, batch_id: int) -> None:
        fresh = unseen_messages(spark, spread_input(batch), f"{run}/progress", batch_id)
        columns = [*LATE_SCHEMA.fieldNames(), "reason"]
        parsed = ck.parse_access_log(fresh).select(*columns).persist()
        try:
            requests = ck.accepted(parsed).drop("reason").distinct()
            late = F.col("timestamp") > F.col("ts") + F.expr(f"INTERVAL {lateness}")
            write_batch(requests.where(late), f"{run}/late", batch_id)
            clock = read_latest_before(spark, f"{run}/clock", CLOCK_SCHEMA, batch_id).unionByName(
                parsed.select(F.col("timestamp").alias("latest")))
            latest = clock.agg(F.max("latest")).first()[0]
            waiting = read_latest_before(spark, f"{run}/open", OPEN_SCHEMA, batch_id)
            parts = vs.with_visit(vs.merge_visit_parts(waiting.unionByName(
                vs.visit_parts(requests.where(~late))))).persist()
            over = F.col("visit_end") + F.expr(
                f"INTERVAL {lateness} + INTERVAL {vs.SESSION_GAP_SECONDS} seconds") < F.lit(latest)
            write_batch(vs.visits_of(parts.where(over)), f"{run}/visits", batch_id)
            write_batch(parts.where(~over).select(*OPEN_SCHEMA.fieldNames()), f"{run}/open", batch_id)
            write_batch(spark.createDataFrame([(latest,)], CLOCK_SCHEMA), f"{run}/clock", batch_id)
            record_progress(parsed, f"{run}/progress", batch_id)
            parts.unpersist()
        finally:
            parsed.unpersist()

    return run_batches(stream, handle, f"{run}/checkpoint", processing_time)


def read_finished_visits(spark: SparkSession, run: str) -> DataFrame:
    """All visits reported so far."""
    return read_batches(spark, f"{run}/visits", VISIT_SCHEMA).drop("batch_id")


def read_late_requests(spark: SparkSession, run: str) -> DataFrame:
    """Requests that came too late to count in a visit."""
    return read_batches(spark, f"{run}/late", LATE_SCHEMA).drop("batch_id")


# ------------------------------------------------------------ lessons after course pages

_RECENT_FIELDS = [
    T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()), T.StructField("ip", T.StringType()),
    T.StructField("ts", T.TimestampType()), T.StructField("course_id", T.IntegerType())]
RECENT_SCHEMA = T.StructType([*_RECENT_FIELDS, T.StructField("url", T.StringType()),
                              T.StructField("hour", T.LongType())])
MATCH_SCHEMA = T.StructType([*_RECENT_FIELDS, T.StructField("lesson", _PLACE)])


def _hour(shift: int = 0):
    return F.floor((F.unix_seconds("ts") + shift) / 3600)


def run_lessons_after_courses(stream: DataFrame, run: str, processing_time: str | None = None,
                              minutes: int = 15, lateness: str = "72 hours"):
    """Match course clicks with the first lesson of the same client in the next ``minutes``.

    Course clicks and lesson requests are kept by hour, and requests later than ``lateness`` are
    left out. A batch looks only at the clients and hours that its requests can touch, so older
    hours are never read again. A lesson that arrives late replaces a later one.
    """
    spark = stream.sparkSession

    def handle(batch: DataFrame, batch_id: int) -> None:
        requests = ck.accepted(ck.parse_access_log(spread_input(batch))).where(
            (F.col("timestamp") <= F.col("ts") + F.expr(f"INTERVAL {lateness}"))
            & ((F.col("course_id") != 0) | F.col("url").startswith(vs.LESSON_PREFIX)))
        write_batch(requests.withColumn("hour", _hour()).select(*RECENT_SCHEMA.fieldNames())
                    .distinct(), f"{run}/recent", batch_id, ["hour"])
        own = read_batches(spark, f"{run}/recent", RECENT_SCHEMA).where(
            F.col("batch_id") == batch_id)
        touched = own.select("ip", F.explode(F.array_distinct(F.array(
            *[_hour(shift * 60) for shift in (-minutes, 0, minutes)]))).alias("hour")).distinct()
        hours = [row.hour for row in touched.select("hour").distinct().collect()]
        near = (records_before(spark, f"{run}/recent", RECENT_SCHEMA, batch_id + 1)
                .where(F.col("hour").isin(hours)).join(touched, ["ip", "hour"], "left_semi"))
        write_batch(vs.lesson_after_course(near.distinct(), f"{minutes} minutes"),
                    f"{run}/matches", batch_id)

    return run_batches(stream, handle, f"{run}/checkpoint", processing_time)


def compact_lessons_after_courses(spark: SparkSession, run: str, days: int = 4) -> None:
    """Fold the stored requests and matches into one table each, and drop requests more than
    ``days`` older than the newest, which no batch needs any more."""
    def newest(rows: DataFrame) -> DataFrame:
        last = rows.agg(F.max("hour")).first()[0] or 0
        return rows.where(F.col("hour") >= last - 24 * days).distinct()

    compact_records(spark, run, f"{run}/recent", RECENT_SCHEMA, newest, ["hour"])
    compact_records(spark, run, f"{run}/matches", MATCH_SCHEMA, _first_lessons)


def _first_lessons(matches: DataFrame) -> DataFrame:
    return matches.groupBy(*[field.name for field in _RECENT_FIELDS]).agg(
        F.min("lesson").alias("lesson"))


def read_lessons_after_courses(spark: SparkSession, run: str) -> DataFrame:
    """Each matched course click with the time and url of its lesson."""
    found = _first_lessons(records_before(spark, f"{run}/matches", MATCH_SCHEMA, 1 << 62))
    return found.select("*", F.col("lesson.ts").alias("lesson_ts"),
                        F.col("lesson.url").alias("lesson_url")).drop("lesson")
