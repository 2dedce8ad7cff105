"""Jobs on clients that come back, over the topic table ``visitor_messages``.

Streaming jobs read the table as a stream of its files, or any ``stream`` of messages the caller
gives, such as a Kafka subscription.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import clicks as ck
from ..operators import visitors as vs
from ..session import new_run_dir
from ..sources.tables import read_table, spread_input, stream_table
from ..streaming import visitors as sv

VISITORS = "visitor_messages"


def _messages(spark: SparkSession, root: str, stream: DataFrame | None) -> DataFrame:
    return stream_table(spark, root, VISITORS) if stream is None else stream


def client_profiles_stream(spark: SparkSession, root: str, run: str | None = None,
                           stream: DataFrame | None = None,
                           table: str | None = None) -> DataFrame:
    """One row per client with its clicks and latest course, kept in ``table`` together with the
    offsets it stands for; by default below the run folder."""
    run = run or new_run_dir(spark, "client_profiles_stream")
    table = table or f"{run}/profiles"
    sv.run_client_profiles(_messages(spark, root, stream), table,
                           f"{run}/checkpoint")
    return sv.read_client_profiles(spark, table)


def active_visitors_by_minute(spark: SparkSession, root: str, run: str | None = None,
                              stream: DataFrame | None = None) -> DataFrame:
    """Distinct clients in every five minutes, reported each minute and corrected by late requests."""
    run = run or new_run_dir(spark, "active_visitors_by_minute")
    sv.run_active_visitors(_messages(spark, root, stream), run)
    return sv.read_active_visitors(spark, run)


def finished_visits_stream(spark: SparkSession, root: str, run: str | None = None,
                           stream: DataFrame | None = None) -> DataFrame:
    """Each visit reported once, as soon as it is certain to be over."""
    run = run or new_run_dir(spark, "finished_visits_stream")
    sv.run_finished_visits(_messages(spark, root, stream), run)
    return sv.read_finished_visits(spark, run)


def _busiest_course(spark: SparkSession, root: str, first_day: str, last_day: str,
                    other_than: int) -> int:
    parsed = ck.parse_access_log(spread_input(read_table(spark, root, VISITORS)))
    row = (ck.course_clicks(parsed).where(F.col("day").between(first_day, last_day))
           .where(F.col("course_id") != other_than).select(*ck.MESSAGE_KEY, "course_id").distinct()
           .groupBy("course_id").count().orderBy(F.desc("count"), "course_id").first())
    return row.course_id if row else 0


def course_audience_overlap(spark: SparkSession, root: str, first_day: str = "20260309",
                            last_day: str = "20260322", with_id: int = 145,
                            without_id: int | None = None, run: str | None = None) -> DataFrame:
    """How many clients saw a course and another but not a third, from stored daily summaries.

    Without ``without_id``, the third course is the one with the most clicks besides ``with_id``.
    """
    run = run or new_run_dir(spark, "course_audience_overlap")
    sv.run_course_audiences(stream_table(spark, root, VISITORS), run)
    if without_id is None:
        without_id = _busiest_course(spark, root, first_day, last_day, with_id)
    return vs.audience_overlap(sv.read_course_audiences(spark, run, first_day, last_day), with_id,
                               without_id)


def lesson_after_course_stream(spark: SparkSession, root: str, run: str | None = None,
                               stream: DataFrame | None = None) -> DataFrame:
    """Each course click with the first lesson its client opens in the next 15 minutes."""
    run = run or new_run_dir(spark, "lesson_after_course_stream")
    sv.run_lessons_after_courses(_messages(spark, root, stream), run)
    return sv.read_lessons_after_courses(spark, run)


def _requests(spark: SparkSession, root: str) -> DataFrame:
    return ck.accepted(ck.parse_access_log(spread_input(read_table(spark, root, VISITORS))))


def page_flow(spark: SparkSession, root: str) -> DataFrame:
    """Where clients go next from each page, including where visits begin and end."""
    return vs.page_flow(_requests(spark, root))


def lesson_credit_by_source(spark: SparkSession, root: str) -> DataFrame:
    """Credit for visits that reach a lesson, shared among the sites that brought the client in the
    week before."""
    return vs.lesson_credit(_requests(spark, root))
