"""Batch jobs over the access-log topics (table ``weblog_messages`` under a folder).

Each job takes a session and the folder holding the tables and returns a
DataFrame; nothing runs until the caller acts on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import click_analytics as ca
from ..operators import click_reports as cr
from ..operators import clicks as ck
from ..operators import visitors as vs
from ..sources.tables import read_table, spread_input

WEBLOG = "weblog_messages"


def weblog_messages(spark: SparkSession, root: str) -> DataFrame:
    """The access-log topics, spread over all cores when they arrive in too few splits."""
    return spread_input(read_table(spark, root, WEBLOG))


def clicks(spark: SparkSession, root: str, columns: list[str] | None = None) -> DataFrame:
    """Distinct accepted course clicks with the message arrival ``timestamp`` kept.

    ``columns`` narrows the result (the message key is always kept, so copies
    are still told apart from distinct clicks).
    """
    return clicks_of(weblog_messages(spark, root), columns)


def clicks_of(messages: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """As ``clicks``, for any access-log messages."""
    parsed = ck.parse_access_log(messages)
    wanted = [*ck.CLICK_COLUMNS, "timestamp"] if columns is None else \
        [*ck.MESSAGE_KEY, *[c for c in columns if c not in ck.MESSAGE_KEY]]
    return ck.course_clicks(parsed).select(*wanted).distinct()


def requests(spark: SparkSession, root: str, columns: list[str] | None = None) -> DataFrame:
    """Distinct accepted requests, course id 0 included, optionally narrowed to ``columns``
    (the message key is always kept)."""
    parsed = ck.parse_access_log(weblog_messages(spark, root))
    wanted = [*ck.CLICK_COLUMNS, "timestamp"] if columns is None else \
        [*ck.MESSAGE_KEY, *[c for c in columns if c not in ck.MESSAGE_KEY]]
    return ck.accepted(parsed).select(*wanted).distinct()


def clean_access_log(spark: SparkSession, root: str) -> DataFrame:
    """Typed course clicks, one per distinct accepted message naming a course page."""
    return ck.clean_access_log(weblog_messages(spark, root))


def clean_access_log_strict(spark: SparkSession, root: str) -> DataFrame:
    """As ``clean_access_log`` but failing on the first malformed message."""
    return ck.clean_access_log(weblog_messages(spark, root), strict=True)


def access_log_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Distinct messages that fail to parse, with the first rule each one breaks."""
    return ck.access_log_rejects(weblog_messages(spark, root))


def course_ids_from_urls(spark: SparkSession, root: str) -> DataFrame:
    """Course id yielded by each distinct request url, to audit the url rule."""
    return ck.course_ids_from_urls(weblog_messages(spark, root))


def referer_hosts(spark: SparkSession, root: str) -> DataFrame:
    """Referring host extracted from each distinct referer of course clicks."""
    return ck.referer_hosts(clicks(spark, root, ["referer"]))


def course_clicks_daily(spark: SparkSession, root: str) -> DataFrame:
    """Course-page hits per day and course."""
    return cr.course_clicks_daily(clicks(spark, root, ["day", "course_id"]))


def search_clicks_daily(spark: SparkSession, root: str) -> DataFrame:
    """Course-page hits per day, referring host and course."""
    return cr.search_clicks_daily(clicks(spark, root, ["day", "course_id", "referer"]))


def course_status_clicks_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily course hits by response status."""
    return cr.course_status_clicks_daily(
        clicks(spark, root, ["day", "course_id", "status_code"]))


def referral_share_daily(spark: SparkSession, root: str) -> DataFrame:
    """Share of each course's daily hits that came with a referring host."""
    return cr.referral_share_daily(clicks(spark, root, ["day", "course_id", "referer"]))


def top_courses_daily(spark: SparkSession, root: str) -> DataFrame:
    """The ten most visited course pages of each day."""
    return cr.top_courses_daily(course_clicks_daily(spark, root))


def heavy_clients_daily(spark: SparkSession, root: str) -> DataFrame:
    """The ten client addresses with the most course clicks each day."""
    return cr.heavy_clients_daily(clicks(spark, root, ["day", "ip"]))


def course_clicks_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Course click totals per day, per ISO week and overall."""
    return cr.course_clicks_rollup(clicks(spark, root, ["day", "course_id"]))


def distinct_visitors_daily(spark: SparkSession, root: str) -> DataFrame:
    """Distinct client addresses per day and course page."""
    return cr.distinct_visitors_daily(clicks(spark, root, ["day", "course_id", "ip"]))


def distinct_visitors_daily_approx(spark: SparkSession, root: str) -> DataFrame:
    """Sketch estimate of distinct client addresses per day and course page."""
    return cr.distinct_visitors_daily_approx(
        clicks(spark, root, ["day", "course_id", "ip"]))


def today_so_far_counts(spark: SparkSession, root: str,
                        as_of: str = "2026-03-15 12:00:00") -> DataFrame:
    """Hits per course of the day of ``as_of`` known by ``as_of`` (UTC)."""
    return cr.today_so_far_counts(clicks(spark, root, ["day", "course_id", "timestamp"]), as_of)


def late_click_report(spark: SparkSession, root: str) -> DataFrame:
    """Clicks by line day and arrival day."""
    return cr.late_click_report(clicks(spark, root, ["day", "timestamp"]))


def status_error_rate_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Hourly request volume and error shares."""
    return cr.status_error_rate_hourly(requests(spark, root, ["ts", "status_code"]))


def search_terms_daily(spark: SparkSession, root: str) -> DataFrame:
    """Course clicks per day, referring host and search text."""
    return cr.search_terms_daily(clicks(spark, root, ["day", "referer"]))


def click_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Each client's course clicks grouped into sessions split by 30 idle minutes."""
    return ca.click_sessions(clicks(spark, root, ["ip", "ts", "course_id"]))


def course_click_trend(spark: SparkSession, root: str) -> DataFrame:
    """Linear trend and next-day forecast of each course's daily clicks."""
    return ca.course_click_trend(course_clicks_daily(spark, root))


def click_spike_detection(spark: SparkSession, root: str) -> DataFrame:
    """Hours in which a course page got far more clicks than usual."""
    return ca.click_spike_detection(clicks(spark, root, ["ts", "course_id"]))


def bot_client_detection(spark: SparkSession, root: str) -> DataFrame:
    """Crawler likelihood score per client address."""
    return ca.bot_client_detection(
        clicks(spark, root, ["ip", "ts", "course_id", "status_code", "referer"]))


def arrival_delay_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Per-day median, 95th and 99th percentile arrival delay."""
    return ca.arrival_delay_quantiles(requests(spark, root, ["day", "ts", "timestamp"]))


def top_courses_approx(spark: SparkSession, root: str) -> DataFrame:
    """Each day's course pages with at least 1% of the day's clicks."""
    return ca.top_courses_approx(clicks(spark, root, ["day", "course_id"]))


def hourly_course_clicks_batch(spark: SparkSession, root: str) -> DataFrame:
    """Course clicks per event-time hour, computed over the whole table at once."""
    return cr.hourly_course_clicks(clicks(spark, root, ["ts", "course_id"]))


def reject_reasons_by_partition(spark: SparkSession, root: str) -> DataFrame:
    """Rejected access-log messages per topic partition and reason, with their share."""
    return ck.reject_reasons_by_partition(weblog_messages(spark, root))


def new_vs_returning_visitors_daily(spark: SparkSession, root: str) -> DataFrame:
    """Distinct visitors per day split into first-time and returning addresses."""
    return cr.new_vs_returning_visitors_daily(clicks(spark, root, ["day", "ip"]))


def session_length_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per day: click sessions, their mean and longest length and clicks per session."""
    return ca.session_length_daily(click_sessions(spark, root))


def _visitor_messages(spark: SparkSession, root: str) -> DataFrame:
    return spread_input(read_table(spark, root, "visitor_messages"))


def visit_sources_daily(spark: SparkSession, root: str) -> DataFrame:
    """Visits per day and referring site, and how many reach a course page and then a lesson."""
    return vs.visit_sources_daily(ck.accepted(ck.parse_access_log(_visitor_messages(spark, root))))


def visitor_retention_weekly(spark: SparkSession, root: str) -> DataFrame:
    """Share of the clients first seen in a week that come back in each later week."""
    return vs.visitor_retention_weekly(
        ck.accepted(ck.parse_access_log(_visitor_messages(spark, root))))


def related_courses(spark: SparkSession, root: str) -> DataFrame:
    """The ten courses most often opened in the same session as each course."""
    return vs.related_courses(ck.course_clicks(ck.parse_access_log(_visitor_messages(spark, root))))


def session_length_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Per day, how many visits returning clients made to course pages, and the median and
    95th percentile of their length in seconds (rank error below 0.01%)."""
    found = ca.click_sessions(clicks_of(_visitor_messages(spark, root), ["ip", "ts", "course_id"]))
    length = F.unix_timestamp("session_end") - F.unix_timestamp("session_start")
    return (found.groupBy(F.date_format("session_start", "yyyyMMdd").alias("day"))
            .agg(F.count("*").alias("sessions"),
                 F.percentile_approx(length.cast("double"), [0.5, 0.95], 10_000).alias("p"))
            .select("day", "sessions", F.col("p")[0].alias("p50"), F.col("p")[1].alias("p95")))
