"""Reports on clients that come back: where visits start, weekly retention, related courses.

Requests are first summarised per client and half hour. Only these summaries are ordered and
joined, so a client with a large share of all requests never lands in one task as raw rows.
Repeated deliveries of a request change none of the results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.accesslog import referer_host
from ..functions.timebuckets import utc_day_string
from ..session import materialize
from .asof import as_of_join
from .click_analytics import SESSION_GAP_SECONDS, session_parts, sessions_from_buckets

LESSON_PREFIX = "/learn/"
_WEEK_SECONDS = 7 * 86_400
_MONDAY = 3 * 86_400  # the epoch began on a Thursday, three days into a week


def visit_sources_daily(requests: DataFrame) -> DataFrame:
    """Per day and referring host: the visits it started, those with a course page, and those
    with a lesson after a course page. A visit ends after 30 idle minutes and counts on the
    day of its first request; ``host`` is empty if that request names none."""
    place = [F.col(c) for c in ("ts", "topic", "partition", "offset")]
    bucket = F.floor(F.unix_seconds("ts") / F.lit(SESSION_GAP_SECONDS)).cast("long")
    parts = materialize(requests.groupBy("ip", bucket.alias("bucket")).agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), F.count("*").alias("clicks"),
        F.min(F.struct(*place, "referer")).alias("first"),
        F.min(F.when(F.col("course_id") != 0, F.struct(*place))).alias("course"),
        F.max(F.when(F.col("url").startswith(LESSON_PREFIX), F.struct(*place))).alias("lesson")))
    starts = sessions_from_buckets(parts).select("ip", "bucket", "session_start")
    visits = (parts.join(starts, ["ip", "bucket"]).groupBy("ip", "session_start")
              .agg(F.min("first").alias("first"), F.min("course").alias("course"),
                   F.max("lesson").alias("lesson")))
    return (visits.groupBy(utc_day_string("session_start").alias("day"),
                           referer_host("first.referer").alias("host"))
            .agg(F.count("*").alias("visits"), F.count("course").alias("course_visits"),
                 F.count_if(F.col("lesson") > F.col("course")).alias("lesson_visits")))


def visitor_retention_weekly(requests: DataFrame) -> DataFrame:
    """Of the clients first seen in a week (from Monday, UTC), how many and what share have a
    request ``weeks_later`` weeks on."""
    week = F.floor((F.unix_seconds("ts") + _MONDAY) / F.lit(_WEEK_SECONDS)).cast("int")
    active = requests.select("ip", week.alias("week")).distinct()
    cohort = F.min("week").over(Window.partitionBy("ip"))
    counts = (active.select(cohort.alias("cohort"), "week").groupBy("cohort", "week")
              .agg(F.count("*").alias("clients")))
    everyone = F.first("clients").over(Window.partitionBy("cohort").orderBy("week"))
    monday = F.date_from_unix_date(F.col("cohort") * 7 - 3)
    return counts.select(F.date_format(monday, "yyyyMMdd").alias("cohort_week"),
                         (F.col("week") - F.col("cohort")).alias("weeks_later"), "clients",
                         (F.col("clients") / everyone).alias("share"))


def related_courses(clicks: DataFrame, most: int = 10) -> DataFrame:
    """For each course page the ``most`` others that are opened in the same session most often,
    ties to the smaller id, with the share of the course's sessions that open both.

    Pairs are counted in the task that forms them; a session gives at most one for every two
    courses of the catalogue, however many clicks it has.
    """
    opened = materialize(session_parts(clicks).select("ip", "session_start", "course_id").distinct())
    others = opened.withColumnRenamed("course_id", "related_id")
    pairs = (opened.join(others, ["ip", "session_start"]).where("course_id < related_id")
             .groupBy("course_id", "related_id").agg(F.count("*").alias("shared_sessions")))
    both = pairs.select("shared_sessions", F.inline(F.array(
        F.struct("course_id", "related_id"),
        F.struct(F.col("related_id").alias("course_id"), F.col("course_id").alias("related_id")))))
    order = Window.partitionBy("course_id").orderBy(F.desc("shared_sessions"), "related_id")
    best = both.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    sessions = opened.groupBy("course_id").agg(F.count("*").alias("sessions"))
    return best.join(sessions, "course_id").select(
        "course_id", "rank", "related_id", "shared_sessions",
        (F.col("shared_sessions") / F.col("sessions")).alias("share"))


# ------------------------------------------------------------ client profiles

def client_profiles(clicks: DataFrame) -> DataFrame:
    """Per client address of distinct course clicks: ``clicks``, ``first_seen`` and ``last``,
    the click with the largest time, ties to the larger topic, partition and offset."""
    last = F.struct("ts", "topic", "partition", "offset", "course_id")
    return clicks.groupBy("ip").agg(F.count("*").alias("clicks"), F.min("ts").alias("first_seen"),
                                    F.max(last).alias("last"))


def merge_profiles(profiles: DataFrame) -> DataFrame:
    """One profile per client from those of separate sets of clicks."""
    return profiles.groupBy("ip").agg(F.sum("clicks").alias("clicks"),
                                      F.min("first_seen").alias("first_seen"),
                                      F.max("last").alias("last"))


# ------------------------------------------------------------ active visitors

WINDOW_MINUTES = 5


def minute_of(ts: str) -> Column:
    """Number of the minute since the epoch."""
    return F.floor(F.unix_seconds(ts) / 60)


def by_window_hour(minutes: DataFrame) -> DataFrame:
    """``ip`` and ``minute`` with each ``hour`` in which a window that holds the minute starts."""
    hours = [F.floor((F.col("minute") - back) / 60) for back in (WINDOW_MINUTES - 1, 0)]
    return minutes.select("ip", "minute", F.explode(F.array_distinct(F.array(*hours))).alias("hour"))


def visitors_by_window(minutes: DataFrame) -> DataFrame:
    """Distinct clients in each window of ``WINDOW_MINUTES`` that starts at a full minute.

    ``minutes`` are distinct rows of ``by_window_hour``, complete for their hours. A request in
    minute m counts in the windows that start from m - 4 to m. For each client these stretches
    are joined where they overlap, so that only their ends are counted: +1 where one begins,
    -1 behind its last window, and a running sum over the hour.
    """
    start = F.col("hour") * 60
    before = F.lag("minute").over(Window.partitionBy("ip", "hour").orderBy("minute"))
    end = F.least(F.col("minute") + 1, start + 60)
    begin = F.least(F.greatest(F.col("minute") - (WINDOW_MINUTES - 1), before + 1, start), end)
    changes = (minutes.select("hour", begin.alias("begin"), end.alias("end")).select(
        "hour", F.inline(F.array(F.struct(F.col("begin").alias("at"), F.lit(1).alias("n")),
                                 F.struct(F.col("end").alias("at"), F.lit(-1).alias("n")))))
        .groupBy("hour", "at").agg(F.sum("n").alias("n")))
    order = Window.partitionBy("hour").orderBy("at")
    counts = changes.select("at", F.lead("at").over(order).alias("next"),
                            F.sum("n").over(order).alias("visitors")).where("visitors > 0")
    return counts.select(F.explode(F.sequence("at", F.col("next") - 1)).alias("at"), "visitors") \
        .select(F.timestamp_seconds(F.col("at") * 60).alias("window_start"), "visitors")


# ------------------------------------------------------------ course audiences

#: Sketches of 2**15 entries are exact up to that many clients, and then off by 0.6% (one sigma).
SKETCH_BITS = 15


def course_audiences(clicks: DataFrame) -> DataFrame:
    """A theta sketch of the clients per day and course; repeated clicks do not change it."""
    return clicks.groupBy("day", "course_id").agg(
        F.theta_sketch_agg("ip", SKETCH_BITS).alias("clients"))


def audience_overlap(audiences: DataFrame, with_id: int, without_id: int) -> DataFrame:
    """For each other course of ``audiences``: its ``clients``, how many of them also saw course
    ``with_id`` (``both``), and how many of those did not see ``without_id`` (``both_not_c``)."""
    courses = audiences.groupBy("course_id").agg(
        F.theta_union_agg("clients", SKETCH_BITS).alias("clients"))
    one = lambda course: F.max(F.when(F.col("course_id") == course, F.col("clients")))
    # One row of two sketches of bounded size.
    asked = courses.where(F.col("course_id").isin(with_id, without_id)).agg(
        one(with_id).alias("b"), one(without_id).alias("c"))
    both = F.theta_intersection("clients", "b")
    return (courses.where(~F.col("course_id").isin(with_id, without_id)).crossJoin(F.broadcast(asked))
            .select("course_id", F.lit(with_id).alias("with_id"), F.lit(without_id).alias("without_id"),
                    F.theta_sketch_estimate("clients").alias("clients"),
                    F.coalesce(F.theta_sketch_estimate(both), F.lit(0)).alias("both"),
                    F.coalesce(F.theta_sketch_estimate(F.theta_difference(both, "c")),
                               F.theta_sketch_estimate(both), F.lit(0)).alias("both_not_c")))


# ------------------------------------------------------------ finished visits

def visit_parts(requests: DataFrame) -> DataFrame:
    """Distinct requests summed up per client and half hour, in which no visit can end."""
    bucket = F.floor(F.unix_seconds("ts") / F.lit(SESSION_GAP_SECONDS)).cast("long")
    place = F.struct("ts", "topic", "partition", "offset", "url")
    return requests.groupBy("ip", bucket.alias("bucket")).agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), F.count("*").alias("clicks"),
        F.min(place).alias("entry"), F.max(place).alias("exit"))


def merge_visit_parts(parts: DataFrame) -> DataFrame:
    """One part per client and half hour from those of separate sets of requests."""
    return parts.groupBy("ip", "bucket").agg(
        F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"),
        F.sum("clicks").alias("clicks"), F.min("entry").alias("entry"), F.max("exit").alias("exit"))


def with_visit(parts: DataFrame) -> DataFrame:
    """Adds the ``visit_start`` and ``visit_end`` of each part's visit."""
    starts = sessions_from_buckets(parts).select("ip", "bucket",
                                                 F.col("session_start").alias("visit_start"))
    visit = Window.partitionBy("ip", "visit_start")
    return parts.join(starts, ["ip", "bucket"]).withColumn("visit_end", F.max("last_ts").over(visit))


def visits_of(parts: DataFrame) -> DataFrame:
    """Visits from the parts of ``with_visit``, with their first and last page."""
    return parts.groupBy("ip", "visit_start", "visit_end").agg(
        F.sum("clicks").alias("requests"), F.min("entry").alias("entry"),
        F.max("exit").alias("exit")).select(
        "ip", "visit_start", "visit_end", "requests", F.col("entry.url").alias("entry_url"),
        F.col("exit.url").alias("exit_url"))


# ------------------------------------------------------------ lessons after course pages

def lesson_after_course(requests: DataFrame, within: str = "15 minutes") -> DataFrame:
    """Each course click with the first lesson its client opens from then on and ``within`` that
    time; clicks without one are left out.

    ``lesson`` is the lesson request's time, topic, partition, offset and url; the smallest counts.
    """
    # Time runs backwards here, so the latest lesson "before" a click is the next one after it.
    back = (-F.unix_micros("ts")).alias("back")
    lessons = requests.where(F.col("url").startswith(LESSON_PREFIX)).groupBy("ip", back).agg(
        F.min(F.struct("ts", "topic", "partition", "offset", "url")).alias("lesson"))
    clicks = requests.where("course_id != 0").select(
        "topic", "partition", "offset", "ip", "ts", "course_id", back.alias("_back"))
    found = as_of_join(clicks, lessons, "ip", "_back", "back")
    return found.where(F.col("lesson.ts") <= F.col("ts") + F.expr(f"INTERVAL {within}")) \
        .drop("_back", "back")


# ------------------------------------------------------------ ways through the site

def page_flow(requests: DataFrame) -> DataFrame:
    """How often clients go from each ``page`` to each ``next_page`` within a visit.

    A page is the url before its first '?'. NULL stands for where visits begin and end. Requests
    are ordered within half hours of a client only, and these by their first and last pages.
    """
    page = F.substring_index("url", "?", 1)
    bucket = F.floor(F.unix_seconds("ts") / F.lit(SESSION_GAP_SECONDS)).cast("long")
    opened = materialize(requests.select("topic", "partition", "offset", "ip", "ts",
                                         page.alias("url"), bucket.alias("bucket")).distinct())
    place = Window.partitionBy("ip", "bucket").orderBy("ts", "topic", "partition", "offset")
    within = opened.select(F.col("url").alias("page"), F.lead("url").over(place).alias("next_page"),
                           F.lead("ts").over(place).alias("then")).where("then IS NOT NULL")
    order = Window.partitionBy("ip", "visit_start").orderBy("bucket")
    between = with_visit(materialize(visit_parts(opened))).select(
        F.lag("exit.url").over(order).alias("before"), F.col("entry.url").alias("entry"),
        F.col("exit.url").alias("exit"), F.lead("bucket").over(order).isNull().alias("last"))
    steps = F.array(F.struct(F.col("before").alias("page"), F.col("entry").alias("next_page")),
                    F.when(F.col("last"), F.struct(F.col("exit").alias("page"),
                                                   F.lit(None).cast("string").alias("next_page"))))
    moves = (within.drop("then").unionByName(between.select(F.inline(F.array_compact(steps))))
             .groupBy("page", "next_page").agg(F.count("*").alias("moves")))
    share = F.col("moves") / F.sum("moves").over(Window.partitionBy("page"))
    return moves.select("page", "next_page", "moves", share.alias("share"))


def lesson_credit(requests: DataFrame, days: int = 7) -> DataFrame:
    """Per day and referring host, the credit for visits that reach a lesson.

    Each such visit hands out 1 in equal parts to the client's visits that started in the ``days``
    before it, itself included, and they pass it to the host that brought them.
    ``lesson_visits`` counts the visits that gave the host a part.
    """
    span = days * 86_400
    place = F.struct("ts", "topic", "partition", "offset", "referer")
    bucket = F.floor(F.unix_seconds("ts") / F.lit(SESSION_GAP_SECONDS)).cast("long")
    parts = materialize(requests.groupBy("ip", bucket.alias("bucket")).agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), F.count("*").alias("clicks"),
        F.min(place).alias("first"),
        F.max(F.col("url").startswith(LESSON_PREFIX)).alias("lesson")))
    starts = sessions_from_buckets(parts).select("ip", "bucket", "session_start")
    visits = materialize(
        parts.join(starts, ["ip", "bucket"]).groupBy("ip", "session_start")
        .agg(F.min("first").alias("first"), F.max("lesson").alias("lesson"))
        .select("ip", F.unix_seconds("session_start").alias("start"), "lesson",
                utc_day_string("session_start").alias("day"),
                referer_host("first.referer").alias("host")))
    recent = Window.partitionBy("ip").orderBy("start").rangeBetween(-span, 0)
    credited = (visits.withColumn("touches", F.count("*").over(recent)).where("lesson")
                .select("ip", F.col("start").alias("at"), "day", "touches",
                        F.floor(F.col("start") / span).alias("period")))
    # A visit can be a touch of those in its own period and the next.
    own = F.floor(F.col("start") / span)
    touches = visits.select("ip", "start", "host", F.explode(F.array(own, own + 1)).alias("period"))
    hosts = (credited.join(touches, ["ip", "period"])
             .where((F.col("start") <= F.col("at")) & (F.col("start") >= F.col("at") - span))
             .groupBy("ip", "at", "day", "touches", "host").agg(F.count("*").alias("n")))
    return hosts.groupBy("day", "host").agg(F.sum(F.col("n") / F.col("touches")).alias("credit"),
                                            F.count("*").alias("lesson_visits"))
