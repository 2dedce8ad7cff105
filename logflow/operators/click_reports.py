"""Counts and rankings over cleaned course clicks.

Every report groups by low-cardinality keys (day, course, host, status), so
Spark aggregates partially on each executor before the shuffle; a hot course
page therefore costs one partial row per task, not one shuffle row per click.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import accesslog as al
from ..functions.timebuckets import day_string_to_date, epoch_floor, utc_day_string, utc_instant
from .clicks import row_key


def course_clicks_daily(clicks: DataFrame) -> DataFrame:
    """Hits per (day, course_id) with the counter row key ``<day>_<course>``."""
    return (clicks.groupBy("day", "course_id").agg(F.count(F.lit(1)).alias("click_count"))
            .select("day", "course_id", row_key("day", "course_id").alias("row_key"),
                    "click_count"))


def search_clicks_daily(clicks: DataFrame) -> DataFrame:
    """Hits per (day, host, course_id) for clicks with a referring host,
    with the row key ``<day>_<host>_<course>``."""
    return (clicks.select("day", "course_id", al.referer_host("referer").alias("host"))
            .where(F.col("host") != "")
            .groupBy("day", "host", "course_id").agg(F.count(F.lit(1)).alias("click_count"))
            .select("day", "host", "course_id",
                    row_key("day", "host", "course_id").alias("row_key"), "click_count"))


def course_status_clicks_daily(clicks: DataFrame) -> DataFrame:
    """Hits per (day, course_id, status_code)."""
    return clicks.groupBy("day", "course_id", "status_code").agg(
        F.count(F.lit(1)).alias("click_count"))


def referral_share_daily(clicks: DataFrame) -> DataFrame:
    """Per (day, course_id): all clicks, those with a referring host, and their share."""
    referred = (al.referer_host("referer") != "").cast("long")
    return (clicks.groupBy("day", "course_id")
            .agg(F.count(F.lit(1)).alias("clicks"), F.sum(referred).alias("referred_clicks"))
            .withColumn("share", F.col("referred_clicks") / F.col("clicks")))


def top_per_group(df: DataFrame, group_cols: list[str], order_cols: list, k: int,
                  rank_col: str = "rank") -> DataFrame:
    """First ``k`` rows of each group in the given order, numbered from 1.

    ``df`` must already be aggregated to one row per ranked item, so a group
    holds at most the number of distinct items of that group.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order_cols)
    return (df.withColumn(rank_col, F.row_number().over(w))
            .where(F.col(rank_col) <= k))


def top_courses_daily(daily: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most clicked courses of each day; ties go to the smaller course id."""
    ranked = top_per_group(daily, ["day"], [F.col("click_count").desc(), F.col("course_id")], k)
    return ranked.select("day", F.col("rank").cast("int"), "course_id", "click_count")


def heavy_clients_daily(clicks: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` client addresses with the most clicks each day; ties by address byte order."""
    per_ip = clicks.groupBy("day", "ip").agg(F.count(F.lit(1)).alias("clicks"))
    ranked = top_per_group(per_ip, ["day"],
                           [F.col("clicks").desc(), F.col("ip")], k)
    return ranked.select("day", F.col("rank").cast("int"), "ip", "clicks")


def course_clicks_rollup(clicks: DataFrame) -> DataFrame:
    """Click totals per course at three levels: each day, each ISO week (by its Monday),
    and the whole span (period '')."""
    per_day = clicks.groupBy("day", "course_id").agg(F.count(F.lit(1)).alias("click_count"))
    date = day_string_to_date("day")
    monday = F.date_format(F.date_trunc("week", date).cast("date"), "yyyyMMdd")
    with_week = per_day.select("day", "course_id", "click_count", monday.alias("week"))
    rolled = (with_week.rollup("course_id", "week", "day")
              .agg(F.sum("click_count").alias("click_count"), F.grouping_id().alias("_g")))
    # grouping id over (course_id, week, day): 0 = day level, 1 = week level, 3 = all.
    level = (F.when(F.col("_g") == 0, F.lit("day")).when(F.col("_g") == 1, F.lit("week"))
             .when(F.col("_g") == 3, F.lit("all")))
    period = (F.when(F.col("_g") == 0, F.col("day")).when(F.col("_g") == 1, F.col("week"))
              .otherwise(F.lit("")))
    return (rolled.where(F.col("_g").isin(0, 1, 3))
            .select(level.alias("level"), period.alias("period"), "course_id",
                    F.col("click_count").cast("long").alias("click_count")))


def distinct_visitors_daily(clicks: DataFrame) -> DataFrame:
    """Exact distinct client addresses and clicks per (day, course_id).

    Counted in two aggregations keyed by (day, course_id, ip) and then
    (day, course_id), so no group ever holds a set of addresses in memory.
    """
    per_ip = clicks.groupBy("day", "course_id", "ip").agg(F.count(F.lit(1)).alias("n"))
    return per_ip.groupBy("day", "course_id").agg(
        F.count(F.lit(1)).alias("visitors"), F.sum("n").alias("clicks"))


def distinct_visitors_daily_approx(clicks: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """HyperLogLog estimate of distinct client addresses per (day, course_id).

    The sketch keeps small groups as an exact list of hashed addresses and
    switches to ``2**lg_config_k`` registers only when a group grows; at 14 the
    relative standard error is about 0.8%, so estimates stay well inside 5%.
    Sketches merge across tasks, so memory per group is bounded whatever the
    number of clicks.
    """
    sketch = F.hll_sketch_agg("ip", lg_config_k)
    return (clicks.groupBy("day", "course_id").agg(sketch.alias("_sketch"))
            .select("day", "course_id",
                    F.hll_sketch_estimate("_sketch").cast("double").alias("visitors_estimate")))


def today_so_far_counts(clicks: DataFrame, as_of: str) -> DataFrame:
    """Clicks per course of the day of ``as_of`` (a UTC instant) that had arrived by ``as_of``."""
    instant = utc_instant(as_of)
    as_of_day = utc_day_string(instant)
    return (clicks.where((F.col("timestamp") <= instant) & (F.col("day") == as_of_day))
            .groupBy("course_id").agg(F.count(F.lit(1)).alias("click_count")))


def late_click_report(clicks: DataFrame) -> DataFrame:
    """Clicks per (day in the line, UTC day of arrival) and the days between them."""
    arrival_day = utc_day_string("timestamp")
    per_pair = clicks.groupBy("day", arrival_day.alias("arrival_day")).agg(
        F.count(F.lit(1)).alias("clicks"))
    days_late = F.datediff(day_string_to_date("arrival_day"), day_string_to_date("day"))
    return per_pair.select("day", "arrival_day", days_late.cast("int").alias("days_late"),
                           "clicks")


def status_error_rate_hourly(requests: DataFrame) -> DataFrame:
    """Per UTC hour of the line time: requests, 4xx and 5xx counts and the error share."""
    status = F.col("status_code")
    return (requests.groupBy(epoch_floor("ts", 3600).alias("hour"))
            .agg(F.count(F.lit(1)).alias("requests"),
                 F.sum(status.between(400, 499).cast("long")).alias("client_errors"),
                 F.sum(status.between(500, 599).cast("long")).alias("server_errors"))
            .withColumn("error_share",
                        (F.col("client_errors") + F.col("server_errors")) / F.col("requests")))


def search_terms_daily(clicks: DataFrame) -> DataFrame:
    """Clicks per (day, referring host, search text of the referer)."""
    term = al.search_term("referer")
    return (clicks.select("day", al.referer_host("referer").alias("host"), term.alias("term"))
            .where((F.col("host") != "") & F.col("term").isNotNull() & (F.col("term") != ""))
            .groupBy("day", "host", "term").agg(F.count(F.lit(1)).alias("clicks")))


def hourly_course_clicks(clicks: DataFrame) -> DataFrame:
    """Clicks per (UTC hour of the line time, course_id)."""
    return (clicks.groupBy(epoch_floor("ts", 3600).alias("window_start"), "course_id")
            .agg(F.count(F.lit(1)).alias("clicks")))


def new_vs_returning_visitors_daily(clicks: DataFrame) -> DataFrame:
    """Per day: distinct client addresses, those clicking for the first time in the
    data and those seen on an earlier day.

    Each address's first day comes from a window over its distinct active days,
    at most one row per day however many clicks the address made.
    """
    active = clicks.select("day", "ip").distinct()
    first = F.min("day").over(Window.partitionBy("ip"))
    is_new = (F.col("day") == F.col("_first")).cast("long")
    return (active.withColumn("_first", first)
            .groupBy("day")
            .agg(F.count(F.lit(1)).alias("visitors"), F.sum(is_new).alias("new_visitors"))
            .withColumn("returning_visitors", F.col("visitors") - F.col("new_visitors")))
