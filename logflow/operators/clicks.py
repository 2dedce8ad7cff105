"""Clean raw access-log messages into typed course clicks, and explain the rejects.

``parse_access_log`` adds the parsed fields and a ``reason`` column to every
message in one flat projection, so a caller can persist that once and take
clicks and rejects from the same pass. Rejection rules are checked in a fixed
order and the first failing one is the reason:

``null_value``, ``too_few_fields``, ``bad_time``, ``bad_url``, ``bad_status``,
``bad_course_id``.

A message is identified by (topic, partition, offset) and redelivered copies
are identical in every column, so copies are dropped with ``distinct`` after
parsing and projecting: the de-duplication is a hash aggregation over only the
columns a job needs, with copies inside one task collapsed before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import accesslog as al
from ..functions.text import decode_utf8

MESSAGE_KEY = ["topic", "partition", "offset"]

CLICK_COLUMNS = ["topic", "partition", "offset", "ip", "time", "ts", "day", "course_id",
                 "status_code", "referer"]

REJECT_REASONS = ["null_value", "too_few_fields", "bad_time", "bad_url", "bad_status",
                  "bad_course_id"]


def parse_access_log(messages: DataFrame, value_col: str = "value",
                     course_prefix: str = al.COURSE_URL_PREFIX) -> DataFrame:
    """Add parsed access-log columns and ``reason`` (NULL when accepted) to each message.

    Keeps the message columns other than ``key`` and ``value`` and adds
    ``line, ip, time, ts, day, url, course_id, status_code, referer, reason``.

    The line is decoded and split once per message, and every parsed field is
    computed once in a projection. The fields then pass through a one-row
    ``inline`` generator, which filters cannot be pushed through: a later filter
    on a parsed field (``reason``, ``day``, ``referer`` ...) stays above it
    instead of being rewritten into the scan with the whole parse inlined.
    Only the message's own columns (topic, partition, offset, timestamp) can
    still reach the scan.
    """
    keep = [c for c in messages.columns if c not in ("key", value_col)]
    decoded = messages.select(*keep, decode_utf8(value_col).alias("line"))
    fields = decoded.select(*keep, "line", F.split("line", al.FIELD_SEPARATOR).alias("_f"),
                            al.has_min_fields("line").alias("_fields_ok"))
    part = lambda i: F.get(F.col("_f"), F.lit(i))
    split_up = fields.select(*keep, "line", "_fields_ok", part(0).alias("_ip"),
                             part(1).alias("_time_text"), part(2).alias("_request"),
                             part(3).alias("_status_text"), part(4).alias("_referer"))
    url = al.request_url("_request")
    compact = al.compact_log_time("_time_text")
    typed = split_up.select(
        *keep, "line", "_fields_ok", "_ip", "_referer",
        compact.alias("_time"), al.parse_log_time("_time_text").alias("_ts"),
        F.substring(compact, 1, 8).alias("_day"), url.alias("_url"),
        al.parse_status("_status_text").alias("_status"),
        al.course_id_from_url(url, course_prefix).alias("_course"))
    reason = (F.when(F.col("line").isNull(), F.lit("null_value"))
              .when(~F.col("_fields_ok"), F.lit("too_few_fields"))
              .when(F.col("_ts").isNull(), F.lit("bad_time"))
              .when(F.col("_url").isNull(), F.lit("bad_url"))
              .when(F.col("_status").isNull(), F.lit("bad_status"))
              .when(F.col("_course").isNull(), F.lit("bad_course_id")))
    fields_out = F.struct(
        F.col("line").alias("line"), F.col("_ip").alias("ip"), F.col("_time").alias("time"),
        F.col("_ts").alias("ts"), F.col("_day").alias("day"), F.col("_url").alias("url"),
        F.col("_course").alias("course_id"), F.col("_status").alias("status_code"),
        F.col("_referer").alias("referer"), reason.alias("reason"))
    parsed = typed.select(*keep, F.inline(F.array(fields_out)))
    return parsed.select(*keep, "line", "ip", "time", "ts", "day", "url", "course_id",
                         "status_code", "referer", "reason")


def accepted(parsed: DataFrame) -> DataFrame:
    """Accepted messages of ``parse_access_log`` output (course id 0 included)."""
    return parsed.where(F.col("reason").isNull())


def course_clicks(parsed: DataFrame) -> DataFrame:
    """Accepted messages that name a course page (course id not 0), not yet de-duplicated."""
    return parsed.where(F.col("reason").isNull() & (F.col("course_id") != 0))


def fail_on_reject(parsed: DataFrame) -> DataFrame:
    """Strict mode: the job fails on the first rejected message, naming it and the rule."""
    check = F.when(F.col("reason").isNotNull(), F.raise_error(F.concat(
        F.lit("rejected access-log message "), F.col("topic"), F.lit("/"),
        F.col("partition").cast("string"), F.lit("/"), F.col("offset").cast("string"),
        F.lit(": "), F.col("reason"))))
    return parsed.where(check.isNull())


def clean_access_log(messages: DataFrame, strict: bool = False,
                     course_prefix: str = al.COURSE_URL_PREFIX) -> DataFrame:
    """Typed course clicks: one row per distinct accepted message with a course id other than 0."""
    parsed = parse_access_log(messages, course_prefix=course_prefix)
    if strict:
        parsed = fail_on_reject(parsed)
    return course_clicks(parsed).select(*CLICK_COLUMNS).distinct()


def access_log_rejects(messages: DataFrame,
                       course_prefix: str = al.COURSE_URL_PREFIX) -> DataFrame:
    """One row per distinct rejected message: its decoded line and the first rule it breaks."""
    parsed = parse_access_log(messages, course_prefix=course_prefix)
    return (parsed.where(F.col("reason").isNotNull())
            .select(*MESSAGE_KEY, "line", "reason")
            .distinct())


def accepted_requests(messages: DataFrame) -> DataFrame:
    """Every distinct accepted message (course id 0 included) with its parsed fields."""
    parsed = parse_access_log(messages)
    return (accepted(parsed)
            .select(*CLICK_COLUMNS, "timestamp")
            .distinct())


def with_referer_host(clicks: DataFrame, referer_col: str = "referer") -> DataFrame:
    """Add ``host``: the referring host of each click ('' when there is none)."""
    return clicks.withColumn("host", al.referer_host(referer_col))


def course_ids_from_urls(messages: DataFrame) -> DataFrame:
    """Audit of the url rule: each distinct url of well-formed requests, its course id
    (NULL when the course url is malformed) and how many distinct messages carried it."""
    parsed = parse_access_log(messages)
    return (parsed.where(F.col("line").isNotNull() & al.has_min_fields("line")
                         & F.col("url").isNotNull())
            .select(*MESSAGE_KEY, "url", "course_id")
            .distinct()
            .groupBy("url")
            .agg(F.first("course_id").alias("course_id"), F.count(F.lit(1)).alias("messages")))


def referer_hosts(clicks: DataFrame) -> DataFrame:
    """Each distinct referer of the clicks, its referring host and its number of clicks."""
    return (clicks.groupBy("referer").agg(F.count(F.lit(1)).alias("clicks"))
            .select("referer", al.referer_host("referer").alias("host"), "clicks"))


def row_key(*parts: Column | str) -> Column:
    """Counter row key: the parts joined by '_'."""
    return F.concat_ws("_", *[F.col(p).cast("string") if isinstance(p, str) else p.cast("string")
                              for p in parts])


def reject_reasons_by_partition(messages: DataFrame) -> DataFrame:
    """Distinct rejected messages per topic partition and reason, with the share of the
    partition's distinct messages they make up: a producer writing malformed lines
    shows up as one partition with a high share."""
    counts = (parse_access_log(messages).select(*MESSAGE_KEY, "reason").distinct()
              .groupBy("topic", "partition", "reason").agg(F.count(F.lit(1)).alias("rejects")))
    total = F.sum("rejects").over(Window.partitionBy("topic", "partition"))
    return (counts.withColumn("_messages", total).where(F.col("reason").isNotNull())
            .select("topic", "partition", "reason", "rejects",
                    (F.col("rejects") / F.col("_messages")).alias("share")))
