"""Reports on small rows made up for the tests, with expected rows worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from logflow.operators import click_reports, offsets, tokens, visitors

T0 = dt.datetime(2026, 3, 6, 23, 0)  # a Friday


def at(minutes: float) -> dt.datetime:
    return T0 + dt.timedelta(minutes=minutes)


def rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=str)


@pytest.fixture()
def requests(spark):
    made_up = [
        # One visit over midnight: course page, then a lesson; one row delivered twice.
        ("a", at(40), 0, '"https://find.example/q"', "/course/list", 0),
        ("a", at(50), 1, '"-"', "/class/7.html", 7),
        ("a", at(50), 1, '"-"', "/class/7.html", 7),
        ("a", at(80), 2, '"-"', "/learn/1", 0),
        ("a", at(90), 3, '"-"', "/class/8.html", 8),
        # Over thirty minutes later: a lesson before the course page does not count.
        ("a", at(121), 4, '"-"', "/learn/2", 0),
        ("a", at(122), 5, '"-"', "/class/7.html", 7),
        ("b", at(0), 6, '"https://find.example/q"', "/class/8.html", 8),
        ("b", at(1), 7, '"-"', "/class/7.html", 7),
        ("b", at(2), 8, '"-"', "/class/9.html", 9),
        # Monday of the week after next.
        ("b", at(60 * 24 * 9 + 60), 9, '"-"', "/course/list", 0)]
    return spark.createDataFrame(
        [("log", 0, *row[2:3], row[0], row[1], *row[3:]) for row in made_up],
        "topic string, partition int, offset long, ip string, ts timestamp, referer string, "
        "url string, course_id int")


def test_visit_sources(requests):
    assert rows(visitors.visit_sources_daily(requests)) == [
        ("20260306", "find.example", 2, 2, 1), ("20260307", "", 1, 1, 0), ("20260316", "", 1, 0, 0)]


def test_weekly_retention(requests):
    assert rows(visitors.visitor_retention_weekly(requests)) == [
        ("20260302", 0, 2, 1.0), ("20260302", 2, 1, 0.5)]


def test_related_courses(requests):
    # Course clicks alone make sessions: a's three are over 30 minutes apart, b's are together.
    clicks = requests.where("course_id != 0")
    third = clicks.where("ip = 'b' AND course_id < 9").withColumn("ip", F.lit("c"))
    got = rows(visitors.related_courses(clicks.unionByName(third)))
    assert got == [(7, 1, 8, 2, 2 / 4), (7, 2, 9, 1, 1 / 4), (8, 1, 7, 2, 2 / 3),
                   (8, 2, 9, 1, 1 / 3), (9, 1, 7, 1, 1.0), (9, 2, 8, 1, 1.0)]


def test_counts_known_at_an_instant_and_late_clicks(spark):
    clicks = spark.createDataFrame(
        [("20260306", 7, at(0)), ("20260306", 7, at(30)), ("20260306", 8, at(31)),
         ("20260305", 7, at(0))], "day string, course_id int, timestamp timestamp")
    assert rows(click_reports.today_so_far_counts(clicks, "2026-03-06 23:30:00")) == [(7, 2)]
    assert rows(click_reports.late_click_report(clicks)) == [
        ("20260305", "20260306", 1, 1), ("20260306", "20260306", 0, 3)]


def test_error_rate(spark):
    made_up = [(at(0), 200), (at(59), 404), (at(59.9), 500), (at(1), 302), (at(60), 399)]
    assert rows(click_reports.status_error_rate_hourly(
        spark.createDataFrame(made_up, "ts timestamp, status_code int"))) == [
        (at(0), 4, 1, 1, 0.5), (at(60), 1, 0, 0, 0.0)]


def test_offset_reports(spark):
    store = spark.createDataFrame(
        [("log", "g", 0, 0, 5, at(0)), ("log", "g", 0, 5, 7, at(1)), ("log", "g", 0, 5, 9, at(1))],
        "topic string, group_id string, partition int, from_offset long, until_offset long, "
        "committed_at timestamp")
    assert rows(offsets.current_offsets(store)) == [("log", "g", 0, 5, 9, at(1))]
    messages = spark.createDataFrame(
        [("log", 0, 3, at(0), b"k"), ("log", 0, 3, at(0), b"k"), ("log", 0, 4, at(0.5), None),
         ("log", 1, 4, at(0.1), b"k")],
        "topic string, partition int, offset long, timestamp timestamp, key binary")
    assert rows(offsets.duplicate_deliveries(messages)) == [("log", 0, 3, 2, 1, 1),
                                                            ("log", 1, 1, 1, 0, 0)]
    assert rows(offsets.keyed_message_counts(messages)) == [("k", 2, at(0), at(0.1)),
                                                            (None, 1, at(0.5), at(0.5))]
    assert [row[1] for row in rows(offsets.interval_counts(messages, 10))] == [2, 0, 0, 1]


def test_sliding_windows(spark):
    lines = spark.createDataFrame([(at(0.2), "x y x"), (at(0.5), "x")],
                                  "arrived_at timestamp, value string")
    second = lambda n: at(n / 60)
    assert rows(tokens.sliding_word_counts(lines, "arrived_at")) == sorted([
        (second(-10), "x", 2), (second(0), "x", 2), (second(10), "x", 3), (second(20), "x", 1),
        (second(30), "x", 1), *((second(n), "y", 1) for n in (-10, 0, 10))], key=str)
