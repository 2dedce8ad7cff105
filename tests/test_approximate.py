"""Jobs whose result is approximate or not fixed, checked against brute force at sf0.01,
and plan-shape checks on the batch jobs."""

from __future__ import annotations

import math
import re

import pytest
from pyspark.sql import functions as F

from logflow.plans import clicks as click_jobs
from logflow.plans import counters as counter_jobs

from .conftest import data_root


@pytest.fixture(scope="module")
def root():
    return data_root("sf0.01")


def test_distinct_visitors_estimate_bounds(spark, root):
    exact = {(r.day, r.course_id): r.visitors
             for r in click_jobs.distinct_visitors_daily(spark, root).collect()}
    approx = {(r.day, r.course_id): r.visitors_estimate
              for r in click_jobs.distinct_visitors_daily_approx(spark, root).collect()}
    assert exact.keys() == approx.keys()
    for key, n in exact.items():
        if n <= 10:
            assert approx[key] == n, key
        else:
            assert abs(approx[key] - n) <= 0.05 * n, key


def test_top_courses_approx_bounds(spark, root):
    daily = click_jobs.course_clicks_daily(spark, root).collect()
    totals, counts = {}, {}
    for r in daily:
        totals[r.day] = totals.get(r.day, 0) + r.click_count
        counts[(r.day, r.course_id)] = r.click_count
    got = {(r.day, r.course_id): r.click_estimate
           for r in click_jobs.top_courses_approx(spark, root).collect()}
    for (day, course), n in counts.items():
        if n >= 0.01 * totals[day]:
            assert (day, course) in got
        if n < 0.009 * totals[day]:
            assert (day, course) not in got
    for (day, course), est in got.items():
        assert abs(est - counts[(day, course)]) <= 0.001 * totals[day]


def test_arrival_delay_quantile_ranks(spark, root):
    requests = click_jobs.requests(spark, root)
    delay = (F.unix_micros("timestamp") - F.unix_micros("ts")) / 1e6
    per_day = {}
    for r in requests.select("day", delay.alias("d")).collect():
        per_day.setdefault(r.day, []).append(r.d)
    for r in click_jobs.arrival_delay_quantiles(spark, root).collect():
        values = sorted(per_day[r.day])
        n = len(values)
        for q, got in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            target = q * n
            lo = sum(1 for v in values if v < got)
            hi = sum(1 for v in values if v <= got)
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1, (r.day, q)


def test_watermarked_hours_never_exceed_unbounded_counts(spark, root):
    exact = {(r.window_start, r.course_id): r.clicks
             for r in click_jobs.hourly_course_clicks_batch(spark, root).collect()}
    wm = counter_jobs.hourly_course_clicks_watermarked(spark, root).collect()
    assert wm
    for r in wm:
        assert 0 < r.clicks <= exact[(r.window_start, r.course_id)]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    click_jobs.course_clicks_daily, click_jobs.search_clicks_daily, click_jobs.click_sessions,
    click_jobs.distinct_visitors_daily, click_jobs.heavy_clients_daily,
    click_jobs.course_click_trend, click_jobs.click_spike_detection,
])
def test_plans_have_no_python_or_cartesian_steps(spark, root, job):
    plan = _plan(job(spark, root))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan


def test_daily_counts_read_only_needed_columns(spark, root):
    plan = _plan(click_jobs.course_clicks_daily(spark, root))
    assert "ReadSchema: struct<topic:string,partition:int,offset:bigint,value:binary>" in plan


def test_top_k_is_limited_before_the_shuffle(spark, root):
    plan = _plan(click_jobs.heavy_clients_daily(spark, root))
    assert "WindowGroupLimit" in plan


def test_archived_day_reads_only_its_folder(spark, root):
    df = counter_jobs.archived_day_course_counts(spark, root, "20260315")
    assert df.count() > 0
    filters = re.search(r"PartitionFilters: \[([^\]]*)\]", _plan(df))[1]
    assert re.search(r"\(day#\d+ = 20260315\)", filters)
    assert counter_jobs.archived_day_course_counts(spark, root, "20250101").collect() == []
