"""Streams over returning clients: crashes, restarts and late files, on made-up messages."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from logflow.plans import visitors as jobs
from logflow.sinks import committed_table
from logflow.sources.schemas import SCHEMAS
from logflow.sources.tables import stream_parquet_dir
from logflow.streaming import visitors as sv

from .conftest import data_root

T0 = dt.datetime(2026, 3, 5, 23, 40)


def message(offset, ip, at, url="/class/7.html", partition=0):
    line = f'{ip}\t{at:%Y-%m-%d %H:%M:%S}\t"GET {url} HTTP/1.1"\t200\t"-"'
    return ("log", partition, offset, at, None, bytearray(line.encode()))


def land(spark, rows, folder):
    spark.createDataFrame(rows, SCHEMAS["visitor_messages"]).coalesce(1).write.mode("append") \
        .parquet(folder)


def made_up(n, seed=1, span=900):
    rng = random.Random(seed)
    return [message(i, f"10.0.0.{rng.randint(1, 9)}", T0 + dt.timedelta(seconds=rng.randint(0, span)),
                    rng.choice(["/class/7.html", "/class/8.html", "/course/list"]), i % 2)
            for i in range(n)]


def windows(rows):
    seen = {}
    for *_, at, _, line in rows:
        ip = line.decode().split("\t")[0]
        for back in range(5):
            start = at.replace(second=0) - dt.timedelta(minutes=back)
            seen.setdefault(start, set()).add(ip)
    return {start: len(ips) for start, ips in seen.items()}


def test_late_files_correct_reported_windows(spark, scratch):
    rows = made_up(120, span=3 * 3600)  # over an hour's end and midnight
    rng = random.Random(2)
    rng.shuffle(rows)
    for first, last in ((0, 50), (50, 80), (70, 120)):  # the last file repeats ten messages
        land(spark, rows[first:last], f"{scratch}/in")
        found = jobs.active_visitors_by_minute(
            spark, "", f"{scratch}/run", stream_parquet_dir(spark, f"{scratch}/in",
                                                            "visitor_messages", 1))
        assert {r.window_start: r.visitors for r in found.collect()} == windows(rows[:last])
        sv.compact_active_visitors(spark, f"{scratch}/run")
    again = sv.read_active_visitors(spark, f"{scratch}/run")
    assert {r.window_start: r.visitors for r in again.collect()} == windows(rows)


def profiles(rows):
    found = {}
    for topic, partition, offset, at, _, line in rows:
        ip, _, request, *_ = line.decode().split("\t")
        if "/class/" in request:
            clicks, first, last = found.get(ip, (0, at, (at,)))
            course = int(request.split("/class/")[1].split(".")[0])
            found[ip] = (clicks + 1, min(first, at), max(last, (at, topic, partition, offset, course)))
    return {ip: (n, first, last[0], last[-1]) for ip, (n, first, last) in found.items()}


def read(spark, table):
    return {r.ip: tuple(r[1:]) for r in sv.read_client_profiles(spark, table).collect()}


@pytest.mark.parametrize("writes", range(4))
def test_a_crash_between_writes_leaves_both_tables_as_they_were(spark, scratch, monkeypatch, writes):
    rows, table = made_up(60), f"{scratch}/table"
    rows.append(("log", 0, 99, T0, None, bytearray(b"broken")))
    land(spark, rows[:30], f"{scratch}/in")
    source = lambda: stream_parquet_dir(spark, f"{scratch}/in", "visitor_messages", 1)
    sv.run_client_profiles(source(), table, f"{scratch}/checkpoint")
    offsets = sv.read_consumed_offsets(spark, table).collect()

    done, write, publish = [], committed_table.write_part, committed_table.publish

    def crash_after(step):
        def run(*args):
            if len(done) == writes:
                raise OSError("made-up crash")
            done.append(step(*args))
        return run

    land(spark, rows[30:], f"{scratch}/in")
    monkeypatch.setattr(committed_table, "write_part", crash_after(write))
    monkeypatch.setattr(committed_table, "publish", crash_after(publish))
    with pytest.raises(Exception, match="made-up crash"):
        sv.run_client_profiles(source(), table, f"{scratch}/checkpoint")
    monkeypatch.undo()
    assert read(spark, table) == profiles(rows[:30])
    assert sv.read_consumed_offsets(spark, table).collect() == offsets
    sv.run_client_profiles(source(), table, f"{scratch}/checkpoint")
    assert read(spark, table) == profiles(rows[:-1])
    assert [r.reason for r in sv.read_profile_rejects(spark, table).collect()] == ["too_few_fields"]


def test_profiles_fold_and_ignore_a_stream_that_starts_afresh(spark, scratch, monkeypatch):
    monkeypatch.setattr(sv, "FOLD_AFTER", 2)
    rows = made_up(80)
    random.Random(3).shuffle(rows)
    for start in range(0, 80, 16):
        land(spark, rows[start:start + 20], f"{scratch}/in")  # four messages come twice
    for checkpoint in ("one", "two"):  # the second one reads everything again
        jobs.client_profiles_stream(
            spark, "", f"{scratch}/{checkpoint}", stream_parquet_dir(
                spark, f"{scratch}/in", "visitor_messages", 1), f"{scratch}/table")
        assert read(spark, f"{scratch}/table") == profiles(rows)
    version = committed_table.current_version(spark, f"{scratch}/table")
    assert version.number == 5 and version.base > 1


def visits(rows, latest):
    """Visits of on-time requests that are over by ``latest``."""
    own = {}
    for topic, partition, offset, arrived, _, line in rows:
        ip, ts, request, *_ = line.decode().split("\t")
        ts = dt.datetime.fromisoformat(ts)
        if arrived - ts <= dt.timedelta(hours=1):
            own.setdefault(ip, set()).add((ts, topic, partition, offset, request.split()[1]))
    found = []
    for ip, requests in own.items():
        parts = []
        for request in sorted(requests):
            if not parts or request[0] - parts[-1][-1][0] > dt.timedelta(minutes=30):
                parts.append([])
            parts[-1].append(request)
        found += [(ip, p[0][0], p[-1][0], len(p), p[0][-1], p[-1][-1]) for p in parts
                  if latest - p[-1][0] > dt.timedelta(minutes=90)]
    return sorted(found)


def test_visits_are_reported_once_and_stay(spark, scratch):
    rng = random.Random(4)
    rows = []
    for i in range(150):
        arrived = T0 + dt.timedelta(minutes=3 * i)
        late = dt.timedelta(minutes=rng.choice([0, 0, 0, 20, 59, 60, 61, 300]))
        at = arrived - late
        *head, line = message(i, f"10.0.0.{rng.randint(1, 6)}", at, f"/learn/{i % 4}")
        rows.append((*head[:3], arrived, None, line))
    reported = []
    for first, last in ((0, 60), (55, 100), (95, 150)):  # some messages come again
        land(spark, rows[first:last], f"{scratch}/in")
        found = sorted(map(tuple, jobs.finished_visits_stream(
            spark, "", f"{scratch}/run", stream_parquet_dir(
                spark, f"{scratch}/in", "visitor_messages", 1)).collect()))
        assert found == visits(rows[:last], rows[last - 1][3])
        assert set(reported) <= set(found)
        reported = found
    assert sv.read_late_requests(spark, f"{scratch}/run").count() == sum(
        r[3] - dt.datetime.fromisoformat(r[5].decode().split("\t")[1]) > dt.timedelta(hours=1)
        for r in rows)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_audience_overlap_equals_exact_sets(spark, sf):
    from logflow.operators import clicks as ck
    from logflow.sources.tables import read_table

    root = data_root(sf)
    clicks = ck.course_clicks(ck.parse_access_log(read_table(spark, root, "visitor_messages")))
    saw, count = {}, {}
    for row in clicks.where("day BETWEEN '20260309' AND '20260322'").select(
            *ck.MESSAGE_KEY, "course_id", "ip").distinct().collect():
        saw.setdefault(row.course_id, set()).add(row.ip)
        count[row.course_id] = count.get(row.course_id, 0) + 1
    third = min((-n, course) for course, n in count.items() if course != 145)[1]
    got = {row.course_id: row for row in jobs.course_audience_overlap(spark, root).collect()}
    assert set(got) == set(saw) - {145, third}
    for course, row in got.items():
        both = saw[course] & saw[145]
        exact = (len(saw[course]), len(both), len(both - saw[third]))
        n = len(saw[course] | saw[145] | saw[third])
        slack = 0 if n <= 2000 else 0.03 * n
        assert (row.with_id, row.without_id) == (145, third)
        assert all(abs(a - b) <= slack for a, b in zip((row.clients, row.both, row.both_not_c), exact))


def test_lessons_match_in_whatever_order_files_come(spark, scratch):
    rng = random.Random(5)
    rows = [message(i, f"10.0.0.{rng.randint(1, 4)}", T0 + dt.timedelta(minutes=rng.randint(0, 200)),
                    rng.choice(["/class/7.html", "/class/8.html", "/learn/1", "/learn/2", "/x"]))
            for i in range(160)]
    asked = [(r[2], *r[5].decode().split("\t")[:1], r[3], r[5].decode().split(" ")[2]) for r in rows]
    want = {}
    for offset, ip, at, url in asked:
        after = [(t, o, u) for o, other, t, u in asked if other == ip and u.startswith("/learn/")
                 and at <= t <= at + dt.timedelta(minutes=15)]
        if "/class/" in url and after:
            want[offset] = (min(after)[0], min(after)[2])
    rng.shuffle(rows)
    for first, last in ((0, 60), (50, 110), (100, 160)):
        land(spark, rows[first:last], f"{scratch}/in")
        found = jobs.lesson_after_course_stream(
            spark, "", f"{scratch}/run",
            stream_parquet_dir(spark, f"{scratch}/in", "visitor_messages", 1))
        sv.compact_lessons_after_courses(spark, f"{scratch}/run")
    assert {r.offset: (r.lesson_ts, r.lesson_url) for r in found.collect()} == want
