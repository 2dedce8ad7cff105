"""Streaming jobs: stream equals batch, restarts from the checkpoint, replayed batches.

Inputs are small rows built here and landed as Parquet files one batch at a
time (all made up for the tests).
"""

from __future__ import annotations

import datetime as dt
import os
import shutil

import pytest
from pyspark.sql import functions as F

from logflow.operators import click_reports as cr
from logflow.operators import clicks as ck
from logflow.plans import counters, offsets, words
from logflow.sources import tables
from logflow.sources.schemas import SCHEMAS
from logflow.sources.tables import read_table, stream_parquet_dir
from logflow.streaming import clickstream as cs
from logflow.streaming import messagecounts as mc
from logflow.streaming import textdrops as td
from logflow.streaming import wordcount as wc

from .conftest import assert_same_rows, data_root, spark_rows

T0 = dt.datetime(2026, 3, 5, 12, 0, 0)


def land(spark, rows, name, folder):
    spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.mode("append").parquet(folder)


def weblog_row(partition, offset, line, seconds=0):
    return ("weblog", partition, offset, T0 + dt.timedelta(seconds=seconds), None,
            None if line is None else bytearray(line.encode("utf-8")))


def log_line(course, referer='"-"', day="2026-03-05 10:00:00", status="200"):
    return f'9.9.9.9\t{day}\t"GET /class/{course}.html HTTP/1.1"\t{status}\t{referer}'


def test_click_counter_stream_restart_and_redelivery(spark, scratch):
    landing, run = f"{scratch}/landing", f"{scratch}/run"
    first = [weblog_row(0, 0, log_line(145)), weblog_row(0, 1, log_line(145, '"https://s.example/q?x=1"')),
             weblog_row(0, 1, log_line(145, '"https://s.example/q?x=1"')),  # copy in the same batch
             weblog_row(1, 0, log_line(7, day="2026-03-04 23:59:59")),
             weblog_row(1, 1, "broken line")]
    second = [weblog_row(0, 1, log_line(145, '"https://s.example/q?x=1"')),  # late copy
              weblog_row(0, 2, log_line(8, '"https://s.example/q?x=1"')),
              weblog_row(1, 2, log_line(7, day="2026-03-01 08:00:00"))]  # late line, own day
    land(spark, first, "weblog_messages", landing)
    cs.run_click_counters(stream_parquet_dir(spark, landing, "weblog_messages", 1), run)
    cs.compact_counters(spark, run)
    cs.compact_counters(spark, run)  # nothing new: no second version
    land(spark, second, "weblog_messages", landing)
    cs.run_click_counters(stream_parquet_dir(spark, landing, "weblog_messages", 1), run)

    everything = spark.createDataFrame(first + second, SCHEMAS["weblog_messages"])
    clicks = ck.clean_access_log(everything)
    assert_same_rows(spark_rows(cs.course_counters(spark, run)),
                     spark_rows(cr.course_clicks_daily(clicks)))
    assert_same_rows(spark_rows(cs.search_counters(spark, run)),
                     spark_rows(cr.search_clicks_daily(clicks)))
    assert [r.reason for r in cs.quarantined(spark, run).collect()] == ["too_few_fields"]
    cs.compact_counters(spark, run)
    assert_same_rows(spark_rows(cs.course_counters(spark, run)),
                     spark_rows(cr.course_clicks_daily(clicks)))
    from logflow.sinks import counter_store
    assert counter_store.current_version(spark, f"{run}/course_totals")[0] == 2


def test_replayed_batch_does_not_count_twice(spark, scratch):
    run = f"{scratch}/run"
    batch = spark.createDataFrame([weblog_row(0, i, log_line(145)) for i in range(5)],
                                  SCHEMAS["weblog_messages"])
    handler = cs.click_counter_handler(spark, run)
    handler(batch, 0)
    handler(batch, 0)  # the same batch again, as after a crash before the commit
    assert cs.course_counters(spark, run).first()["click_count"] == 5


def socket_rows(lines, second):
    return [(T0 + dt.timedelta(seconds=second), line) for line in lines]


def test_running_word_count_survives_restart(spark, scratch):
    landing, run = f"{scratch}/landing", f"{scratch}/run"
    land(spark, socket_rows(["a a b"], 0), "socket_lines", landing)
    land(spark, socket_rows(["b c"], 10), "socket_lines", landing)
    wc.running_totals(stream_parquet_dir(spark, landing, "socket_lines", 1), f"{run}/totals",
                      f"{run}/checkpoint")
    after_two = {r.word: r.total for r in wc.read_running_totals(spark, f"{run}/totals").collect()}
    assert after_two == {"a": 2, "b": 2, "c": 1}
    land(spark, socket_rows(["a"], 20), "socket_lines", landing)
    wc.running_totals(stream_parquet_dir(spark, landing, "socket_lines", 1), f"{run}/totals",
                      f"{run}/checkpoint")
    final = {r.word: r.total for r in wc.read_running_totals(spark, f"{run}/totals").collect()}
    assert final == {"a": 3, "b": 2, "c": 1}


def test_custom_state_reports_running_totals_per_batch(spark, scratch):
    landing, run = f"{scratch}/landing", f"{scratch}/run"
    land(spark, socket_rows(["a a b"], 0), "socket_lines", landing)
    land(spark, socket_rows(["b c"], 10), "socket_lines", landing)
    wc.custom_state_totals(stream_parquet_dir(spark, landing, "socket_lines", 1),
                           f"{run}/totals", f"{run}/checkpoint")
    land(spark, socket_rows(["a"], 20), "socket_lines", landing)
    wc.custom_state_totals(stream_parquet_dir(spark, landing, "socket_lines", 1),
                           f"{run}/totals", f"{run}/checkpoint")
    got = sorted((r.batch_start.second, r.word, r.total)
                 for r in wc.read_custom_state_totals(spark, f"{run}/totals").collect())
    assert got == [(0, "a", 2), (0, "b", 1), (10, "b", 2), (10, "c", 1), (20, "a", 3)]


def test_offset_table_resume_continues_from_saved_ranges(spark, scratch):
    landing, run = f"{scratch}/landing", f"{scratch}/run"
    store = spark.createDataFrame([], SCHEMAS["offset_store"])
    land(spark, [weblog_row(0, i, "x", i) for i in range(100)], "weblog_messages", landing)
    mc.resume_with_offset_table(stream_parquet_dir(spark, landing, "weblog_messages"), store,
                                run, "g", "weblog")
    rows = mc.read_offset_table(spark, store, run, "g", "weblog").collect()
    assert [(r.partition, r.from_offset, r.until_offset) for r in rows] == [(0, 0, 100)]
    land(spark, [weblog_row(0, i, "x", i) for i in range(95, 150)], "weblog_messages", landing)
    mc.resume_with_offset_table(stream_parquet_dir(spark, landing, "weblog_messages"), store,
                                run, "g", "weblog")
    rows = mc.read_offset_table(spark, store, run, "g", "weblog").collect()
    assert [(r.partition, r.from_offset, r.until_offset) for r in rows] == [(0, 100, 150)]
    counts = [r.messages for r in mc.read_batch_reports(spark, run).orderBy("batch_id").collect()]
    assert counts == [100, 50]


def test_offset_table_resume_starts_from_the_store(spark, scratch):
    landing, run = f"{scratch}/landing", f"{scratch}/run"
    store = spark.createDataFrame(
        [("weblog", "g", 0, 0, 40, T0), ("weblog", "other", 0, 0, 90, T0),
         ("weblog", "g", 7, 0, 5, T0)], SCHEMAS["offset_store"])
    land(spark, [weblog_row(p, i, "x", i) for p in (0, 1) for i in range(60)],
         "weblog_messages", landing)
    mc.resume_with_offset_table(stream_parquet_dir(spark, landing, "weblog_messages"), store,
                                run, "g", "weblog")
    rows = {r.partition: (r.from_offset, r.until_offset)
            for r in mc.read_offset_table(spark, store, run, "g", "weblog").collect()}
    assert rows == {0: (40, 60), 1: (0, 60), 7: (0, 5)}
    assert [r.messages for r in mc.read_batch_reports(spark, run).collect()] == [80]


def test_landed_files_are_taken_once_at_first_version(spark, scratch):
    landing, run = f"{scratch}/landing", f"{scratch}/run"
    v1 = [("a.csv", T0, 1, "x,y"), ("b.txt", T0, 1, "p q")]
    v2 = [("a.csv", T0 + dt.timedelta(minutes=5), 1, "x,y"),
          ("a.csv", T0 + dt.timedelta(minutes=5), 2, "z")]
    land(spark, v1, "text_drops", landing)
    td.directory_counts(stream_parquet_dir(spark, landing, "text_drops", 1), run)
    td.compact_seen(spark, run)
    land(spark, v2, "text_drops", landing)
    td.directory_counts(stream_parquet_dir(spark, landing, "text_drops", 1), run)
    got = sorted((r.word, r["count"]) for r in td.read_directory_counts(spark, run).collect())
    assert got == [("x", 1), ("y", 1)]


def test_agent_drain_runs_take_each_event_once(spark, scratch):
    from logflow.streaming import agent as ag
    landing, run = f"{scratch}/landing", f"{scratch}/run"
    event = lambda body, s: (T0 + dt.timedelta(seconds=s), {"source": "app"},
                             bytearray(body.encode("utf-8")))
    land(spark, [event(" a b\r\n", 0), event("a", 1)], "agent_events", landing)
    ag.drain_word_counts(stream_parquet_dir(spark, landing, "agent_events"), run)
    land(spark, [event("b", 30)], "agent_events", landing)
    ag.drain_word_counts(stream_parquet_dir(spark, landing, "agent_events"), run)
    ag.drain_word_counts(stream_parquet_dir(spark, landing, "agent_events"), run)
    got = {r.word: r.total for r in ag.read_totals(spark, run).collect()}
    assert got == {"a": 2, "b": 2}


def test_checkpoint_folders_stay_below_the_run(spark, scratch):
    landing, run = f"{scratch}/landing", f"{scratch}/run"
    land(spark, socket_rows(["a"], 0), "socket_lines", landing)
    wc.per_batch_counts(stream_parquet_dir(spark, landing, "socket_lines"), f"{run}/counts",
                        f"{run}/checkpoint", show_rows=0)
    assert sorted(os.listdir(run)) == ["checkpoint", "counts"]
    assert wc.read_per_batch_counts(spark, f"{run}/counts").agg(F.sum("count")).first()[0] == 1


def test_watched_folder_reads_each_file_once(spark, scratch):
    folder, run = f"{scratch}/drop", f"{scratch}/run"
    os.makedirs(folder)
    stamp = 1_772_700_000  # a fixed modification time, 2026-03-05

    def drop(name, text, mtime):
        path = os.path.join(folder, name)
        with open(path, "w", encoding="utf-8") as f:
            f.write(text)
        os.utime(path, (mtime, mtime))

    drop("a.csv", "x,y\n,x,\n", stamp)
    drop("skip.txt", "x y\n", stamp)
    td.watch_directory_counts(spark, folder, run)
    drop("b.csv", "x\n", stamp + 20)
    td.watch_directory_counts(spark, folder, run)
    got = sorted((r.batch_start.timestamp() - stamp // 10 * 10, r.word, r["count"])
                 for r in td.read_directory_counts(spark, run).collect())
    assert got == [(0, "", 1), (0, "x", 2), (0, "y", 1), (20, "x", 1)]


def test_merge_statement_for_composite_keys():
    from logflow.sinks.sql_tables import merge_statement
    sql = merge_statement("offsets", "offsets_staging", ["topic", "group_id", "partition"],
                          ["topic", "group_id", "partition", "from_offset", "until_offset"])
    assert 'ON t."topic" = s."topic" AND t."group_id" = s."group_id" AND ' in sql
    assert 'UPDATE SET t."from_offset" = s."from_offset", t."until_offset" = s."until_offset"' in sql


def test_crash_after_sink_write_then_restart(spark, scratch):
    """The first attempt of batch 0 writes its outputs and then dies before the
    checkpoint commits; the restarted query replays batch 0 without double counting."""
    landing, run = f"{scratch}/landing", f"{scratch}/run"
    rows = [weblog_row(0, i, log_line(145)) for i in range(4)]
    land(spark, rows, "weblog_messages", landing)
    real = cs.click_counter_handler(spark, run)
    attempts = []

    def crashing(batch, batch_id):
        real(batch, batch_id)
        attempts.append(batch_id)
        if len(attempts) == 1:
            raise RuntimeError("made-up crash after the sink write")

    from logflow.streaming.runner import drain
    stream = stream_parquet_dir(spark, landing, "weblog_messages")
    try:
        drain(stream, crashing, f"{run}/checkpoint")
        raise AssertionError("the first run should have failed")
    except Exception as error:
        assert "made-up crash" in str(error)
    drain(stream_parquet_dir(spark, landing, "weblog_messages"), real, f"{run}/checkpoint")
    assert cs.course_counters(spark, run).first()["click_count"] == 4


def test_hourly_stream_compaction_keeps_totals(spark, scratch):
    landing, run = f"{scratch}/landing", f"{scratch}/run"
    land(spark, [weblog_row(0, i, log_line(145)) for i in range(3)], "weblog_messages", landing)
    cs.run_hourly_clicks(stream_parquet_dir(spark, landing, "weblog_messages"), run)
    cs.compact_hourly(spark, run)
    land(spark, [weblog_row(0, i, log_line(145, day="2026-03-05 10:30:00")) for i in range(3, 5)],
         "weblog_messages", landing)
    cs.run_hourly_clicks(stream_parquet_dir(spark, landing, "weblog_messages"), run)
    got = [(r.window_start, r.course_id, r.clicks) for r in cs.hourly_counts(spark, run).collect()]
    assert got == [(dt.datetime(2026, 3, 5, 10, 0), 145, 5)]


@pytest.fixture(scope="module")
def parts(spark, tmp_path_factory):
    """Topics and landed files of the smallest tables, dealt over four part files out of order."""
    folder = str(tmp_path_factory.mktemp("parts"))
    for name in ("weblog_messages", "wordfeed_messages", "text_drops"):
        rows = read_table(spark, data_root("sf0.001"), name)
        for part in range(4):
            (rows.where(F.pmod(F.xxhash64(*rows.columns), F.lit(4)) == part).coalesce(1)
             .write.parquet(f"{folder}/{part}/{name}.parquet"))
    return folder


@pytest.mark.parametrize("job", [
    counters.course_clicks_stream, counters.hourly_course_clicks,
    counters.hourly_course_clicks_watermarked, offsets.checkpoint_resume_count,
    offsets.offset_range_report, offsets.offset_table_resume, words.topic_direct_word_count,
    words.directory_word_count, words.log_relay_to_topic])
def test_many_batches_and_a_restart_equal_one_batch(spark, scratch, parts, monkeypatch, job):
    monkeypatch.setattr(tables, "MAX_BATCH_BYTES", 1)  # one file a batch
    shutil.copy(f"{data_root('sf0.001')}/offset_store.parquet", scratch)
    for some in ((2, 0), (3, 1)):
        for part in some:
            for table in os.listdir(f"{parts}/{part}"):
                shutil.copytree(f"{parts}/{part}/{table}", f"{scratch}/{table}", dirs_exist_ok=True)
        got = job(spark, scratch, run=f"{scratch}/run")
    if job is offsets.offset_table_resume:  # a batch's own start is not fixed
        got = got.drop("from_offset")
    assert_same_rows(spark_rows(got), spark_rows(
        job(spark, data_root("sf0.001")).select(*got.columns)))


def test_hours_close_after_the_allowed_lateness(spark, scratch):
    rows = [weblog_row(0, 0, log_line(145), -3600), weblog_row(0, 1, log_line(145), 3600),
            weblog_row(0, 2, log_line(145), 3601),  # more than two hours after 11:00
            weblog_row(0, 3, log_line(7, day="2026-03-05 12:30:00"), 3700)]
    land(spark, rows, "weblog_messages", f"{scratch}/weblog_messages.parquet")
    got = counters.hourly_course_clicks_watermarked(spark, scratch).collect()
    assert sorted((r.window_start.hour, r.course_id, r.clicks) for r in got) == [
        (10, 145, 2), (12, 7, 1)]


def test_counter_increment_adds_each_message_once(spark, scratch):
    land(spark, [("course_clicks", "20260305_145", "info", "click_count",
                  bytearray((40).to_bytes(8, "big")), 1, 1)], "counter_versions",
         f"{scratch}/counter_versions.parquet")
    totals = []
    for offsets_ in ([0, 1], [], [1, 2]):
        land(spark, [weblog_row(0, i, log_line(145)) for i in offsets_], "weblog_messages",
             f"{scratch}/weblog_messages.parquet")
        found = counters.counter_increment(spark, scratch, store_root=f"{scratch}/store")
        totals.append([r.click_count for r in found.collect()])
    assert totals == [[42], [42], [43]]


def test_saved_offsets_win_over_later_stored_times(spark, scratch):
    store = spark.createDataFrame([("weblog", "g", 0, 0, 4, dt.datetime(2100, 1, 1))],
                                  SCHEMAS["offset_store"])
    land(spark, [weblog_row(0, i, "x") for i in range(10)], "weblog_messages", f"{scratch}/in")
    mc.resume_with_offset_table(stream_parquet_dir(spark, f"{scratch}/in", "weblog_messages"),
                                store, f"{scratch}/run", "g", "weblog")
    row = mc.read_offset_table(spark, store, f"{scratch}/run", "g", "weblog").first()
    assert (row.from_offset, row.until_offset) == (4, 10)


def test_start_offsets_reach_the_scan(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", 5000)
    found = offsets.resume_from_stored_offsets(spark, data_root("sf0.001"))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(offset," in plan


def test_word_totals_and_appended_rows_when_batches_arrive_out_of_order(spark, scratch):
    from logflow.sinks.sql_tables import SqlTarget
    for lines, second in ((["a b"], 11), (["a a"], 0), (["a"], 12)):  # 10..19 s comes in two parts
        land(spark, socket_rows(lines, second), "socket_lines", f"{scratch}/in")
        wc.custom_state_totals(stream_parquet_dir(spark, f"{scratch}/in", "socket_lines"),
                               f"{scratch}/totals", f"{scratch}/c1")
        target = SqlTarget("counts", path=f"{scratch}/table")
        wc.append_batch_counts(stream_parquet_dir(spark, f"{scratch}/in", "socket_lines"), target,
                               f"{scratch}/c2")
    totals = wc.read_custom_state_totals(spark, f"{scratch}/totals").collect()
    assert sorted((r.batch_start.second, r.word, r.total) for r in totals) == [
        (0, "a", 2), (10, "a", 4), (10, "b", 1)]
    rows = wc.read_sql_table(spark, target, upserted=False).collect()
    assert sorted(tuple(r) for r in rows) == [("a", 2), ("a", 2), ("b", 1)]
