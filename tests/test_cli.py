"""The command-line runner."""

from __future__ import annotations

import datetime as dt

import pytest

from logflow import __main__ as cli
from logflow.__main__ import main
from logflow.plans import jobs

from logflow.plans import words
from logflow.sources.schemas import SCHEMAS
from logflow.sources.topics import kafka_options

from .conftest import data_root


def test_list_names_every_job(capsys):
    assert main(["list"]) == 0
    out = capsys.readouterr().out
    for name in ("course_clicks_daily", "course_clicks_stream", "offset_table_resume"):
        assert name in out
    assert len(jobs()) >= 73


def test_run_a_job_to_a_folder(spark, scratch):
    out = f"{scratch}/daily"
    assert main(["top_courses_daily", data_root("sf0.001"), "--out", out]) == 0
    written = spark.read.parquet(out)
    assert written.columns == ["day", "rank", "course_id", "click_count"]
    assert written.count() > 0


def test_a_second_launch_goes_on_where_the_first_stopped(spark, scratch):
    arrived = dt.datetime(2026, 3, 5, 12)
    for launch, lines in enumerate((["a b", "a"], ["a c"])):
        spark.createDataFrame([(arrived, line) for line in lines], SCHEMAS["socket_lines"]) \
            .write.mode("append").parquet(f"{scratch}/socket_lines.parquet")
        assert main(["running_word_count", scratch, "--run", f"{scratch}/run",
                     "--out", f"{scratch}/out{launch}"]) == 0
    assert dict(map(tuple, spark.read.parquet(f"{scratch}/out1").collect())) == {
        "a": 3, "b": 1, "c": 1}


def test_subscription_options():
    assert kafka_options("h:1", ["a", "b"], "g", {"a": {0: 5}}, 8) == {
        "kafka.bootstrap.servers": "h:1", "subscribe": "a,b", "kafka.group.id": "g",
        "startingOffsets": '{"a": {"0": 5}}', "minPartitions": "8"}


def test_live_sources_and_databases_reach_the_job(spark, monkeypatch):
    seen = {}
    monkeypatch.setattr(cli, "kafka_stream", lambda _, *args: seen.update(kafka=args) or "kafka")
    monkeypatch.setattr(cli, "socket_stream", lambda _, *args: seen.update(socket=args) or "socket")
    monkeypatch.setattr(cli, "stored_start", lambda *args: "{}")

    def job(spark, root, run=None, stream=None, target=None):
        seen["job"] = (root, run, stream, target)
        return spark.range(1)

    monkeypatch.setattr(cli, "jobs", lambda: {"job": job, "plain": lambda spark, root: None})
    assert main(["job", "t", "--kafka", "h:1", "--topics", "a,b", "--group", "g", "--start", "stored",
                 "--jdbc", "jdbc:x", "--sql-table", "w", "--option", "user=u"]) == 0
    assert seen["kafka"] == ("h:1", ["a", "b"], "g", "{}")
    root, run, stream, target = seen["job"]
    assert (root, run, stream) == ("t", None, "kafka")
    assert (target.table, target.url, target.options) == ("w", "jdbc:x", {"user": "u"})
    assert main(["job", "t", "--socket", "localhost:99"]) == 0 and seen["socket"] == ("localhost", 99)
    with pytest.raises(SystemExit):
        main(["plain", "t", "--run", "r"])


def test_stored_offsets_become_start_offsets(spark):
    start = cli.stored_start(spark, data_root("sf0.01"), "clicks-counter", "weblog")
    assert start.startswith('{"weblog":{"0":')
    assert cli.stored_start(spark, data_root("sf0.01"), "nobody", "weblog") == "earliest"


def test_preview_prints_a_stream(spark, monkeypatch):
    queries = []
    preview = cli.console_preview
    monkeypatch.setattr(cli, "console_preview",
                        lambda *args, **options: queries.append(preview(*args, **options)) or queries[0])
    assert main(["preview", data_root("sf0.001"), "--table", "visit_lines", "--show", "3"]) == 0
    assert queries[0].lastProgress.numInputRows > 0 and queries[0].exception() is None


def test_word_counts_of_a_real_text_file(spark, tmp_path):
    (tmp_path / "a.tsv").write_text("x\ty\nx\n")
    found = words.file_word_count(spark, data_root("sf0.001"), str(tmp_path / "a.tsv"))
    assert {row[0]: row[1] for row in found.collect()} == {"x": 2, "y": 1}


def test_a_topic_read_from_its_end(spark, scratch):
    def land(offsets):
        spark.createDataFrame([("wordfeed", 0, o, dt.datetime(2026, 3, 5), None, bytearray(b"w"))
                               for o in offsets], SCHEMAS["wordfeed_messages"]) \
            .write.mode("append").parquet(f"{scratch}/wordfeed_messages.parquet")
        return words.topic_direct_word_count(spark, scratch, f"{scratch}/run", start="latest")

    assert land([0, 1]).isEmpty()
    assert land([2, 3, 4]).first()["count"] == 3
