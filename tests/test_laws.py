"""Conservation laws over the sf0.01 tables: nothing is lost or counted twice."""

from __future__ import annotations

from pyspark.sql import functions as F

from logflow.operators import clicks as ck
from logflow.plans import clicks as click_jobs
from logflow.plans import events as event_jobs
from logflow.plans import offsets as offset_jobs
from logflow.plans import words as word_jobs
from logflow.sources.tables import read_table

from .conftest import data_root


def test_accepted_plus_rejects_equal_distinct_messages(spark):
    root = data_root("sf0.01")
    messages = read_table(spark, root, "weblog_messages")
    distinct = messages.select(*ck.MESSAGE_KEY).distinct().count()
    accepted = click_jobs.requests(spark, root, []).count()
    rejects = click_jobs.access_log_rejects(spark, root).count()
    assert accepted + rejects == distinct


def test_blacklist_rejects_plus_flagged_equal_input(spark):
    root = data_root("sf0.01")
    total = read_table(spark, root, "visit_lines").count()
    flagged = event_jobs.blacklist_flag(spark, root)
    assert event_jobs.blacklist_rejects(spark, root).count() + flagged.count() == total
    assert flagged.where(~F.col("blocked")).count() == event_jobs.blacklist_filter_stream(
        spark, root).count()


def test_per_batch_counts_sum_to_running_totals(spark):
    root = data_root("sf0.01")
    per_batch = word_jobs.socket_word_count(spark, root).groupBy("word").agg(
        F.sum("count").alias("total"))
    running = word_jobs.running_word_count(spark, root)
    diff = per_batch.exceptAll(running.select("word", "total"))
    assert diff.count() == 0 and running.count() == per_batch.count()


def test_resumed_and_consumed_messages_cover_the_topic_once(spark):
    root = data_root("sf0.01")
    resumed = offset_jobs.resume_from_stored_offsets(spark, root)
    starts = offset_jobs.stored_offsets_load(spark, root).select("partition", "start_offset")
    topic = (read_table(spark, root, "weblog_messages").where(F.col("topic") == "weblog")
             .select("partition", "offset").distinct())
    consumed = topic.join(starts, "partition").where(F.col("offset") < F.col("start_offset"))
    assert resumed.count() + consumed.count() == topic.count()
    assert resumed.select("partition", "offset").distinct().count() == resumed.count()


def test_rollup_levels_agree(spark):
    root = data_root("sf0.01")
    rolled = click_jobs.course_clicks_rollup(spark, root)
    sums = rolled.groupBy("course_id").pivot("level", ["day", "week", "all"]).agg(
        F.sum("click_count"))
    assert sums.where((F.col("day") != F.col("all")) | (F.col("week") != F.col("all"))).count() == 0
