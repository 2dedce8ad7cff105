"""Run a job from the command line.

    python -m logflow list
    python -m logflow <job> <folder_of_tables> [--out PATH] [--format parquet|csv|json] [--show N]
    python -m logflow preview <folder_of_tables> --table NAME   # first rows of each stream batch
    python -m logflow compact <run_folder>   # fold committed stream deltas into totals

Without ``--out`` the first rows are printed; with it the whole result is written. Streaming jobs go on
where they stopped if they are given the same ``--run`` folder. They read their table unless
``--kafka`` or ``--socket`` names a live source, and write to a database with ``--jdbc``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .plans import jobs
from .session import build_session
from .sinks.console import console_preview
from .sinks.sql_tables import SqlTarget
from .sources.streams import socket_stream
from .sources.tables import stream_table
from .sources.topics import kafka_stream


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="logflow")
    parser.add_argument("job", help="job name, 'list', 'preview' or 'compact'")
    parser.add_argument("tables", nargs="?", help="folder holding the <name>.parquet tables")
    parser.add_argument("--out", help="write the whole result here")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--show", type=int, default=20, help="rows to print without --out")
    parser.add_argument("--master", help="Spark master, e.g. local[8]")
    parser.add_argument("--run", help="run folder of a streaming job, to resume it")
    parser.add_argument("--table", default="wordfeed_messages", help="table to preview")
    source = parser.add_argument_group("live sources of streaming jobs")
    source.add_argument("--kafka", metavar="SERVERS", help="read topics from these brokers")
    source.add_argument("--topics", help="topics to subscribe to, joined by commas")
    source.add_argument("--group", help="name of the consumer group")
    source.add_argument("--start", default="earliest",
                        help="earliest, latest, or stored: where the group's saved offsets end")
    source.add_argument("--socket", metavar="HOST:PORT", help="read lines from a text socket")
    target = parser.add_argument_group("database of jobs that write a SQL table")
    target.add_argument("--jdbc", metavar="URL")
    target.add_argument("--sql-table", default="wordcount")
    target.add_argument("--option", action="append", default=[], metavar="NAME=VALUE",
                        help="connection setting, e.g. user=...; repeatable")
    return parser


def stored_start(spark: SparkSession, tables: str, group: str, topic: str) -> str:
    """The positions saved for a consumer group, as a live reader takes them."""
    row = (jobs()["restart_positions"](spark, tables)
           .where((F.col("group_id") == group) & (F.col("topic") == topic)).first())
    return row.positions if row else "earliest"


def live_source(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    """The stream that the arguments name, if any."""
    if args.socket:
        host, _, port = args.socket.rpartition(":")
        return socket_stream(spark, host, int(port))
    if not args.kafka:
        return None
    topics = args.topics.split(",")
    start = (stored_start(spark, args.tables, args.group, topics[0]) if args.start == "stored"
             else args.start)
    return kafka_stream(spark, args.kafka, topics, args.group, start)


def main(argv: list[str] | None = None) -> int:
    parser = _parser()
    args = parser.parse_args(argv)
    available = jobs()
    if args.job == "list":
        for name in sorted(available):
            doc = (available[name].__doc__ or "").strip().splitlines()
            print(f"{name:36s} {doc[0] if doc else ''}")
        return 0
    if args.job == "compact":
        if not args.tables:
            parser.error("compact needs the run folder of a streaming job")
        from .streaming.clickstream import compact_counters, compact_hourly
        from .streaming.textdrops import compact_seen
        from .streaming.visitors import compact_active_visitors, compact_lessons_after_courses
        spark = build_session(app_name="logflow-compact", master=args.master)
        for compact in (compact_counters, compact_hourly, compact_seen, compact_active_visitors,
                        compact_lessons_after_courses):
            compact(spark, args.tables)
        return 0
    if args.job not in {*available, "preview"} or not args.tables:
        parser.error(f"unknown job {args.job!r} or missing tables folder; try 'list'")
    if args.kafka and (not args.topics or args.start == "stored" and not args.group):
        parser.error("--kafka needs --topics, and --start stored also needs --group")
    if args.job == "preview":
        spark = build_session(app_name="logflow-preview", master=args.master)
        stream = live_source(spark, args)
        console_preview(stream_table(spark, args.tables, args.table) if stream is None else stream,
                        args.show, processing_time=None).awaitTermination()
        return 0
    given = {"run": args.run, "stream": args.kafka or args.socket, "target": args.jdbc}
    unknown = {name for name, value in given.items() if value} - set(
        inspect.signature(available[args.job]).parameters)
    if unknown:
        parser.error(f"{args.job} takes no {' or '.join(sorted(unknown))}")
    spark = build_session(app_name=f"logflow-{args.job}", master=args.master)
    options = {"run": args.run, "stream": live_source(spark, args), "target": SqlTarget(
        args.sql_table, args.jdbc, options=dict(o.split("=", 1) for o in args.option))
        if args.jdbc else None}
    result = available[args.job](spark, args.tables, **{
        name: value for name, value in options.items() if value is not None})
    if args.out:
        result.write.mode("errorifexists").format(args.format).save(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
