"""Fixed schemas of the inputs. Nothing is inferred from data."""

from __future__ import annotations

from pyspark.sql import types as T

# A message as a topic consumer sees it (the Kafka source's columns).
MESSAGE_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
])

# Lines of text files landed in a directory.
TEXT_DROP_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modified_at", T.TimestampType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("value", T.StringType()),
])

# Lines typed into a text socket, with their arrival instant.
SOCKET_LINE_SCHEMA = T.StructType([
    T.StructField("arrived_at", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

# Events pushed or buffered by a log agent: headers and a byte body.
AGENT_EVENT_SCHEMA = T.StructType([
    T.StructField("received_at", T.TimestampType()),
    T.StructField("headers", T.MapType(T.StringType(), T.StringType())),
    T.StructField("body", T.BinaryType()),
])

# Visit records checked against a block list.
VISIT_LINE_SCHEMA = SOCKET_LINE_SCHEMA

BLOCKED_NAME_SCHEMA = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("listed_at", T.TimestampType()),
])

# Consumed offset ranges saved by consumer groups; until_offset is exclusive.
OFFSET_STORE_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("group_id", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("from_offset", T.LongType()),
    T.StructField("until_offset", T.LongType()),
    T.StructField("committed_at", T.TimestampType()),
])

# Dump of a wide-column counter store, and every value written to it with its delta batch.
COUNTER_CELL_SCHEMA = T.StructType([
    T.StructField("store", T.StringType()),
    T.StructField("row_key", T.StringType()),
    T.StructField("family", T.StringType()),
    T.StructField("qualifier", T.StringType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("version", T.LongType()),
])

COUNTER_VERSION_SCHEMA = T.StructType([*COUNTER_CELL_SCHEMA.fields,
                                       T.StructField("batch_id", T.LongType())])

SCHEMAS = {
    "weblog_messages": MESSAGE_SCHEMA,
    "wordfeed_messages": MESSAGE_SCHEMA,
    "text_drops": TEXT_DROP_SCHEMA,
    "socket_lines": SOCKET_LINE_SCHEMA,
    "agent_events": AGENT_EVENT_SCHEMA,
    "visit_lines": VISIT_LINE_SCHEMA,
    "blocked_names": BLOCKED_NAME_SCHEMA,
    "offset_store": OFFSET_STORE_SCHEMA,
    "counter_cells": COUNTER_CELL_SCHEMA,
    "counter_versions": COUNTER_VERSION_SCHEMA,
    "visitor_messages": MESSAGE_SCHEMA,
}
