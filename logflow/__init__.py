"""logflow: log and clickstream analytics on Spark DataFrames and Structured Streaming.

The package cleans raw web access logs into typed course clicks, keeps daily
click counters per course page and per referring site, counts tokens per
micro-batch or as running totals, filters records against a block list, and
tracks consumed message offsets so that jobs resume after a restart.

Layout:

* ``functions``  column expressions (decoding, tokenizing, log-field parsing, time buckets)
* ``sources``    table, topic, landing-directory and JDBC readers with fixed schemas
* ``operators``  DataFrame -> DataFrame transformations, usable on batch and streaming input
* ``sinks``      idempotent writers (per-batch deltas, keyed upserts, topic and SQL tables)
* ``streaming``  Structured Streaming jobs built from the operators
* ``plans``      ready-made jobs that read a folder of tables and return a result DataFrame
"""

__version__ = "0.1.0"
