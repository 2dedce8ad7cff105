"""Durable click counters and the versioned cells of a wide-column store.

Cells are resolved with one aggregation per cell: the maximum of
``(version, value)`` and the minimum of ``(-version, value)`` are the largest
and the smallest value written at the highest version, so a cell whose top
version holds two different values is detected without gathering its history
anywhere. Both aggregates merge partially before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize
from .clicks import row_key

CELL_KEY = ["store", "row_key", "family", "qualifier"]
COUNTER_FAMILY = "info"
COUNTER_QUALIFIER = "click_count"
COURSE_STORE = "course_clicks"
SEARCH_STORE = "search_clicks"


def _top_version(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Per key: highest version, and the value there when all rows at it agree."""
    hi = F.max(F.struct(F.col("version"), F.col(value).alias("v")))
    lo = F.min(F.struct((-F.col("version")).alias("nv"), F.col(value).alias("v")))
    agg = df.groupBy(*keys).agg(hi.alias("_hi"), lo.alias("_lo"))
    conflict = F.col("_hi.v") != F.col("_lo.v")
    return agg.select(*keys, F.when(~conflict, F.col("_hi.v")).alias(value),
                      F.col("_hi.version").alias("version"), conflict.alias("conflict"))


def resolve_cells(cells: DataFrame) -> DataFrame:
    """Each cell's latest written value; conflict when its top version holds different bytes."""
    resolved = _top_version(cells, CELL_KEY, "value")
    return resolved.select(*CELL_KEY, "value", "version", "conflict")


def decode_counter(value: str = "value"):
    """8-byte big-endian signed integer, NULL for any other length."""
    v = F.col(value)
    # A negative target base makes conv read the 64 bits as a signed number.
    return F.when(F.length(v) == 8, F.conv(F.hex(v), 16, -10).cast("long"))


def counter_cells(cells: DataFrame, *others: str) -> DataFrame:
    """Valid counter cells: family ``info``, qualifier ``click_count``, 8-byte values; with
    the ``others`` columns if any are named."""
    return (cells.where((F.col("family") == COUNTER_FAMILY)
                        & (F.col("qualifier") == COUNTER_QUALIFIER)
                        & (F.length("value") == 8))
            .select("store", "row_key", "version", decode_counter().alias("click_count"), *others))


def counter_history(versions: DataFrame) -> DataFrame:
    """Every distinct version of each counter, to find delta batches that were applied twice.

    ``added`` is what the version added to the one before; ``replay`` tells that a lower version
    had applied the same batch; ``once_count`` is the counter without such replays.
    """
    rows = counter_cells(versions, "batch_id").distinct()
    counter = Window.partitionBy("store", "row_key")
    order = counter.orderBy("version", "click_count", "batch_id")
    before = F.lag("click_count", 1, 0).over(order)
    first = F.min("version").over(Window.partitionBy("store", "row_key", "batch_id"))
    added = (rows.withColumn("added", F.col("click_count") - before)
             .withColumn("replay", first < F.col("version")))
    once = F.sum(F.when(F.col("replay"), 0).otherwise(F.col("added"))).over(order)
    return added.select("store", "row_key", "version", "click_count", "batch_id", "added",
                        "replay", once.alias("once_count"))


def split_row_key(store: str = "store", key: str = "row_key"):
    """(day, host, course_id) of a counter row key: day is the text before the first '_',
    course the text after the last one, host the text between (search store only). Day is
    NULL where the key has too few parts for its store."""
    rk = F.col(key)
    search = F.col(store) == SEARCH_STORE
    course_text = F.substring_index(rk, "_", -1)
    course = F.when(course_text.rlike(r"^[+-]?[0-9]+\z"), course_text.try_cast("int"))
    day = F.when(F.size(F.split(rk, "_", 3)) >= F.when(search, 3).otherwise(2),
                 F.substring_index(rk, "_", 1))
    host = F.when(search, F.regexp_extract(rk, r"(?s)^[^_]*_(.*)_[^_]*\z", 1))
    return day, host, course


def typed_counters(cells: DataFrame) -> DataFrame:
    """One typed current counter per (store, row_key), conflicting counters left out."""
    current = _top_version(counter_cells(cells), ["store", "row_key"], "click_count")
    day, host, course = split_row_key()
    return (current.where(~F.col("conflict"))
            .select("store", "row_key", day.alias("day"), host.alias("host"),
                    course.alias("course_id"), "click_count", "version")
            .where(F.col("day").rlike(r"^[0-9]{8}\z") & F.col("course_id").isNotNull()))


def conflicting_counters(cells: DataFrame) -> DataFrame:
    """Counters whose top version holds two different valid values."""
    current = _top_version(counter_cells(cells), ["store", "row_key"], "click_count")
    return current.where(F.col("conflict")).select("store", "row_key", "version")


def counter_deltas(course_daily: DataFrame, search_daily: DataFrame) -> DataFrame:
    """Delta rows (store, row_key, delta) from the day-course and day-host-course counts."""
    return (course_daily.select(F.lit(COURSE_STORE).alias("store"), "row_key",
                                F.col("click_count").alias("delta"))
            .unionByName(search_daily.select(F.lit(SEARCH_STORE).alias("store"), "row_key",
                                             F.col("click_count").alias("delta"))))


def click_deltas(clicks: DataFrame) -> DataFrame:
    """Delta rows for both stores from distinct clicks (key, day, course_id, host).

    One count per (day, referring host, course) feeds both stores: the course
    store sums it over hosts, the search store keeps the rows with a host, so
    the clicks are read and counted once.
    """
    per = materialize(clicks.groupBy("day", "host", "course_id").agg(F.count(F.lit(1)).alias("n")))
    course = per.groupBy("day", "course_id").agg(F.sum("n").alias("delta")).select(
        F.lit(COURSE_STORE).alias("store"), row_key("day", "course_id").alias("row_key"), "delta")
    search = per.where(F.col("host") != "").select(
        F.lit(SEARCH_STORE).alias("store"), row_key("day", "host", "course_id").alias("row_key"),
        F.col("n").alias("delta"))
    return course.unionByName(search)


def add_deltas(totals: DataFrame, deltas: DataFrame) -> DataFrame:
    """New totals: stored total (0 if absent) plus summed delta (0 if absent), per key."""
    summed = deltas.groupBy("store", "row_key").agg(F.sum("delta").alias("delta"))
    joined = totals.select("store", "row_key", "click_count").join(
        summed, ["store", "row_key"], "full_outer")
    return joined.select("store", "row_key",
                         (F.coalesce("click_count", F.lit(0))
                          + F.coalesce("delta", F.lit(0))).cast("long").alias("click_count"))


def lookup_counters(keys: DataFrame, counters: DataFrame) -> DataFrame:
    """Counter of each distinct requested key, 0 when the store holds none."""
    return (keys.select("row_key").distinct()
            .join(counters.select("row_key", "click_count"), "row_key", "left")
            .select("row_key", F.coalesce("click_count", F.lit(0)).cast("long")
                    .alias("click_count")))


def day_keys(spark, first_day: str, last_day: str, courses: list[int]) -> DataFrame:
    """Row keys ``<day>_<course>`` for every day in [first_day, last_day] and course."""
    days = spark.range(1).select(F.explode(F.sequence(
        F.to_date(F.lit(first_day), "yyyyMMdd"), F.to_date(F.lit(last_day), "yyyyMMdd"))).alias("d"))
    per_day = days.select("d", F.explode(F.array(*[F.lit(int(c)) for c in courses])).alias("c"))
    return per_day.select(row_key(F.date_format("d", "yyyyMMdd"), F.col("c")).alias("row_key"))


def upsert_cells(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Cells after putting ``updates`` into ``existing``: per cell the value at the highest
    version wins (a put replaces a lower version); returns one row per cell."""
    cols = [*CELL_KEY, "value", "version"]
    return resolve_cells(existing.select(*cols).unionByName(updates.select(*cols)))
