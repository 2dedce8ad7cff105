"""As-of join: each row with the state that held at its time.

Rows and states are sorted together by key and time, and the last state is carried forward. The
sort deals ranges of (key, time) to partitions, so a key with a large share of all rows spreads over
many of them, and the state at each partition's end is carried on to the next ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize


def as_of_join(rows: DataFrame, states: DataFrame, key: str, row_time: str,
               state_time: str) -> DataFrame:
    """``rows`` with the columns of ``states`` other than ``key``, taken from the latest state
    of the row's key at or before ``row_time``; NULL if there is none.

    Of states with the same key and time the largest one holds, compared by its columns in
    order. All rows are kept, repeated ones too; a NULL key has no state.
    """
    facts = [c for c in states.columns if c != key]
    state = F.struct(F.col(state_time), *[F.col(c) for c in facts if c != state_time])
    after = states.select(F.col(key).alias("key"), F.col(state_time).alias("at"),
                          F.lit(0).alias("side"), state.alias("state"))
    asked = rows.select(F.col(key).alias("key"), F.col(row_time).alias("at"),
                        F.lit(1).alias("side"), F.struct(*rows.columns).alias("row"))
    # The serial number parts rows of one key and instant; a state at that instant precedes them.
    order = ["key", "at", "side", "state", "serial"]
    placed = materialize(after.unionByName(asked, allowMissingColumns=True)
                         .withColumn("serial", F.monotonically_increasing_id())
                         .repartitionByRange(*order).withColumn("part", F.spark_partition_id()))
    known = F.struct("key", "state")
    ends = placed.groupBy("part").agg(F.max(F.when(F.col("side") == 0, known)).alias("end"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select("part", F.last("end", ignorenulls=True).over(before).alias("carried"))
    so_far = (Window.partitionBy("part").orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    latest = F.last(F.when(F.col("side") == 0, known), ignorenulls=True).over(so_far)
    found = (placed.withColumn("latest", latest).where("side = 1").join(carried, "part")
             .withColumn("latest", F.coalesce("latest", "carried")))
    holds = F.when(F.col("latest.key") == F.col("key"), F.col("latest.state"))
    return found.select("row", holds.alias("state")).select(
        "row.*", *[F.col("state")[c].alias(c) for c in facts])
