"""SQL table sinks for word counts: append rows, or keep one row per key.

Connection settings always come from the caller. With a JDBC ``url`` the rows
go to the database through Spark's JDBC writer (batched inserts); an upsert
lands the batch in a staging table and then runs one ``MERGE`` in the
database. Without a url the table is a Parquet folder: appends add a per-batch
folder, upserts add per-batch rows and readers keep the latest row per key.
A replayed batch overwrites its own rows, except that rows appended to a database
are appended again if a batch fails after its write.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .batch_dirs import read_batches, write_batch


@dataclass
class SqlTarget:
    """Where a SQL table lives: a JDBC ``url`` and ``table`` (plus driver options),
    or a Parquet ``path``."""

    table: str
    url: str | None = None
    path: str | None = None
    options: dict[str, str] = field(default_factory=dict)

    @property
    def is_jdbc(self) -> bool:
        return self.url is not None


def append_rows(df: DataFrame, target: SqlTarget, batch_id: int) -> None:
    """Append a batch's rows."""
    if target.is_jdbc:
        (df.write.mode("append").format("jdbc")
         .options(url=target.url, dbtable=target.table, **target.options).save())
        return
    write_batch(df, target.path, batch_id)


def merge_statement(table: str, staging: str, key: str | list[str], columns: list[str]) -> str:
    """Standard SQL ``MERGE`` that updates rows with matching keys and inserts new ones."""
    keys = [key] if isinstance(key, str) else list(key)
    others = [c for c in columns if c not in keys]
    on = " AND ".join(f't."{k}" = s."{k}"' for k in keys)
    sets = ", ".join(f't."{c}" = s."{c}"' for c in others)
    cols = ", ".join(f'"{c}"' for c in columns)
    vals = ", ".join(f's."{c}"' for c in columns)
    return (f"MERGE INTO {table} t USING {staging} s ON {on} "
            f"WHEN MATCHED THEN UPDATE SET {sets} "
            f"WHEN NOT MATCHED THEN INSERT ({cols}) VALUES ({vals})")


def upsert_rows(spark: SparkSession, df: DataFrame, target: SqlTarget, key: str | list[str],
                batch_id: int) -> None:
    """Update the rows of existing keys and insert new keys."""
    if target.is_jdbc:
        staging = f"{target.table}_staging"
        (df.write.mode("overwrite").format("jdbc")
         .options(url=target.url, dbtable=staging, **target.options).save())
        jvm = spark.sparkContext._jvm
        props = jvm.java.util.Properties()
        for k, v in target.options.items():
            props.setProperty(k, v)
        conn = jvm.java.sql.DriverManager.getConnection(target.url, props)
        try:
            stmt = conn.createStatement()
            stmt.executeUpdate(merge_statement(target.table, staging, key, df.columns))
            stmt.close()
        finally:
            conn.close()
        return
    write_batch(df, target.path, batch_id)


def read_upserted(spark: SparkSession, target: SqlTarget, key: str,
                  schema: T.StructType) -> DataFrame:
    """Current contents of an upserted Parquet table: the latest row of each key."""
    rows = read_batches(spark, target.path, schema)
    others = [f.name for f in schema.fields if f.name != key]
    latest = F.max_by(F.struct(*others), "batch_id")
    return rows.groupBy(key).agg(latest.alias("_row")).select(key, "_row.*")
