"""Tables that change together: a job's rows and the offsets they stand for.

Every commit writes its tables below a folder with its number. They count once a marker of
that number exists, which is one empty file, so after a crash either all tables of a commit are
there or none. Readers put the parts since the last full one together; a commit may write a full
part to keep their number small. One job at a time writes below a path.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


class Version(NamedTuple):
    """The newest commit, and the first one whose part readers need."""

    number: int
    base: int


def _folder(spark: SparkSession, path: str):
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/commits")
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), folder


def current_version(spark: SparkSession, path: str) -> Version:
    """The newest version below ``path``; (0, 1) before the first commit."""
    files, folder = _folder(spark, path)
    if not files.exists(folder):
        return Version(0, 1)
    names = [status.getPath().getName() for status in files.listStatus(folder)]
    return max((Version(*map(int, name.split("-"))) for name in names), default=Version(0, 1))


def write_part(df: DataFrame, path: str, number: int, table: str) -> None:
    """Write ``table`` for commit ``number``, over what a failed attempt left there."""
    df.write.mode("overwrite").parquet(f"{path}/parts/{number}/{table}")


def read_parts(spark: SparkSession, path: str, table: str, schema: T.StructType, first: int,
               last: int) -> DataFrame:
    """The rows that commits ``first`` to ``last`` wrote to ``table``."""
    if last < first:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(
        *[f"{path}/parts/{number}/{table}" for number in range(first, last + 1)])


def publish(spark: SparkSession, path: str, version: Version) -> None:
    """Let the tables of commit ``version.number`` count, all at once."""
    files, folder = _folder(spark, path)
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(
        folder, f"{version.number}-{version.base}")
    if not files.createNewFile(marker):
        raise RuntimeError(f"commit {version.number} of {path} exists; another job writes there")
