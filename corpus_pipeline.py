"""From raw documents to packed training sequences: language, near-duplicates, personal data,
packing. Each stage takes the documents that the one before it kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logflow.llm import jobs, language_id, simhash
from logflow.session import new_run_dir

MIN_LANGUAGE_SCORE = 0.5


def _new_column(docs: DataFrame) -> str:
    """A name that no column of the documents has."""
    name = "_document"
    while name in docs.columns:
        name += "_"
    return name


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters, and those for which no learned language reaches half of the
    probability. A text in a language that was not learned mostly stays, under a similar one.
    Each row is judged where it is read."""
    whole = _new_column(docs)
    judged = jobs.languages_of(docs.withColumn(whole, F.struct(*docs.columns)), whole)
    return judged.where((F.col("language") != language_id.UNKNOWN)
                        & (F.col("score") >= MIN_LANGUAGE_SCORE)).select(f"{whole}.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate component, and one row
    of it if it is repeated."""
    # The id and a hash of the text tell documents apart that share an id or have none. Those
    # without an id sort last.
    row = _new_column(docs)
    docs = docs.withColumn(row, F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id",
                                         F.xxhash64("text").alias("version")))
    kept = simhash.near_duplicates(docs, row, "text").where(F.col(row) == F.col("component_id"))
    return docs.join(kept.select(row), row, "left_semi").dropDuplicates([row]).drop(row)


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put pseudonyms in place of personal data."""
    return jobs.with_pseudonyms(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the documents in training sequences."""
    return jobs.packed(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = new_run_dir(spark, "corpus_pipeline")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
