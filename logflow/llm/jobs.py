"""Corpus jobs over a folder of tables: ``(spark, folder)`` to a DataFrame.

The folder holds ``<name>.parquet`` for ``documents`` (doc_id, text, lang, source), ``labels``
(doc_id, quality), ``benchmark`` (item_id, text), ``embeddings`` (vec_id, embedding, label),
``pages`` (page_id, url, html) and ``conversations`` (conv_id, turn, role, text). Tokenizer files are read from the folder in ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logflow.llm import (
    chat_format,
    curve_neighbours,
    exact_topk,
    hard_negatives,
    language_id,
    license_scan,
    mixing,
    packing,
    piece_encoding,
    pseudonyms,
    ranked_search,
    simhash,
    warc,
)
from logflow.session import new_run_dir

#: Every how many-th vector is a query of the searches, by id.
QUERY_STEP = 50
#: The Spark setting that names the secret of pseudonyms. Without it each run draws its own.
PSEUDONYM_KEY = "spark.logflow.pseudonymKey"
MAX_SEQUENCE = 4096
END_OF_DOCUMENT = 1
#: How much tokens, documents and attention cost count in the choice of a sequence.
PACK_WEIGHTS = (1.0, 0.1, 0.1)
MIX_WEIGHTS = [3, 1, 2]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _whole_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The vectors with components scaled by 256 and rounded down; null where one is not finite."""
    return _table(spark, folder, "embeddings").withColumn("embedding", F.expr(
        "if(forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf')), "
        "transform(embedding, x -> floor(256 * double(x))), NULL)"))


def highest_inner_products(spark: SparkSession, folder: str) -> DataFrame:
    """The five largest inner products of every 50th vector with all others, exactly.

    Components are scaled by 256 and rounded down, so scores are whole numbers.
    """
    return exact_topk.top_inner_products(_whole_vectors(spark, folder), "vec_id", "embedding",
                                         F.col("vec_id") % QUERY_STEP == 0, k=5)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors by cosine found for every 50th vector."""
    return curve_neighbours.nearest_by_cosine(
        _table(spark, folder, "embeddings"), "vec_id", "embedding",
        F.col("vec_id") % QUERY_STEP == 0, k=5)


def conversation_formats(conversations: DataFrame) -> DataFrame:
    """Conversations as token streams, read back: turns, learned text and rendered length."""
    ranks = _tokenizer("byte_bpe_50k.tiktoken")
    return chat_format.conversation_digests(
        chat_format.format_conversations(conversations, ranks), ranks)


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's SentencePiece ids and of the text they decode to."""
    encoded = piece_encoding.encode_texts(_table(spark, folder, "documents"), "doc_id", "text",
                                          _tokenizer("piece_bpe_32k.model"))
    return encoded.select(
        "doc_id", F.size("piece_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("piece_ids").cast("array<string>"), ","), 256)
        .alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices in each document."""
    return license_scan.scan_licenses(_table(spark, folder, "documents"), "doc_id", "text")


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Pages written to WARC archives in the shared folder and read back from them."""
    path = new_run_dir(spark, "page_archives")
    warc.write_archives(warc.archive_records(_table(spark, folder, "pages"), "page_id", "url",
                                             "html"), path)
    return warc.read_archives(spark, path).select(
        warc.page_number("record_id").alias("page_id"),
        F.coalesce(F.length("payload").cast("long"), "payload_length").alias("payload_bytes"),
        F.coalesce(F.sha1("payload"), "payload_digest").alias("payload_digest"),
        "record_type", warc.page_number("refers_to").alias("refers_to"), "target_uri")


def _secret(spark: SparkSession) -> str:
    return spark.conf.get(PSEUDONYM_KEY, None) or secrets.token_hex(32)


def with_pseudonyms(documents: DataFrame) -> DataFrame:
    """The documents with pseudonyms for the personal data in their texts."""
    return pseudonyms.pseudonymize(documents, "text", _secret(documents.sparkSession))


def document_pseudonyms(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's text with pseudonyms for personal data, and how many there are."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    return pseudonyms.pseudonymize(documents, "text", _secret(spark), "replaced")


def _held_out(doc_id: Column) -> Column:
    """A fixed third of the documents, which language models never learn from."""
    return F.crc32(doc_id.cast("string")) % 3 == 1


def languages_of(documents: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """The id column, ``language`` and ``score``, learned from the documents that are labelled
    and not held out."""
    model = language_id.train(documents.where(~_held_out(F.col("doc_id"))), "text", "lang",
                              "doc_id")
    return language_id.identify(documents, id_column, "text", model)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, and whether it was held out from learning."""
    return languages_of(_table(spark, folder, "documents")).select(
        "doc_id", _held_out(F.col("doc_id")).alias("held_out"),
        F.col("language").alias("lang_pred"), "score")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash fingerprint and near-duplicate component."""
    found = simhash.near_duplicates(_table(spark, folder, "documents"), "doc_id", "text")
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
                        .alias("fingerprint"), "component_id")


def packed(documents: DataFrame) -> DataFrame:
    """Where each piece of each document goes in training sequences of 4096 tokens."""
    return packing.pack_documents(documents, "doc_id", "text", _tokenizer("word_bpe_49k.json"),
                                  END_OF_DOCUMENT, packing.Limits(MAX_SEQUENCE), PACK_WEIGHTS)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences."""
    return packed(_table(spark, folder, "documents"))


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that rank highest for each benchmark item."""
    return ranked_search.best_documents(_table(spark, folder, "documents"), "doc_id", "text",
                                        _table(spark, folder, "benchmark"), "item_id", "text")


def labelled_hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for every 50th vector. One label in seven is moved on by one, so that
    labels do not simply follow the vectors."""
    vectors = _whole_vectors(spark, folder).withColumn(
        "label", F.expr("if(vec_id % 7 = 0, (label + 1) % 10, label)"))
    return hard_negatives.mine_negatives(vectors, "vec_id", "embedding", "label",
                                         F.col("vec_id") % QUERY_STEP == 0)


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents mixed to one and a half times their words, sources weighing 3, 1 and 2 in
    turn. Documents labelled as good are drawn first four times as readily as poor ones."""
    quality = (_table(spark, folder, "labels").groupBy("doc_id")
               .agg(F.when(F.max("quality") > 0, 2.0).otherwise(0.5).alias("quality")))
    sizes = _table(spark, folder, "documents").select(
        "doc_id", "source", mixing.word_count(F.col("text")).alias("size"))
    return mixing.mix_sources(sizes.join(quality, "doc_id", "left"), "doc_id", "size", "source",
                              F.col("quality"), MIX_WEIGHTS)
