"""Language identification: multinomial naive Bayes over hashed character n-grams.

Tasks count the n-grams of labelled texts per language, Spark adds the counts up, and the
resulting log-probabilities, one row per language, are broadcast. A text's score for a
language is the sum over its n-grams, taken from the matrix for whole slices of texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logflow.llm.chunks import text_slices

BUCKETS = 1 << 15
LENGTHS = (1, 2, 3)
MAX_LANGUAGES = 1000
UNKNOWN = "und"
_GAP = " " * max(LENGTHS)
_FACTORS = np.array([2654435761, 2246822519, 3266489917], np.uint32)
_BLOCK = 1 << 20


@dataclass(frozen=True)
class Model:
    """Log-probabilities: ``weights[language, bucket]`` of n-grams, ``priors`` of languages."""

    languages: list[str]
    weights: np.ndarray
    priors: np.ndarray


def _gram_blocks(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Buckets of all n-grams of the texts, in blocks of bounded size: which texts a block
    touches, where the n-grams of each start in it, and an array of buckets per length.
    A gap after each text keeps n-grams from spanning two texts."""
    codes = np.frombuffer("".join(text.lower() + _GAP for text in texts).encode("utf-32-le"), "<u4")
    starts = np.cumsum([0, *(len(text.lower()) + len(_GAP) for text in texts)])
    for begin in range(0, int(starts[-1]), _BLOCK):
        end = min(begin + _BLOCK, int(starts[-1]))
        first = int(np.searchsorted(starts, begin, side="right")) - 1
        last = int(np.searchsorted(starts, end, side="left"))
        part = np.append(codes[begin:end + len(LENGTHS)], np.zeros(len(LENGTHS), np.uint32))
        mixed, buckets = np.zeros(end - begin, np.uint32), []
        for length in LENGTHS:
            mixed = mixed + part[length - 1:length - 1 + end - begin] * _FACTORS[length - 1]
            buckets.append((mixed ^ (mixed >> 15)) * _FACTORS[0] >> (32 - 15))
        yield (np.arange(first, last), np.maximum(starts[first:last], begin) - begin,
               np.array(buckets))


def train(df: DataFrame, text_column: str, language_column: str, id_column: str,
          max_documents: int = 20_000) -> Model | None:
    """Learn from rows with a text and a language; None if there are none.

    About ``max_documents`` of them are used at most, chosen by a hash of the id column, so
    the choice is the same on every run. Their texts are read whole. What reaches the driver
    is bounded by ``MAX_LANGUAGES`` times ``BUCKETS`` sums; more languages are an error.
    """
    labelled = df.select(df[id_column].alias("id"), df[text_column].cast("string").alias("text"),
                         df[language_column].cast("string").alias("language")
                         ).where("language IS NOT NULL")
    rows, languages = labelled.agg(F.count("*"), F.count_distinct("language")).first()
    if languages > MAX_LANGUAGES:
        raise ValueError(f"{languages} languages; at most {MAX_LANGUAGES} can be learned")
    share = min(1.0, max_documents / max(1, rows))
    chosen = labelled.where("text IS NOT NULL").where(
        F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < round(share * (1 << 20)))

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: dict[str, np.ndarray] = {}
        for frame in frames:
            for language, texts in frame.groupby("language")["text"]:
                total = counts.setdefault(language, np.zeros(BUCKETS + 1, np.int64))
                total[BUCKETS] += len(texts)
                for _, _, buckets in _gram_blocks(texts.tolist()):
                    total[:BUCKETS] += np.bincount(buckets.ravel(), minlength=BUCKETS)
        for language, total in counts.items():
            used = np.flatnonzero(total)
            yield pd.DataFrame({"language": language, "bucket": used, "n": total[used]})

    sums = (chosen.select("language", "text")
            .mapInPandas(count, "language string, bucket int, n long")
            .groupBy("language", "bucket").agg(F.sum("n").alias("n")).toPandas())
    if sums.empty:
        return None
    names = sorted(sums["language"].unique())
    counts = np.zeros((len(names), BUCKETS + 1))
    counts[np.searchsorted(names, sums["language"]), sums["bucket"]] = sums["n"]
    grams = counts[:, :BUCKETS] + 0.5
    return Model(names, np.log(grams / grams.sum(axis=1, keepdims=True)).astype(np.float32),
                 np.log(counts[:, BUCKETS] / counts[:, BUCKETS].sum()))


def _posteriors(texts: list[str], model: Model) -> np.ndarray:
    """The probability of each language for each text."""
    scores = np.tile(model.priors, (len(texts), 1))
    for rows, starts, buckets in _gram_blocks(texts):
        for language, weights in enumerate(model.weights):
            per_position = weights[buckets].sum(axis=0, dtype=np.float64)
            scores[rows, language] += np.add.reduceat(per_position, starts)
    odds = np.exp(scores - scores.max(axis=1, keepdims=True))
    return odds / odds.sum(axis=1, keepdims=True)


def identify(df: DataFrame, id_column: str, text_column: str, model: Model | None) -> DataFrame:
    """The id column, ``language`` and ``score``, its probability among the learned languages.

    Texts that are null or hold no letter get ``und`` and score 0, as does every text when
    there is no model. Ties go to the language that sorts first. Only the text decides, so
    repeated rows get equal results; other columns are left out, whatever their names.
    """
    schema = T.StructType([T.StructField("id", df.schema[id_column].dataType),
                           T.StructField("language", T.StringType()),
                           T.StructField("score", T.DoubleType())])
    shared = df.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for part in text_slices(batches, "text"):
            texts = [text or "" for text in part["text"].to_pylist()]
            languages, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
            if model:
                found = _posteriors(texts, model)
                known = np.array([any(map(str.isalpha, text)) for text in texts])
                languages = [model.languages[best] if letters else UNKNOWN
                             for best, letters in zip(found.argmax(axis=1), known)]
                scores = np.where(known, found.max(axis=1), 0.0)
            yield pa.RecordBatch.from_arrays(
                [part["id"], pa.array(languages), pa.array(scores)], names=schema.names)

    rows = df.select(df[id_column].alias("id"), df[text_column].cast("string").alias("text"))
    return rows.mapInArrow(run, schema).withColumnRenamed("id", id_column)
