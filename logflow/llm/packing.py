"""Best-fit packing of tokenized documents into training sequences.

Every text is tokenized whole, closed with an end id and cut only where it exceeds a
sequence. Full pieces are sequences of their own. The rest go into bins with three
capacities: tokens, number of documents, and attention cost (the sum of squared lengths).
Bins are filled in decreasing order of length; each piece takes the open bin that it suits
best among those where every capacity holds.

Pieces are dealt at random, repeated ones too, to groups of about ``GROUP_PIECES`` that are
packed apart, so no task grows with the corpus; a group leaves at most a few bins part empty
that one global packing would have filled.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logflow.llm.chunks import ChunkTable, text_slices
from logflow.session import materialize

GROUP_PIECES = 16_000
_BETWEEN = "\x01"


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold. ``documents`` and ``attention`` default to the most that
    ``tokens`` allows; lower them to bound short documents or attention work per sequence."""

    tokens: int = 4096
    documents: int | None = None
    attention: int | None = None

    def capacities(self) -> np.ndarray:
        return np.array([self.tokens, self.documents or self.tokens,
                         self.attention or self.tokens ** 2], np.int64)


@lru_cache(maxsize=2)
def _word_table(path: str) -> ChunkTable:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)

    def ids_of(text: str) -> np.ndarray:
        return np.array(tokenizer.encode(text, add_special_tokens=False).ids, np.int64)

    mark, = ids_of(_BETWEEN)

    def encode(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        # Many words in one call, with a mark after each; a word that holds the mark goes alone.
        ids, lengths = [], []
        for start in range(0, len(words), 500):
            some = words[start:start + 500]
            if any(_BETWEEN in word for word in some):
                found = [ids_of(word) for word in some]
                ids += found
                lengths.append([len(word) for word in found])
            else:
                found = ids_of(f" {_BETWEEN} ".join([*some, ""]))
                marks = np.flatnonzero(found == mark)
                ids.append(found[found != mark])
                lengths.append(np.diff(marks, prepend=-1) - 1)
        return np.concatenate(ids), np.concatenate(lengths)

    return ChunkTable(encode)


def tokenized_pieces(df: DataFrame, id_column: str, text_column: str, tokenizer_path: str,
                     end_id: int, max_tokens: int) -> DataFrame:
    """One row per piece of at most ``max_tokens`` ids: the id column, ``piece``, ``start``,
    ``length`` and ``ids_crc32``, the checksum of the ids as little-endian 32-bit numbers.

    For tokenizers that drop white space and never merge across it. A null or empty text is
    a document of the end id alone.
    """
    schema = T.StructType([
        T.StructField("id", df.schema[id_column].dataType), T.StructField("piece", T.IntegerType()),
        *(T.StructField(name, T.LongType()) for name in ("start", "length", "ids_crc32"))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _word_table(tokenizer_path)
        for part in text_slices(batches, "text"):
            words = [[word for word in (text or "").replace("\n", " ").split(" ") if word]
                     for text in part["text"].to_pylist()]
            ids, ends = table.encode(words)
            rows = []
            for row, (a, b) in enumerate(zip(ends, ends[1:])):
                document = np.append(ids[a:b], end_id).astype("<u4")
                for piece, start in enumerate(range(0, len(document), max_tokens)):
                    cut = document[start:start + max_tokens]
                    rows.append((row, piece, start, len(cut), zlib.crc32(cut.tobytes())))
            row, *columns = (np.array(column) for column in zip(*rows))
            yield pa.RecordBatch.from_arrays(
                [part["id"].take(pa.array(row)), pa.array(columns[0], pa.int32()),
                 *(pa.array(column, pa.int64()) for column in columns[1:])], names=schema.names)

    rows = df.select(df[id_column].alias("id"), df[text_column].cast("string").alias("text"))
    return rows.mapInArrow(run, schema).withColumnRenamed("id", id_column)


def pack_lengths(lengths: np.ndarray, capacities: np.ndarray, weights: np.ndarray,
                 rule: str = "residual") -> tuple[np.ndarray, np.ndarray]:
    """Vector best-fit decreasing: the bin and the offset in tokens of each length.

    ``rule`` says how a piece picks among the bins where it breaks no capacity: "residual"
    takes the one with the smallest weighted norm of what stays free, "dot" the one with the
    largest weighted product of the piece's needs and the free capacities. Equal lengths are
    placed together, one per bin in order of preference.
    """
    order = np.argsort(-lengths, kind="stable")
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    free = np.empty((0, 3), np.int64)  # of the bins that can still take the shortest piece
    names = np.empty(0, np.int64)
    least, at, used = int(lengths.min(initial=1)), 0, 0
    while at < len(order):
        length = int(lengths[order[at]])
        need = np.array([length, 1, length * length])
        if (need > capacities).any():
            raise ValueError(f"a piece of {length} tokens exceeds an empty sequence")
        end = at + int(np.searchsorted(-lengths[order[at:]], -length, side="right"))
        while at < end:
            fits = np.flatnonzero(free[:, 0] >= length)
            fits = fits[(free[fits, 1] >= 1) & (free[fits, 2] >= need[2])]
            if not len(fits):
                free, names = np.vstack([free, capacities]), np.append(names, used)
                fits, used = np.array([len(free) - 1]), used + 1
            room, part = free[fits] / capacities, need / capacities
            score = -(room * part) @ weights if rule == "dot" else (room - part) ** 2 @ weights
            chosen = fits[np.argsort(score, kind="stable")[:end - at]]
            placed = order[at:at + len(chosen)]
            bins[placed], offsets[placed] = names[chosen], capacities[0] - free[chosen, 0]
            free[chosen] -= need
            at += len(chosen)
        still = free[:, 0] >= least
        free, names = free[still], names[still]
    return bins, offsets


def pack_documents(df: DataFrame, id_column: str, text_column: str, tokenizer_path: str,
                   end_id: int, limits: Limits = Limits(),
                   weights: tuple[float, float, float] = (1.0, 0.0, 0.0),
                   rule: str = "residual") -> DataFrame:
    """Place every piece of every document: the columns of ``tokenized_pieces`` and
    ``sequence_id`` and ``offset``, gapless from 0 within a sequence.

    ``weights`` rate tokens, documents and attention cost in the choice of a bin. Repeated
    rows are documents like any other; an empty table gives an empty result; columns other
    than the two named are left out.
    """
    capacities, rates = limits.capacities(), np.array(weights)
    pieces = materialize(tokenized_pieces(df, id_column, text_column, tokenizer_path, end_id,
                                          limits.tokens))
    groups = max(1, round(pieces.where(F.col("length") < limits.tokens).count() / GROUP_PIECES))
    full = pieces.where(F.col("length") == limits.tokens).withColumns({
        "sequence_id": -1 - F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")})
    schema = T.StructType([*pieces.schema.fields, T.StructField("group", T.LongType()),
                           T.StructField("sequence_id", T.LongType()),
                           T.StructField("offset", T.LongType())])

    def run(group: pd.DataFrame) -> pd.DataFrame:
        bins, offsets = pack_lengths(group["length"].to_numpy(), capacities, rates, rule)
        return group.assign(sequence_id=(group["group"].to_numpy() << 32) + bins, offset=offsets)

    packed = (pieces.where(F.col("length") < limits.tokens)
              .withColumn("group", F.pmod(F.xxhash64(F.monotonically_increasing_id()),
                                          F.lit(groups)))
              .groupBy("group").applyInPandas(run, schema).drop("group"))
    return packed.unionByName(full)
