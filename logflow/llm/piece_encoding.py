"""SentencePiece encoding and decoding through a table of distinct marked words.

A SentencePiece BPE model marks white space with U+2581. When no piece holds a marker after
another character, no merge crosses from one marked word (a run of markers and what follows
up to the next marker) into the next, so a text's ids are its words' ids in order. Each task
segments every distinct marked word once and joins the ids back by position; no row is
shuffled, and texts of any length stay whole.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from logflow.llm.chunks import ChunkTable, text_slices

MARKER = "▁"
_MARKED_WORD = re.compile(f"{MARKER}+[^{MARKER}]*")


def marked_words(text: str) -> list[str]:
    """The marked words of a text, with the marker that the library puts in front."""
    if not text:
        return []
    marked = MARKER + text.replace(" ", MARKER)
    if MARKER * 2 in marked:
        return _MARKED_WORD.findall(marked)
    return [MARKER + word for word in marked[1:].split(MARKER)]


@lru_cache(maxsize=2)
def _model(path: str):
    """The processor of a model file and its word table, kept by the Python worker."""
    from sentencepiece import SentencePieceProcessor

    processor = SentencePieceProcessor(model_file=path)
    pieces = map(processor.id_to_piece, range(processor.get_piece_size()))
    if (any(MARKER in piece.lstrip(MARKER) for piece in pieces)
            or processor.normalize(" a  ﬁ ") != f"{MARKER * 2}a{MARKER * 2}ﬁ{MARKER}"):
        raise ValueError(f"{path}: pieces may cross white space, or texts are normalized")
    lone_marker = [processor.piece_to_id(MARKER)]

    def encode(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        # The library adds the first marker itself, but none to an empty text.
        ids = [found or lone_marker
               for found in processor.encode([word[1:] for word in words], num_threads=1)]
        lengths = np.fromiter(map(len, ids), np.int64, len(ids))
        return np.fromiter(chain.from_iterable(ids), np.int32, int(lengths.sum())), lengths

    return processor, ChunkTable(encode, max_chunks=600_000)


def encode_texts(df: DataFrame, id_column: str, text_column: str, model_path: str) -> DataFrame:
    """Encode and decode every text: the id column, ``piece_ids`` and ``decoded``.

    ``piece_ids`` equals the library's ``encode(text)`` without begin and end ids; ``decoded``
    is the library's ``decode`` of them. A null text counts as empty: no ids, decoded to "".
    Rows are independent, so repeated rows give repeated results and an empty table none.
    Other columns are left out, whatever their names. Models whose pieces cross white space
    or that normalize texts are refused with a ValueError.
    """
    id_field = T.StructField("id", df.schema[id_column].dataType)
    schema = T.StructType([id_field, T.StructField("piece_ids", T.ArrayType(T.IntegerType())),
                           T.StructField("decoded", T.StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor, table = _model(model_path)
        for part in text_slices(batches, "text"):
            ids, ends = table.encode([marked_words(text) for text in part["text"].to_pylist()])
            decoded = [processor.decode(ids[a:b].tolist()) for a, b in zip(ends, ends[1:])]
            yield pa.RecordBatch.from_arrays(
                [part["id"], pa.ListArray.from_arrays(ends.astype(np.int32), ids),
                 pa.array(decoded, pa.string())], names=["id", "piece_ids", "decoded"])

    rows = df.select(df[id_column].alias("id"), df[text_column].cast("string").alias("text"))
    return rows.mapInArrow(run, schema).withColumnRenamed("id", id_column)
