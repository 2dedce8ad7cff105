"""Chat conversations as token streams with a loss mask.

Each turn becomes ``<|turn|>`` role ``<|text|>`` text ``<|end|>``. Roles and texts are encoded
apart from the markers, whose reserved ids lie beyond the vocabulary, so no text can produce
one. Control strings inside a text are escaped as well, to keep the rendered form unambiguous.

Turns are dealt by conversation and sorted, and tasks stream over them: neither a long
conversation nor a long text is ever gathered whole with others.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from logflow.llm.chunks import text_slices

#: The template's markers in the order of their reserved ids.
MARKERS = ("<|turn|>", "<|text|>", "<|end|>")
#: Strings that some chat template or tokenizer reads as control.
CONTROLS = (*MARKERS, "<s>", "</s>", "[INST]", "[/INST]", "<|im_start|>", "<|im_end|>",
            "<|endoftext|>")
LEARNED_ROLE = "assistant"
#: How texts are split before the rank file's merges apply. White space comes in bounded runs, as
#: the tokenizer's search for where a run ends takes stack space for each character.
SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|"
         r"\s{1,1000}(?!\S)|\s{1,1000}")

_TAILS = "|".join(re.escape(control[1:]) for control in CONTROLS)
_PLAIN = re.compile(rf"([<\[])(\\*)(?={_TAILS})")
_ESCAPED = re.compile(rf"([<\[])\\(\\*)(?={_TAILS})")


def escape(text: str) -> str:
    """Put a backslash behind the first character of each control string, also of one that
    already has some there, so that ``unescape`` restores every text."""
    return _PLAIN.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2", text)


@lru_cache(maxsize=2)
def _encoding(path: str):
    """A byte-level tokenizer from a rank file; the markers' ids follow its vocabulary."""
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("chat", pat_str=SPLIT, mergeable_ranks=ranks,
                             special_tokens={}), max(ranks.values()) + 1


def format_conversations(df: DataFrame, ranks_path: str, conversation: str = "conv_id",
                         turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per turn, in order within a partition: the conversation column, ``position``
    (from 0), ``token_ids`` and ``loss_mask``.

    The mask covers the texts of the assistant and the marker that ends them. Turns are
    sorted by turn, then role and text; nulls come first, and repeated rows are turns of
    their own. A null role or text is empty, a null conversation is one like any other.
    Other columns are left out.
    """
    schema = T.StructType([
        T.StructField("id", df.schema[conversation].dataType),
        T.StructField("position", T.LongType()),
        T.StructField("token_ids", T.ArrayType(T.IntegerType())),
        T.StructField("loss_mask", T.ArrayType(T.BooleanType()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, reserved = _encoding(ranks_path)
        current, position = object(), 0
        for part in text_slices(batches, "text"):
            segments, positions = [], []
            roles = [value or "" for value in part["role"].to_pylist()]
            for id_, role_, text_ in zip(part["id"].to_pylist(), roles, part["text"].to_pylist()):
                position = position + 1 if id_ == current else 0
                current = id_
                positions.append(position)
                segments += [[reserved], encoding.encode_ordinary(escape(role_)), [reserved + 1],
                             encoding.encode_ordinary(escape(text_ or "")), [reserved + 2]]
            ends = np.cumsum([0, *map(len, segments)])
            # +1 where a learned text starts and -1 behind its end marker: the running sum
            # is the mask.
            learned = np.flatnonzero([role_ == LEARNED_ROLE for role_ in roles])
            steps = np.zeros(ends[-1] + 1, np.int64)
            np.add.at(steps, ends[learned * 5 + 3], 1)
            np.add.at(steps, ends[learned * 5 + 5], -1)
            ids = np.fromiter((i for segment in segments for i in segment), np.int32, ends[-1])
            offsets = pa.array(ends[::5], pa.int32())
            yield pa.RecordBatch.from_arrays(
                [part["id"], pa.array(positions, pa.int64()),
                 pa.ListArray.from_arrays(offsets, pa.array(ids)),
                 pa.ListArray.from_arrays(offsets, pa.array(np.cumsum(steps)[:-1] > 0))],
                names=schema.names)

    rows = df.select(df[conversation].alias("id"), df[turn].alias("turn"),
                     df[role].cast("string").alias("role"), df[text].cast("string").alias("text"))
    return (rows.repartition("id").sortWithinPartitions("id", "turn", "role", "text")
            .mapInArrow(run, schema).withColumnRenamed("id", conversation))


def conversation_digests(formatted: DataFrame, ranks_path: str,
                         conversation: str = "conv_id") -> DataFrame:
    """What the token streams of ``format_conversations`` say when read back, per conversation:
    ``n_turns``; ``turns_sha256`` of role, newline, text and newline of each turn;
    ``loss_chars`` and ``loss_sha256`` of the texts under the loss mask; ``formatted_chars``,
    the length of the rendered form with markers and escapes.

    Expects the rows as that function leaves them; digests are built turn by turn.
    """
    schema = T.StructType([
        T.StructField("id", formatted.schema[conversation].dataType),
        T.StructField("n_turns", T.LongType()), T.StructField("turns_sha256", T.StringType()),
        T.StructField("loss_chars", T.LongType()), T.StructField("loss_sha256", T.StringType()),
        T.StructField("formatted_chars", T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, reserved = _encoding(ranks_path)
        state = None

        def finished() -> pa.RecordBatch:
            id_, turns, said, loss_chars, loss, chars = state
            return pa.RecordBatch.from_pylist(
                [dict(zip(schema.names, (id_, turns, said.hexdigest(), loss_chars,
                                         loss.hexdigest(), chars)))], pa_schema)

        for batch in batches:
            pa_schema = pa.schema([("id", batch.schema.field("id").type), ("n_turns", pa.int64()),
                                   ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
                                   ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])
            ready = []
            for row in range(batch.num_rows):
                id_, position = batch["id"][row].as_py(), batch["position"][row].as_py()
                ids = batch["token_ids"][row].values.to_numpy()
                mask = batch["loss_mask"][row].values.to_numpy(zero_copy_only=False)
                if position == 0:
                    if state:
                        ready.append(finished())
                    state = [id_, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                middle = int(np.flatnonzero(ids == reserved + 1)[0])
                role_ = encoding.decode(ids[1:middle].tolist())
                text_ = encoding.decode(ids[middle + 1:-1].tolist())
                loss_ = unescape(encoding.decode(ids[mask & (ids < reserved)].tolist()))
                state[1] += 1
                state[2].update(f"{unescape(role_)}\n{unescape(text_)}\n".encode())
                state[3] += len(loss_)
                state[4].update(loss_.encode())
                state[5] += len(role_) + len(text_) + sum(map(len, MARKERS))
            if ready:
                yield pa.Table.from_batches(ready).combine_chunks().to_batches()[0]
        if state:
            yield finished()

    rows = formatted.withColumnRenamed(conversation, "id")
    return rows.mapInArrow(run, schema).withColumnRenamed("id", conversation)
