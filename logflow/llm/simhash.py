"""Near-duplicate documents by SimHash fingerprints and a binary trie self-join.

A fingerprint's 64 bits are the majority votes of the hashes of all word shingles. Equal
fingerprints are one trie leaf, so copies never multiply. Two fingerprints that differ in at
most ``MAX_BITS`` = 2 bits agree in two of their four 16-bit blocks; so for each of the six
orders that put two blocks first, fingerprints are dealt by those 32 bits, where a trie in
that order allows no error, and tasks walk its lower 32 levels in pairs of nodes.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logflow.llm.chunks import text_slices
from logflow.llm.components import connected_components
from logflow.session import materialize

MAX_BITS = 2
SEED = 42


def fingerprint(text: str | None, shingle: int) -> int:
    """The 64-bit fingerprint of a text: bit i is set if it is in over half of the XXH64
    hashes of its shingles of lower-cased words (A-Z only), repeats included. A text with
    fewer words is one shingle; one without words, or null, has fingerprint 0."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words]
    hashes = np.array([xxhash.xxh64_intdigest(b" ".join(run), SEED) for run in runs], "<u8")
    votes = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    majority = 2 * votes.sum(axis=0, dtype=np.int64) > len(hashes)
    return int(np.packbits(majority, bitorder="little").view("<u8")[0])


def fingerprints(df: DataFrame, id_column: str, text_column: str, shingle: int) -> DataFrame:
    """The id column and ``fingerprint``, a long that holds the 64 bits."""
    schema = T.StructType([T.StructField("id", df.schema[id_column].dataType),
                           T.StructField("fingerprint", T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            found = np.array([fingerprint(text, shingle) for text in part["text"].to_pylist()],
                             np.uint64)
            yield pa.RecordBatch.from_arrays([part["id"], pa.array(found.view(np.int64))],
                                             names=schema.names)

    rows = df.select(df[id_column].alias("id"), df[text_column].cast("string").alias("text"))
    return rows.mapInArrow(run, schema).withColumnRenamed("id", id_column)


def trie_pairs(keys: np.ndarray, max_bits: int = MAX_BITS) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs of distinct sorted keys that agree in the upper 32 bits and
    differ in at most ``max_bits`` of the lower 32.

    A trie node is a range of the sorted keys. All pairs of nodes of a level are split by the
    next bit together; a pair of unlike children costs one bit, and is dropped once it has
    spent more than ``max_bits``.
    """
    tops = np.append(np.flatnonzero(np.diff(keys >> np.uint64(32), prepend=np.uint64(0))
                                    | (np.arange(len(keys)) == 0)), len(keys))
    a0, a1 = tops[:-1], tops[1:]
    several = a1 - a0 > 1
    a0, a1 = a0[several], a1[several]
    b0, b1, spent = a0, a1, np.zeros(len(a0), np.int64)
    for level in range(31, -1, -1):
        ones = np.concatenate([[0], np.cumsum((keys >> np.uint64(level)) & np.uint64(1))]
                              ).astype(np.int64)
        a_mid, b_mid = a1 - (ones[a1] - ones[a0]), b1 - (ones[b1] - ones[b0])
        unlike = a0 != b0  # of a node with itself, only one of the two unlike pairs counts
        a0, a1, b0, b1, spent = (np.concatenate(column) for column in (
            (a0, a_mid, a0, a_mid[unlike]), (a_mid, a1, a_mid, a1[unlike]),
            (b0, b_mid, b_mid, b0[unlike]), (b_mid, b1, b1, b_mid[unlike]),
            (spent, spent, spent + 1, spent[unlike] + 1)))
        alone = (a0 == b0) & (a1 - a0 == 1)
        keep = (a1 > a0) & (b1 > b0) & (spent <= max_bits) & ~alone
        a0, a1, b0, b1, spent = a0[keep], a1[keep], b0[keep], b1[keep], spent[keep]
    return a0, b0


def _linked(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Links between fingerprints of a partition sorted by order and key. The last group of
    a batch waits for the next, as it may go on there."""
    waiting = None
    for frame in frames:
        rows = frame if waiting is None else pd.concat([waiting, frame])
        top = (rows["turn"].to_numpy() << 32) + (rows["key"].to_numpy() >> 32 & 0xFFFFFFFF)
        last = int(np.flatnonzero(top != top[-1]).max(initial=-1)) + 1
        waiting = rows.iloc[last:]
        yield _links_of(rows.iloc[:last])
    if waiting is not None:
        yield _links_of(waiting)


def _links_of(rows: pd.DataFrame) -> pd.DataFrame:
    """One link for each pair found, except those that a shared neighbour already implies."""
    found, links = rows["fingerprint"].to_numpy(), []
    for _, turn in rows.groupby("turn", sort=False).indices.items():
        keys = rows["key"].to_numpy()[turn].view(np.uint64)
        order = np.argsort(keys)
        a, b = trie_pairs(keys[order])
        nodes = found[turn[order]]
        root = np.arange(len(nodes))
        while len(a) and (root[a] != root[b]).any():  # the pairs' own components
            least = np.minimum(root[a], root[b])
            np.minimum.at(root, a, least)
            np.minimum.at(root, b, least)
            root = root[root]
        moved = np.flatnonzero(root != np.arange(len(nodes)))
        links.append(pd.DataFrame({"a": nodes[moved], "b": nodes[root[moved]]}))
    return pd.concat(links) if links else pd.DataFrame({"a": [], "b": []}, dtype=np.int64)


def near_links(prints: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` that join exactly the fingerprints within ``MAX_BITS`` bits of each
    other, directly or over others of the same 32 bits. Expects distinct fingerprints."""
    blocks = [F.shiftrightunsigned("fingerprint", shift).bitwiseAND(0xFFFF)
              for shift in (48, 32, 16, 0)]
    turns = []
    for turn, first in enumerate(combinations(range(4), 2)):
        order = [*first, *(i for i in range(4) if i not in first)]
        key = F.lit(0).cast("long")
        for place, block in zip((48, 32, 16, 0), order):
            key = key.bitwiseOR(F.shiftleft(blocks[block], place))
        turns.append(F.struct(F.lit(turn).cast("long").alias("turn"), key.alias("key")))
    dealt = (prints.select("fingerprint", F.inline(F.array(*turns)))
             .withColumn("top", F.shiftright("key", 32))
             .repartition("turn", "top").sortWithinPartitions("turn", "top").drop("top"))
    return dealt.mapInPandas(_linked, "a long, b long")


def near_duplicates(df: DataFrame, id_column: str, text_column: str,
                    shingle: int = 3) -> DataFrame:
    """The id column, ``fingerprint`` and ``component_id`` of each row: the smallest id that
    can be reached over links between fingerprints at most ``MAX_BITS`` bits apart.

    Texts that are null or without words share fingerprint 0, linked like any other. A row
    is its own component if nothing is near. Rows that repeat an id are all returned; null
    ids get the smallest other id of their component, or null. An empty table gives an empty
    result. Columns other than the two named are left out, whatever their names.
    """
    prints = materialize(fingerprints(df, id_column, text_column, shingle)
                         .withColumnRenamed(id_column, "_id"))
    leaves = prints.groupBy("fingerprint").agg(F.min("_id").alias("least"))
    nodes = connected_components(near_links(leaves), "a", "b")
    roots = (leaves.join(nodes.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
             .select("fingerprint", "least", F.coalesce("root", "fingerprint").alias("root")))
    components = roots.groupBy("root").agg(F.min("least").alias("component_id"))
    named = roots.join(components, "root").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(
        F.col("_id").alias(id_column), "fingerprint", "component_id")
