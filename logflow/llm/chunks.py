"""Helpers for tasks that tokenize whole texts: bounded slices of Arrow batches, and a
table that encodes each distinct chunk of text once."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 8 << 20


def text_slices(batches: Iterable[pa.RecordBatch], column: str,
                limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of a slice hold about ``limit`` bytes.

    No text is cut: one longer than the limit comes in a slice of its own.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        size = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(size, dtype=np.int64) // limit
        bounds = [0, *(np.flatnonzero(np.diff(part)) + 1), batch.num_rows]
        for start, end in zip(bounds, bounds[1:]):
            yield batch.slice(start, end - start)


class ChunkTable:
    """The ids of text chunks that no token crosses, each distinct chunk encoded once.

    ``encode`` turns a list of chunks into all their ids and the number of ids of each. Once
    ``max_chunks`` chunks or ``max_ids`` ids are held the table starts anew: that costs time,
    never results.
    """

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]],
                 max_chunks: int = 1_200_000, max_ids: int = 12_000_000):
        self._encode, self._max_chunks, self._max_ids = encode, max_chunks, max_ids
        self._clear()

    def _clear(self) -> None:
        self._slots: dict[str, int] = {}
        self._ids = np.empty(0, np.int32)
        self._ends = np.zeros(1, np.int64)

    def _add(self, missing: list[str]) -> None:
        flat, lengths = self._encode(missing)
        self._slots.update(zip(missing, range(len(self._slots), len(self._slots) + len(missing))))
        self._ends = np.concatenate([self._ends, self._ends[-1] + np.cumsum(lengths)])
        self._ids = np.concatenate([self._ids, flat.astype(np.int32)])

    def encode(self, texts: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
        """Each text is its list of chunks. Returns all ids, joined back by position, and
        where each text's ids start (one entry more than texts)."""
        if len(self._slots) > self._max_chunks or len(self._ids) > self._max_ids:
            self._clear()
        chunks = [chunk for text in texts for chunk in text]
        if missing := list(set(chunks).difference(self._slots)):
            self._add(missing)
        slots = np.fromiter(map(self._slots.__getitem__, chunks), np.int64, len(chunks))
        starts = self._ends[slots]
        lengths = self._ends[slots + 1] - starts
        ends = np.concatenate([[0], np.cumsum(lengths)])
        source = np.repeat(starts - ends[:-1], lengths) + np.arange(ends[-1])
        counts = np.fromiter(map(len, texts), np.int64, len(texts))
        return self._ids[source], ends[np.concatenate([[0], np.cumsum(counts)])]
