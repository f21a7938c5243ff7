"""Splitting texts into pieces that a tokenizer handles independently.

A boundary is placed before each space that follows something and precedes a character that is
certainly not white space. Byte-level and word-end BPE vocabularies never merge across such a
boundary, so encoding each distinct piece once and joining the ids gives the ids of the whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def split_pieces(texts: pa.Array, single_spaces: bool = False) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """(distinct pieces as binary, code of each piece in text order, first piece of each text plus the total).

    A NULL text counts as empty and has no pieces. ``single_spaces`` leaves spaces uncut that follow other white space, for
    vocabularies that merge runs of spaces.
    """
    texts = pc.fill_null(texts, "").cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if not len(texts) or bounds[-1] == bounds[0]:
        return pa.array([], pa.binary()), np.zeros(0, np.int32), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]]
    bounds = bounds - bounds[0]
    starts = np.zeros(len(data) + 1, bool)
    follower = data[1:]
    # Lead bytes C2, E1, E2 and E3 begin Unicode white space as well as letters; they never split.
    starts[:-2] = (data[:-1] == 0x20) & (
        ((follower > 0x20) & (follower < 0x7F)) | ((follower >= 0xC3) & ((follower < 0xE1) | (follower > 0xE3))))
    if single_spaces:  # the character before: its lead byte is one, two or three bytes back
        starts[3:-1] &= (data[2:-1] > 0x20) & (data[1:-2] != 0xC2) & ((data[:-3] < 0xE1) | (data[:-3] > 0xE3))
        starts[:3] = False
    starts[bounds[1:] - 1] = False
    starts[bounds] = True
    starts = np.flatnonzero(starts)  # the last one is the end of the data
    pieces = pa.Array.from_buffers(
        pa.binary(), len(starts) - 1, [None, pa.py_buffer(starts.astype(np.int32)), pa.py_buffer(data)])
    coded = pieces.dictionary_encode()
    return coded.dictionary, coded.indices.to_numpy(), np.searchsorted(starts, bounds)


def binary_array(lengths: np.ndarray, data: np.ndarray) -> pa.Array:
    """Binary values of the given byte lengths cut from ``data`` one after another."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return pa.Array.from_buffers(
        pa.large_binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data))])


def gather(values: pa.Array, codes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of ``values[codes]`` joined, and where each text (see ``split_pieces``) starts in them."""
    taken = values.take(pa.array(codes))
    offsets = np.frombuffer(taken.buffers()[1], np.int64)[:len(taken) + 1]
    data = taken.buffers()[2]
    return np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8), offsets[bounds]


def slices(batch: pa.RecordBatch, sizes: pa.Array, limit: int) -> Iterator[pa.RecordBatch]:
    """``batch`` cut into runs of rows whose ``sizes`` (one for each row, NULL counts as 0) add up to at most ``limit``.

    A row beyond the limit is a slice of its own.
    """
    ends = np.cumsum(sizes.fill_null(0).to_numpy().astype(np.int64))
    start = 0
    while start < batch.num_rows:
        used = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, used + limit, "right")))
        yield batch.slice(start, end - start)
        start = end


def text_slices(batch: pa.RecordBatch, column: str, limit: int = 1 << 24) -> Iterator[pa.RecordBatch]:
    """``batch`` cut into runs of rows with about ``limit`` bytes of text in ``column``."""
    return slices(batch, pc.binary_length(batch.column(column)), limit)


def rows_by(batches: Iterator[pa.RecordBatch], name: str) -> Iterator[tuple[object, Iterator[dict]]]:
    """Neighbouring rows with equal ``name``, read as they are needed."""
    single = (batch.slice(i, 1) for batch in batches for i in range(batch.num_rows))  # one row at a time is held twice
    return groupby((row for part in single for row in part.to_pylist()), itemgetter(name))
