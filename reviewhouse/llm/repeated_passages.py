"""Removing passages that an earlier document already holds, byte by byte.

A byte goes if a string of ``LENGTH`` bytes over it also starts in a document with a smaller doc_id. Indexing the
string at every position would multiply the corpus, so the index is sparse: an anchor is a position whose
short gram hashes lowest in some string-long window. The choice depends on the window's bytes alone, so two
equal strings hold the same anchor, and only anchors whose gram occurs in several documents matter.

1. Anchors are dealt to buckets by gram; those in one document only are dropped.
2. The others return with the bytes around them. A bucket keeps all strings around its anchors as sorted arrays, ordered by
   a 64-bit value of the string, with the first document of each. It is a logarithmic family: documents come in
   batches by ascending doc_id, a batch is scanned against the levels, then becomes a level, and levels of like size merge.
3. Each text gets the marks of its covered strings back and is cut.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_hexdigest

from reviewhouse.llm.byte_bpe import pack, unpack
from reviewhouse.llm.pieces import rows_by, text_slices
from reviewhouse.llm.tables import read_table

LENGTH, GRAM = 50, 16
WINDOW = LENGTH - GRAM + 1  # grams in a string, and strings around an anchor
SLICE = 1 << 20
BATCH = 1 << 14
BYTE_VALUES = np.random.default_rng(50).integers(1, 1 << 63, 256, np.uint64)
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
NULL_ID = np.iinfo(np.int64).min
PARCEL = "bucket bigint, chunk string, data binary"


def sliding(values: np.ndarray, width: int, choose: np.ufunc) -> np.ndarray:
    """``choose`` (minimum or maximum) over each run of ``width`` values."""
    span = 1
    while span * 2 <= width:
        values, span = choose(values[:-span], values[span:]), span * 2
    return choose(values[:len(values) - (width - span)], values[width - span:]) if width > span else values


def anchors(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(positions, gram hashes) of the anchors of texts joined in ``data`` and cut at ``bounds``."""
    places, hashes = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    # Filling on both sides lets a window end at the first and start at the last gram.
    padded = np.concatenate([np.zeros(WINDOW, np.uint8), data, np.zeros(LENGTH + 8, np.uint8)])
    for lo in range(0, len(data), SLICE):
        part = padded[lo:lo + SLICE + 2 * LENGTH + WINDOW]
        words = np.lib.stride_tricks.as_strided(part[:8].view(np.uint64), (len(part) - 7,), (1,))
        hashed = np.zeros(len(words) - GRAM + 8, np.uint64)
        for i in range(0, GRAM, 8):
            hashed = (hashed ^ words[i:i + len(hashed)]) * MULTIPLIER
            hashed ^= hashed >> np.uint64(29)
        lowest = sliding(sliding(hashed, WINDOW, np.minimum), WINDOW, np.maximum)
        at = np.flatnonzero(lowest == hashed[WINDOW - 1:WINDOW - 1 + len(lowest)]) + WINDOW - 1
        position = at + lo - WINDOW
        inside = (position >= lo) & (position < min(lo + SLICE, len(data)))
        places.append(position[inside])
        hashes.append(hashed[at[inside]])
    position, hashed = np.concatenate(places), np.concatenate(hashes)
    whole = position + GRAM <= bounds[np.searchsorted(bounds, position, "right")] if len(position) else []
    return position[whole], hashed[whole]


class IndexFamily:
    """Sorted arrays of strings (as 64-bit values) with the first document of each, in levels of growing size."""

    def __init__(self):
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []

    def add(self, keys: np.ndarray, docs: np.ndarray) -> None:
        """Add strings in ascending order of document, none before those already held."""
        while True:
            order = np.argsort(keys, kind="stable")
            keys, docs = keys[order], docs[order]
            first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else []
            keys, docs = keys[first], docs[first]
            if not self.levels or len(self.levels[-1][0]) > 2 * len(keys):
                return self.levels.append((keys, docs))
            keys, docs = (np.concatenate(pair) for pair in zip(self.levels.pop(), (keys, docs)))

    def first_document(self, keys: np.ndarray) -> np.ndarray:
        first = np.full(len(keys), np.iinfo(np.int64).max)
        for level, docs in self.levels:
            at = np.minimum(np.searchsorted(level, keys), len(level) - 1)
            first = np.where(level[at] == keys, np.minimum(first, docs[at]), first)
        return first


def string_values(around: np.ndarray) -> np.ndarray:
    """(row, offset) table of 64-bit values of the strings that start at each offset of the rows' bytes."""
    out, running = np.empty((len(around), WINDOW), np.uint64), np.zeros(len(around), np.uint64)
    leaving, before = MULTIPLIER, []
    for _ in range(LENGTH - 1):
        leaving = np.multiply(leaving, MULTIPLIER, dtype=np.uint64)
    for j in range(around.shape[1]):
        before.append(running)
        running = running * MULTIPLIER + BYTE_VALUES[around[:, j]]
        if j >= LENGTH - 1:
            out[:, j - LENGTH + 1] = running - before[j - LENGTH + 1] * leaving
    return out ^ (out >> np.uint64(31))


def by_bucket(answer: Callable[[list[list[np.ndarray]]], list[bytes]]):
    """The function that answers all parcels of a bucket together and sends each answer to its chunk."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket, found in rows_by(batches, "bucket"):
            chunks, data = zip(*((row["chunk"], row["data"]) for row in found))
            yield parcels([bucket] * len(chunks), chunks, answer([unpack(d) for d in data]))

    return run


def parcels(buckets: list[int], chunks: list[str], data: list[bytes]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(buckets, pa.int64()), pa.array(chunks, pa.string()), pa.array(data, pa.binary())], ["bucket", "chunk", "data"])


def shared_anchors(parts: list[list[np.ndarray]]) -> list[bytes]:
    """For parcels of (gram hash, document, position): the positions whose gram more than one document has."""
    hashes, docs = (np.concatenate([p[i] for p in parts]) for i in (0, 1))
    order = np.lexsort((docs, hashes))
    hashed, doc = hashes[order], docs[order]
    start = np.flatnonzero(np.append(True, hashed[1:] != hashed[:-1]))
    size = np.diff(np.append(start, len(hashed)))
    shared = np.empty(len(hashes), bool)
    shared[order] = np.repeat(doc[start] != doc[start + size - 1], size)
    cuts = np.cumsum([len(p[0]) for p in parts])[:-1]
    return [pack(p[2][s]) for p, s in zip(parts, np.split(shared, cuts))]


def covered_strings(parts: list[list[np.ndarray]]) -> list[bytes]:
    """For parcels of (bytes around anchors, document, position, first and last whole string): positions and a bit
    for each string around them that starts in an earlier document too."""
    around = np.concatenate([p[0].reshape(-1, LENGTH + WINDOW - 1) for p in parts])
    docs, first, last = (np.concatenate([p[i] for p in parts]) for i in (1, 3, 4))
    marks, family, offsets = np.zeros(len(docs), np.uint64), IndexFamily(), np.arange(WINDOW)
    alike = first.astype(np.uint64) * np.uint64(256) + last
    for j in range(around.shape[1]):
        alike = alike * MULTIPLIER + BYTE_VALUES[around[:, j]]
    order = np.lexsort((docs, alike))
    new = np.append(True, alike[order][1:] != alike[order][:-1])[:len(order)]
    model = np.empty(len(order), np.int64)
    model[order] = order[new][np.cumsum(new) - 1]  # the first row with the same bytes around its anchor
    models = order[new]
    models = models[np.argsort(docs[models], kind="stable")]
    for lo in range(0, len(models), BATCH):
        rows = models[lo:lo + BATCH]
        values = string_values(around[rows])
        whole = (offsets >= first[rows, None]) & (offsets <= last[rows, None])
        owner = np.broadcast_to(docs[rows, None], values.shape)
        keys, owner = values[whole], owner[whole]
        order = np.argsort(keys, kind="stable")  # sorted keys are looked up in neighbouring memory
        keys, owner = keys[order], owner[order]
        family.add(keys, owner)
        earlier = np.empty(len(keys), bool)
        earlier[order] = family.first_document(keys) < owner
        found = np.zeros(values.shape, bool)
        found[whole] = earlier
        marks[rows] = (found.astype(np.uint64) << offsets.astype(np.uint64)).sum(axis=1, dtype=np.uint64)
    every = (np.uint64(2) << last.astype(np.uint64)) - (np.uint64(1) << first.astype(np.uint64))
    marks = np.where(docs[model] < docs, every, marks[model])
    cuts = np.cumsum([len(p[1]) for p in parts])[:-1]
    return [pack(p[2][m > 0], m[m > 0]) for p, m in zip(parts, np.split(marks, cuts))]


def remove_repeated(docs: DataFrame, buckets: int = 256) -> DataFrame:
    """(doc_id, n_bytes, n_removed, starts, ends, kept) of each row of ``docs`` (doc_id, text).

    ``starts`` and ``ends`` are the removed runs of UTF-8 bytes, ``kept`` the other bytes joined. NULL texts are
    empty. Rows with equal doc_ids never remove each other's bytes; a NULL doc_id counts as the smallest.
    ``buckets`` bounds what a task holds and should grow with the corpus.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in text_slices(whole, "text", 1 << 23)):
            texts = pc.fill_null(batch.column("text"), "").cast(pa.large_binary())
            bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
            data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[bounds[0]:bounds[-1]]
            packed = pack(data, bounds - bounds[0], batch.column("doc_id").fill_null(NULL_ID).to_numpy())
            yield parcels([0], [xxh3_64_hexdigest(packed)], [packed])

    def deal(chunk: str, hashes: np.ndarray, *arrays: np.ndarray) -> pa.RecordBatch:
        bucket = (hashes % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        used, start = np.unique(bucket[order], return_index=True)
        groups = np.split(order, start[1:]) if len(order) else []
        return parcels(used.tolist(), [chunk] * len(used), [pack(*[a[g].ravel() for a in arrays]) for g in groups])

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                data, bounds, ids = unpack(row["data"])
                position, hashed = anchors(data, bounds)
                doc = ids[np.searchsorted(bounds, position, "right") - 1]
                yield deal(row["chunk"], hashed, hashed, doc, position.astype(np.uint32))

    def surround(text: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        data, bounds, ids = unpack(text["data"].iloc[0])
        position = np.sort(np.concatenate([unpack(d)[0] for d in found["data"]] or [np.zeros(0, np.uint32)]).astype(np.int64))
        doc = np.searchsorted(bounds, position, "right") - 1
        start = position - WINDOW + 1
        first = np.maximum(bounds[doc] - start, 0).astype(np.uint8)
        last = np.minimum(bounds[doc + 1] - LENGTH - start, WINDOW - 1)
        some = last >= first
        position, doc, start, first, last = (x[some] for x in (position, doc, start, first, last))
        grams = np.zeros(len(position), np.uint64)
        for i in range(GRAM):
            grams = grams * MULTIPLIER + BYTE_VALUES[data[position + i]]
        around = np.empty((len(start), LENGTH + WINDOW - 1), np.uint8)
        for j in range(around.shape[1]):
            around[:, j] = data[np.clip(start + j, 0, len(data) - 1)]
        out = deal(text["chunk"].iloc[0], grams >> np.uint64(32), around, ids[doc], position.astype(np.uint32), first, last.astype(np.uint8))
        return out.to_pandas()

    def finish(text: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        rows = []
        marks = [unpack(d) for d in found["data"]] or [[np.zeros(0, np.uint32), np.zeros(0, np.uint64)]]
        position, bits = (np.concatenate(x) for x in zip(*marks))
        for packed in text["data"]:  # equal chunks have equal marks
            data, bounds, ids = unpack(packed)
            edge = np.zeros(len(data) + 1, np.int32)
            for offset in range(WINDOW):
                start = position[(bits >> np.uint64(offset)) & np.uint64(1) > 0].astype(np.int64) - WINDOW + 1 + offset
                edge[start] += 1  # a position that equal chunks repeat counts once, here and below
                edge[start + LENGTH] -= 1
            gone = np.cumsum(edge[:-1]) > 0
            for doc_id, lo, hi in zip(ids.tolist(), bounds[:-1], bounds[1:]):
                steps = np.flatnonzero(np.diff(gone[lo:hi], prepend=False, append=False))
                rows.append((None if doc_id == NULL_ID else doc_id, hi - lo, int(gone[lo:hi].sum()), steps[::2], steps[1::2],
                             data[lo:hi][~gone[lo:hi]].tobytes()))
        out = pd.DataFrame(rows, columns=["doc_id", "n_bytes", "n_removed", "starts", "ends", "kept"])
        return out.astype({"doc_id": "Int64"})

    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    chunks = texts.mapInArrow(cut, PARCEL).repartition("chunk")
    shared = chunks.mapInArrow(post, PARCEL).repartition("bucket").sortWithinPartitions("bucket").mapInArrow(by_bucket(shared_anchors), PARCEL)
    around = chunks.groupBy("chunk").cogroup(shared.groupBy("chunk")).applyInPandas(surround, PARCEL)
    marks = around.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(by_bucket(covered_strings), PARCEL)
    return chunks.groupBy("chunk").cogroup(marks.groupBy("chunk")).applyInPandas(
        finish, "doc_id bigint, n_bytes bigint, n_removed bigint, starts array<bigint>, ends array<bigint>, kept binary")


def repeated_passages_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of each document earlier documents already hold, and a digest of the rest."""
    return remove_repeated(read_table(spark, source_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", F.size("starts").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
