"""Near-duplicate documents by SimHash fingerprints of word shingles.

Fingerprints link when at most ``max_bits`` of their 64 bits differ. Links are found between distinct
fingerprints, so exact copies cost nothing. With the bits cut into ``max_bits + 2`` blocks, two linked
fingerprints agree in at least two whole blocks; every pair of blocks is one way to group
fingerprints. Inside a group, a table of Hamming distances to fixed pivot fingerprints discards pairs: by
the triangle inequality, a pair whose distances to any pivot differ by more than ``max_bits`` cannot link. Survivors
are compared bit by bit. A group reports each linked set once, not its pairs, and connected
components join the sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewhouse.llm.tables import read_table, stored
from reviewhouse.operators.graph import connected_components

PIVOTS = np.random.default_rng(64).integers(0, 1 << 64, 24, np.uint64)
BLOCK_ROWS = 2048


def simhash(text: str | None, words_per_shingle: int = 3, seed: int = 42) -> int:
    """Signed 64-bit SimHash: a bit is set if more than half of the shingles' XXH64 values have it.

    Words are runs of other characters than ASCII white space, with A-Z lower-cased. A text with fewer words
    than a shingle is one shingle; a text without words (or NULL) has fingerprint 0.
    """
    from xxhash import xxh64_digest

    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = [0, *ends[:-1].tolist()]
    stops = (ends[words_per_shingle - 1:] - 1).tolist() or [len(joined)]
    counts, n = np.zeros(64, np.int64), len(stops)
    for at in range(0, n, 1 << 16):
        hashes = b"".join([xxh64_digest(joined[a:b], seed)
                           for a, b in zip(starts[at:at + (1 << 16)], stops[at:at + (1 << 16)])])
        counts += np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.uint32)
    return int.from_bytes(np.packbits(counts * 2 > n).tobytes(), "big", signed=True)


def block_masks(max_bits: int) -> list[int]:
    """Signed masks of all pairs of blocks; fingerprints within ``max_bits`` agree under one at least."""
    edges = np.linspace(0, 64, max_bits + 3).astype(int)
    blocks = [sum(1 << b for b in range(lo, hi)) for lo, hi in zip(edges[:-1], edges[1:])]
    return [(a | b) - (1 << 64) * ((a | b) >> 63) for a, b in combinations(blocks, 2)]


def linked_sets(prints: np.ndarray, max_bits: int) -> np.ndarray:
    """For each distinct fingerprint of a group, the index of one member of its linked set."""
    distances = np.bitwise_count(prints[:, None] ^ PIVOTS).astype(np.int8)
    order = np.argsort(distances[:, 0], kind="stable")
    prints, distances = prints[order], distances[order]
    root = np.arange(len(prints))
    for lo in range(0, len(prints), BLOCK_ROWS):
        hi = min(lo + BLOCK_ROWS, len(prints))
        last = np.searchsorted(distances[:, 0], distances[hi - 1, 0] + max_bits, "right")
        for start in range(lo, last, BLOCK_ROWS):
            stop = min(start + BLOCK_ROWS, last)
            near = np.ones((hi - lo, stop - start), bool)
            for pivot in range(3):
                near &= np.abs(distances[lo:hi, pivot, None] - distances[None, start:stop, pivot]) <= max_bits
            left, right = np.nonzero(near)
            left, right = left + lo, right + start
            keep = left < right
            left, right = left[keep], right[keep]
            keep = np.abs(distances[left] - distances[right]).max(axis=1, initial=0) <= max_bits
            left, right = left[keep], right[keep]
            keep = np.bitwise_count(prints[left] ^ prints[right]) <= max_bits
            left, right = left[keep], right[keep]
            while len(left):  # join along one link of each set, then forget the links that are inside a set now
                while (root != root[root]).any():
                    root = root[root]
                low, high = np.minimum(root[left], root[right]), np.maximum(root[left], root[right])
                apart = low != high
                left, right = left[apart], right[apart]
                high, one = np.unique(high[apart], return_index=True)
                root[high] = low[apart][one]
    while (root != root[root]).any():
        root = root[root]
    out = np.empty(len(prints), np.int64)
    out[order] = order[root]
    return out


def fingerprint(words_per_shingle: int) -> Column:
    """SimHash of the column ``text``."""
    return F.pandas_udf(lambda texts: pd.Series([simhash(t, words_per_shingle) for t in texts], dtype="int64"), "bigint")(
        F.col("text").cast("string"))


def simhash_groups(docs: DataFrame, words_per_shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """(doc_id, simhash, group, component_id) of each row of ``docs`` (doc_id, text).

    ``group`` is a fingerprint that names the linked set, ``component_id`` the smallest doc_id of the set (NULL if it
    has none). Every row is kept, repeated rows and NULL texts included.
    """
    prints = stored(docs.select("doc_id", fingerprint(words_per_shingle).alias("simhash")))
    classes = prints.groupBy("simhash").agg(F.min("doc_id").alias("first_id"))
    masks = F.array(*[F.lit(m).cast("bigint") for m in block_masks(max_bits)])

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def sets(rows: np.ndarray) -> pa.RecordBatch:
            cuts = np.flatnonzero(np.any(rows[1:, :2] != rows[:-1, :2], axis=1)) + 1
            bounds = np.concatenate([[0], cuts, [len(rows)]])
            members, names = [], []
            for k in np.flatnonzero(np.diff(bounds) > 1):
                group = rows[bounds[k]:bounds[k + 1], 2]
                root = linked_sets(group.view(np.uint64), max_bits)
                shared = np.bincount(root, minlength=len(root))[root] > 1
                members.append(group[shared])
                names.append(group[root[shared]])
            none = [np.zeros(0, np.int64)]
            return pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(members or none)), pa.array(np.concatenate(names or none))], ["member", "identifier"])

        for batch in batches:
            held.append(np.stack([c.to_numpy() for c in batch.columns], axis=1))
            same = np.all(held[-1][:, :2] == held[-1][-1, :2], axis=1)
            if not same.all():  # the last group may go on in the next batch
                rows = np.concatenate(held)
                cut = len(rows) - int(same.sum())
                yield sets(rows[:cut])
                held = [rows[cut:]]
        if held:
            yield sets(np.concatenate(held))

    links = (
        classes.select("simhash", F.posexplode(masks).alias("way", "mask"))
        .select(F.col("way").cast("bigint").alias("way"), F.col("simhash").bitwiseAND(F.col("mask")).alias("part"), "simhash")
        .repartition("way", "part").sortWithinPartitions("way", "part")
        .mapInArrow(link, "member bigint, identifier bigint")
    )
    components = connected_components(links).select(F.col("member").alias("simhash"), "component")
    grouped = classes.join(components, "simhash", "left").withColumn("group", F.coalesce("component", "simhash"))
    first = grouped.groupBy("group").agg(F.min("first_id").alias("component_id"))
    return prints.join(grouped.select("simhash", "group").join(first, "group"), "simhash")


def drop_near_copies(docs: DataFrame, words_per_shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """``docs`` with one row of each linked set: one that carries the smallest doc_id.

    Only fingerprints are grouped. The texts are shuffled once, to the row that stays.
    """
    groups = simhash_groups(docs, words_per_shingle, max_bits)
    stay = (groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).groupBy("group")
            .agg(F.min("simhash").alias("kept_print"), F.first("component_id").alias("kept_id")))
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("kept_id"),
                       fingerprint(words_per_shingle).alias("kept_print"))
    stay = stay.select("kept_print", F.coalesce(F.col("kept_id").cast("string"), F.lit("")).alias("kept_id"))
    nth = F.row_number().over(Window.partitionBy("kept_print", "kept_id").orderBy("kept_id"))  # repeated rows
    return rows.join(stay, ["kept_print", "kept_id"]).withColumn("nth", nth).where("nth = 1").select("row.*")


def simhash_groups_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint (16 hex digits) and near-copy group of every document."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    return simhash_groups(docs).select(
        "doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")
