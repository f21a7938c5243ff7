"""Dealing documents to shards of near equal bytes without separating equal texts.

Documents stand in a fixed order: groups of equal texts by their smallest doc_id, documents by doc_id
inside a group. A shard is a run of whole groups. A binary search finds the smallest capacity with which
greedily filled shards hold everything, and the shards are cut there.

The search runs on group ends sampled from the ordered table. Between two sampled ends the true cut is
uncertain, so each step computes a capacity that surely suffices and one below which nothing can, and
samples more densely between the cuts of the two until both are equal. The driver thus holds a bounded
number of group ends at a time however many groups there are, and the capacity found is exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewhouse.llm.tables import read_table, stored

ENDS_PER_STEP = 1 << 16


def with_sums_before(df: DataFrame, order: list[str], columns: list[str]) -> tuple[DataFrame, dict[str, int]]:
    """``df`` with ``<column>_before``, the sum of a bigint column over all earlier rows in ``order``, and the totals.

    Tasks sum their own range of rows; only one total per task goes through the driver.
    """
    ordered = df.repartitionByRange(*order).sortWithinPartitions(*order)
    names = [f"{c}_before" for c in columns]
    out_names = [*df.columns, *names, "part"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base, part = np.zeros(len(columns), np.int64), TaskContext.get().partitionId()
        for batch in batches:
            sums = [np.cumsum(batch.column(c).to_numpy()) + b for c, b in zip(columns, base)]
            before = [pa.array(s - batch.column(c).to_numpy()) for c, s in zip(columns, sums)]
            if batch.num_rows:
                base = np.array([s[-1] for s in sums])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, *before, pa.array(np.full(batch.num_rows, part, np.int64))], out_names)

    zero = F.lit(0).cast("bigint")
    schema = df.select("*", *[zero.alias(n) for n in names], zero.alias("part")).schema
    summed = stored(ordered.mapInArrow(run, schema))
    totals = sorted(summed.groupBy("part").agg(*[F.sum(c) for c in columns]).collect())
    bases, at = [], [0] * len(columns)
    for part, *sums in totals:
        bases.append((part, *at))
        at = [a + s for a, s in zip(at, sums)]
    base = df.sparkSession.createDataFrame(bases, "part bigint, " + ", ".join(f"base_{c} bigint" for c in columns))
    out = summed.join(F.broadcast(base), "part").select(
        *df.columns, *[(F.col(f"{c}_before") + F.col(f"base_{c}")).alias(f"{c}_before") for c in columns])
    return out, dict(zip(columns, at))


def fill(capacity: int, shards: int, reach: Callable[[int], int]) -> list[int]:
    """Where greedily filled shards end; ``reach(limit)`` is the last possible end up to ``limit``."""
    ends = [0]
    for _ in range(shards):
        ends.append(reach(ends[-1] + capacity))
    return ends[1:]


def smallest(low: int, high: int, feasible: Callable[[int], bool]) -> int:
    """The smallest number in [low, high] that is feasible; ``high`` must be."""
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if feasible(middle) else (middle + 1, high)
    return high


def minimax_cuts(groups: DataFrame, shards: int, n_groups: int, total: int) -> tuple[int, list[int]]:
    """(capacity, bytes before the end of each shard) for ``groups`` (nth, end): ordinal and bytes up to its end."""
    known = np.array([[0, 0], [n_groups, total]], np.int64)
    while True:
        nth, ends = known.T
        whole = np.append(np.diff(nth) == 1, True)  # no unsampled group end follows

        def surely(limit: int) -> int:
            return int(ends[np.searchsorted(ends, limit, "right") - 1])

        def at_best(limit: int) -> int:
            k = np.searchsorted(ends, limit, "right") - 1
            return int(ends[k]) if whole[k] else limit

        high = smallest(0, total, lambda c: fill(c, shards, surely)[-1] >= total)
        low = smallest(0, high, lambda c: fill(c, shards, at_best)[-1] >= total)
        if low == high:
            return high, fill(high, shards, surely)
        spans = []
        for first, last in zip(fill(low, shards, surely), fill(high, shards, at_best)):
            a, b = np.searchsorted(ends, first, "right") - 1, min(np.searchsorted(ends, last, "left"), len(ends) - 1)
            if nth[b] - nth[a] > 1:
                # At most half the widest gap, so every step finds ends that are not known yet.
                step = min(int(np.diff(nth[a:b + 1]).max()) // 2, int(nth[b] - nth[a]) * shards // ENDS_PER_STEP)
                spans.append((int(nth[a]), int(nth[b]), max(1, step)))
        inside = reduce(or_, [(F.col("nth") > a) & (F.col("nth") < b) & ((F.col("nth") - a) % step == 0)
                              for a, b, step in set(spans)])
        more = groups.where(inside).select("nth", "end").toPandas().to_numpy(np.int64)
        known = np.unique(np.concatenate([known, more.reshape(-1, 2)]), axis=0)


def deal_by_bytes(docs: DataFrame, shards: int = 16) -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot) of each row of ``docs`` (doc_id, text).

    ``size`` is the text's UTF-8 bytes plus 1. NULL and empty texts count as equal. ``slot`` numbers a shard's
    rows from 0. Repeated rows are kept; a shard stays empty if fewer groups than shards exist or one
    group outweighs an equal share.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    sized = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), (F.octet_length(text) + 1).cast("bigint").alias("size"),
        F.crc32(text).alias("text_crc32"), F.md5(text).alias("digest"), F.lit(1).cast("bigint").alias("row"))
    groups = sized.groupBy("digest").agg(
        F.min("doc_id").alias("first_id"), F.sum("size").alias("bytes"), F.lit(1).cast("bigint").alias("group"), F.sum("row").alias("rows"))
    ordered, totals = with_sums_before(groups, ["first_id", "digest"], ["bytes", "group", "rows"])
    ends = ordered.select((F.col("group_before") + 1).alias("nth"), (F.col("bytes_before") + F.col("bytes")).alias("end"),
                          (F.col("rows_before") + F.col("rows")).alias("row_end"))
    _, cuts = minimax_cuts(ends, shards, totals["group"], totals["bytes"])
    row_ends = {0: 0} | {r.end: r.row_end for r in ends.where(F.col("end").isin(cuts)).collect()}
    firsts = [0, *[row_ends[c] for c in cuts[:-1]]]
    placed, _ = with_sums_before(
        sized.join(groups.select("digest", "first_id"), "digest"), ["first_id", "digest", "doc_id"], ["row"])
    shard = reduce(lambda a, b: a + b, [(F.col("row_before") >= f).cast("int") for f in firsts[1:]], F.lit(0))
    first = F.element_at(F.array(*[F.lit(f).cast("bigint") for f in firsts]), F.col("shard") + 1)
    return placed.withColumn("shard", shard).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("row_before") - first).alias("slot"))


def shards_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deal all documents to 16 shards of near equal bytes."""
    return deal_by_bytes(read_table(spark, source_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
