"""Heavy hitters in bounded memory: per-partition Misra-Gries summaries merged by Spark.

Each task keeps at most ``capacity`` counters. Arrow batches of items are counted exactly
(vectorised) and merged into the summary; whenever it exceeds its capacity, the (capacity+1)-th
largest counter is subtracted from all counters and non-positive ones are dropped. A summary of
n items undercounts any item by at most n / (capacity + 1), and summing the summaries of all
partitions keeps that bound for the whole input, so estimates are within N / (capacity + 1) of
the truth. Only the small summaries are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def misra_gries_partitions(capacity: int):
    """mapInPandas function: one (item, count) summary of at most ``capacity`` rows per partition.

    The function is self-contained so it ships to executors by value.
    """
    def summarize(batches):
        import pandas as pd

        summary = pd.Series(dtype="int64")
        for batch in batches:
            counts = batch["item"].value_counts(dropna=True).astype("int64")
            summary = summary.add(counts, fill_value=0).astype("int64")
            if len(summary) > capacity:
                cut = summary.nlargest(capacity + 1).iloc[-1]
                summary = summary - cut
                summary = summary[summary > 0]
        yield pd.DataFrame({"item": summary.index.astype(str), "est": summary.values.astype("int64")})

    return summarize


def heavy_hitters(items: DataFrame, col: str, capacity: int = 4000) -> DataFrame:
    """Estimated counts (never above the truth) of the frequent values of ``col``.

    Every value whose count exceeds N / (capacity + 1) appears in the result.
    """
    prepared = items.select(F.col(col).cast("string").alias("item")).where(F.col("item").isNotNull())
    summaries = prepared.mapInPandas(misra_gries_partitions(capacity), "item string, est long")
    return summaries.groupBy("item").agg(F.sum("est").alias("est"))
