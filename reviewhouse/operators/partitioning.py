"""Partitioning helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread_for_cpu(df: DataFrame) -> DataFrame:
    """Spread CPU-heavy per-row work (XML parsing, long texts) over every core.

    When the input arrives in fewer partitions than the cluster has cores (a few large files, one
    row group each), a round-robin repartition lets every core take a share. Inputs that already
    have enough partitions, as any large table does, are returned unchanged and pay no shuffle.
    """
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        partitions = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without RDD access (Spark Connect) keep the input partitioning.
        return df
    return df.repartition(cores) if partitions < cores else df
