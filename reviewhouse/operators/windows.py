"""Surrogate keys and ranked outputs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewhouse.session import checkpoint_root


_ROW_BITS = 33  # monotonically_increasing_id keeps the row number within a partition in its low 33 bits


def assign_surrogate_keys(df: DataFrame, key_name: str, order_by: list[str | Column]) -> DataFrame:
    """Number the rows 1..N by ``order_by`` (names: ascending, NULLs last), as a 64-bit key in front.

    Keys follow the members' natural order, so they are dense and reproducible, and no single task
    has to see every row: the rows are range-partitioned and sorted, each partition numbers its
    own rows, and a running sum of the partition sizes (one row per partition) gives each
    partition's offset. The numbered rows are checkpointed first so that both uses of them see
    the same partitioning.
    """
    order = [F.asc_nulls_last(c) if isinstance(c, str) else c for c in order_by]
    checkpoint_root(df.sparkSession)
    ranged = (df.repartitionByRange(*order).sortWithinPartitions(*order)
              .withColumn("_id", F.monotonically_increasing_id()).checkpoint())
    part = F.shiftright(F.col("_id"), _ROW_BITS)
    sizes = ranged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_offset"))
    keyed = ranged.withColumn("_part", part).join(F.broadcast(offsets), "_part")
    row_in_part = F.col("_id").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    return keyed.select((F.col("_offset") + row_in_part + 1).cast("long").alias(key_name), *df.columns)


def top_n_per_group(df: DataFrame, partition_by: list[str], order_by: list[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..n within each group by ``order_by`` (a top-k report)."""
    window = Window.partitionBy(*partition_by).orderBy(*order_by)
    return df.withColumn(rank_col, F.row_number().over(window)).where(F.col(rank_col) <= n)


def top_n(df: DataFrame, order_by: list[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """The first n rows by ``order_by`` with their rank; sorting keeps only n rows per task."""
    window = Window.orderBy(*order_by)
    return df.orderBy(*order_by).limit(n).withColumn(rank_col, F.row_number().over(window))
