"""Joins against small reference tables and dimensions.

A side is broadcast only after its size is checked; otherwise the join is left to the planner,
where adaptive execution can still switch to a broadcast once the real shuffle size is known.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of rows we broadcast after an explicit check.
BROADCAST_ROW_LIMIT = 1_000_000


def has_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has no more than ``max_rows`` rows (reads at most ``max_rows + 1``)."""
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df`` unchanged.

    Meant for stored tables and small reference files, where the check is cheap.
    """
    return F.broadcast(df) if has_at_most(df, max_rows) else df


def enrich_region(logs: DataFrame, regions: DataFrame, location_col: str = "location") -> DataFrame:
    """Left-join each row's location to the full state name of the region table.

    Locations are deduplicated on both sides first, so the join touches each distinct location once.
    An unknown or NULL location keeps a NULL region; a state listed under two regions yields two rows.
    """
    region_pairs = regions.select(F.col("state").alias(location_col), "region").distinct()
    return logs.join(broadcast_if_small(region_pairs), location_col, "left")


def join_reviews_logs(reviews: DataFrame, logs: DataFrame, key: str = "review_id") -> DataFrame:
    """Inner equi-join on the review id: NULL ids and orphans drop out, repeats multiply."""
    return reviews.join(logs, key, "inner")


def guarded_lookup(df: DataFrame, dim: DataFrame, attr: str, key: str, checked_broadcast: bool = False) -> DataFrame:
    """Attach ``key`` to ``df`` by equality on ``attr``; fail if a looked-up attribute has two keys.

    The dimension is reduced to one row per attribute (smallest key and number of matches) and the
    guard is evaluated above the join, so only attributes that rows actually look up can fail, as
    with a scalar subquery returning more than one row. NULL attributes never match and get a NULL key.
    """
    table = dim.where(F.col(attr).isNotNull()).groupBy(attr).agg(
        F.min(key).alias("_key"), F.count(F.lit(1)).alias("_matches"))
    # The grouped table has at most as many rows as the dimension, so checking the (stored)
    # dimension bounds it without computing the grouping twice.
    if checked_broadcast and has_at_most(dim, BROADCAST_ROW_LIMIT):
        table = F.broadcast(table)
    joined = df.join(table, attr, "left")
    guarded = F.when(
        F.col("_matches") > 1,
        F.raise_error(F.concat(F.lit(f"{attr} '"), F.col(attr).cast("string"), F.lit(f"' matches more than one {key}"))),
    ).otherwise(F.col("_key"))
    return joined.withColumn(key, guarded).drop("_key", "_matches")


def lookup_dimension_keys(df: DataFrame, lookups: list[tuple[DataFrame, str, str]], checked_broadcast: bool = False) -> DataFrame:
    """Replace attributes by surrogate keys through equality lookups.

    ``lookups`` holds (dimension, attribute column, key column) triples; see :func:`guarded_lookup`.
    """
    out = df
    for dim, attr, key in lookups:
        out = guarded_lookup(out, dim, attr, key, checked_broadcast)
    return out


def null_safe_join(left: DataFrame, right: DataFrame, cols: list[str], how: str) -> DataFrame:
    """Join on ``cols`` with NULL equal to NULL; the right side's key columns come back as ``_r_<col>``.

    Renaming the right keys gives them fresh identities, so the join stays unambiguous even when
    both sides descend from the same table. ``<=>`` keys still plan as hash or sort-merge joins.
    """
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") if c in cols else F.col(c) for c in right.columns])
    cond = None
    for c in cols:
        part = left[c].eqNullSafe(renamed[f"_r_{c}"])
        cond = part if cond is None else cond & part
    return left.join(renamed, cond, how)
