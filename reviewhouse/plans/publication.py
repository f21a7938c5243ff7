"""Review activity for readers outside the company, in groups that are too large to point at anybody."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewhouse.operators.joins import broadcast_if_small, null_safe_join
from reviewhouse.plans.logs import FLATTEN_LOG_ENTRIES_SQL, flatten_log_entries
from reviewhouse.session import checkpoint_root
from reviewhouse.sources.files import read_landing

GROUP = ["month", "place", "device", "os"]


def one_region_per_state(regions: DataFrame) -> DataFrame:
    """(state, region), with a NULL region for a state whose rows differ."""
    same = (F.min("region") == F.max("region")) & (F.count("region") == F.count(F.lit(1)))
    return regions.groupBy("state").agg(F.when(same, F.min("region")).alias("region"))


def anonymous_activity_release(reviews: DataFrame, logs: DataFrame, regions: DataFrame, min_customers: int = 5) -> DataFrame:
    """Log entries and customers per month, place, device and os, each row with at least ``min_customers`` customers.

    Places are locations first. What is left in smaller groups is grouped again by region, then without a place, and what is
    still in a small group stays unpublished. So every entry is in one row at most, and no row can be subtracted from another.
    A NULL is a value like any other; entries whose review has no known customer don't count.
    """
    checkpoint_root(logs.sparkSession)
    wrote = reviews.where("id_review is not null and cid is not null").select(F.col("id_review").alias("review_id"), "cid").distinct()
    entries = (flatten_log_entries(logs).where("review_id is not null")
               .groupBy("review_id", F.trunc("log_date", "month").alias("month"), F.col("location").alias("place"), "device", "os")
               .agg(F.count(F.lit(1)).alias("entries")).checkpoint())
    # One row for each customer of a group, and one without a customer for its number of entries.
    people = entries.join(wrote, "review_id").select(*GROUP, "cid").distinct().withColumn("entries", F.lit(0).cast("bigint"))
    counts = entries.join(wrote, "review_id", "left_semi").groupBy(*GROUP).agg(F.sum("entries").alias("entries"))
    left = people.unionByName(counts.withColumn("cid", F.lit(None).cast("bigint")))
    region = broadcast_if_small(one_region_per_state(regions).withColumnRenamed("state", "place"))
    coarser = {"location": lambda df: df, "region": lambda df: df.join(region, "place", "left").drop("place").withColumnRenamed("region", "place"),
               "all": lambda df: df.withColumn("place", F.lit(None).cast("string"))}
    published = []
    for level, coarsen in coarser.items():
        left = coarsen(left).groupBy(*GROUP, "cid").agg(F.sum("entries").alias("entries")).checkpoint()
        groups = left.groupBy(*GROUP).agg(F.sum("entries").alias("entries"), F.count("cid").alias("customers")).checkpoint()
        published.append(groups.where(F.col("customers") >= min_customers).select(F.lit(level).alias("level"), *GROUP, "entries", "customers"))
        left = null_safe_join(left, groups.where(F.col("customers") < min_customers).select(*GROUP), GROUP, "left_semi")
    return reduce(DataFrame.unionAll, published)


def anonymous_activity_release_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return anonymous_activity_release(read_landing(spark, source_dir, "movie_review"), read_landing(spark, source_dir, "log_reviews", spread=True),
                                      read_landing(spark, source_dir, "us_regions"))


# ---- the same results as DuckDB SQL (checked by the tests) ---------------------------------


def _round_sql(entries: str, place: str) -> str:
    return f"""SELECT month, {place} AS place, device, os, CAST(COUNT(DISTINCT n) AS BIGINT) AS entries, CAST(COUNT(DISTINCT cid) AS BIGINT) AS customers
FROM {entries} x JOIN c ON x.review_id = c.id_review GROUP BY 1, 2, 3, 4 HAVING COUNT(DISTINCT cid) >= 5"""


def _left_sql(entries: str, groups: str, place: str) -> str:
    return f"""SELECT * FROM {entries} x WHERE NOT EXISTS (SELECT 1 FROM {groups} g WHERE g.month IS NOT DISTINCT FROM x.month
AND g.place IS NOT DISTINCT FROM x.{place} AND g.device IS NOT DISTINCT FROM x.device AND g.os IS NOT DISTINCT FROM x.os)"""


ANONYMOUS_ACTIVITY_RELEASE_SQL = f"""
WITH c AS (SELECT DISTINCT id_review, cid FROM movie_review WHERE cid IS NOT NULL),
r AS (SELECT state, CASE WHEN COUNT(DISTINCT region) = 1 AND COUNT(region) = COUNT(*) THEN MIN(region) END AS region FROM us_regions GROUP BY state),
e1 AS MATERIALIZED (SELECT ROW_NUMBER() OVER () AS n, e.review_id, CAST(date_trunc('month', e.log_date) AS DATE) AS month, e.location, r.region, e.device, e.os
                    FROM ({FLATTEN_LOG_ENTRIES_SQL}) e LEFT JOIN r ON r.state = e.location),
g1 AS MATERIALIZED ({_round_sql('e1', 'location')}),
e2 AS MATERIALIZED ({_left_sql('e1', 'g1', 'location')}),
g2 AS MATERIALIZED ({_round_sql('e2', 'region')}),
e3 AS ({_left_sql('e2', 'g2', 'region')}),
g3 AS ({_round_sql('e3', 'CAST(NULL AS VARCHAR)')})
SELECT 'location' AS level, * FROM g1 UNION ALL SELECT 'region', * FROM g2 UNION ALL SELECT 'all', * FROM g3
"""
