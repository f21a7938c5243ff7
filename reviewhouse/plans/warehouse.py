"""The warehouse: five dimensions with dense surrogate keys and the movie and customer facts.

Dimensions hold the distinct members of a log attribute (NULL included) numbered 1..N in the
members' natural order, NULL last. The movie fact counts review/log pairs per combination of
dimension keys; the customer fact sums spend per customer and calendar month.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewhouse.functions.audit import add_row_uuid
from reviewhouse.functions.dates import SEASON_YEAR, add_date_parts, season_expr
from reviewhouse.operators.aggregates import distinct_members, spend_measures
from reviewhouse.operators.joins import broadcast_if_small, enrich_region, guarded_lookup, lookup_dimension_keys
from reviewhouse.operators.windows import assign_surrogate_keys
from reviewhouse.plans.logs import REVIEW_LOGS_SQL, parse_review_logs
from reviewhouse.plans.reviews import POSITIVE_REVIEW_SQL_EXPR, classify_reviews
from reviewhouse.session import checkpoint_root, side_by_side, stored_once
from reviewhouse.sources.files import read_landing, replace_table

DEFAULT_WAREHOUSE_DB = "reviews_dwh"
DEFAULT_RAW_DB = "reviews_raw"

FACT_ATTRIBUTES = ("log_date", "location", "device", "os", "browser")


class AmbiguousRegionError(RuntimeError):
    """A log location matches two region rows, so location keys would be ambiguous."""


# ---- dimensions ----------------------------------------------------------------------------


def dim_devices(review_logs: DataFrame) -> DataFrame:
    return assign_surrogate_keys(distinct_members(review_logs, ["device"]), "id_dim_devices", ["device"])


def dim_os(review_logs: DataFrame) -> DataFrame:
    return assign_surrogate_keys(distinct_members(review_logs, ["os"]), "id_dim_os", ["os"])


def dim_browser(review_logs: DataFrame) -> DataFrame:
    return assign_surrogate_keys(distinct_members(review_logs, ["browser"]), "id_dim_browser", ["browser"])


def dim_location(review_logs: DataFrame, regions: DataFrame) -> DataFrame:
    """Distinct (location, region) pairs: each distinct log location joined to the state table."""
    locations = distinct_members(review_logs, ["location"])
    pairs = enrich_region(locations, regions).select("location", "region").distinct()
    return assign_surrogate_keys(pairs, "id_dim_location", ["location", "region"])


def dim_date(review_logs: DataFrame, season_year: int | None = SEASON_YEAR) -> DataFrame:
    """Observed log dates with day, month, year and season (of ``season_year``, or own year if None)."""
    dates = add_date_parts(distinct_members(review_logs, ["log_date"]), "log_date")
    dates = dates.withColumn("season", season_expr(F.col("log_date"), season_year))
    return assign_surrogate_keys(dates, "id_dim_date", ["log_date"])


def location_region_history(review_logs: DataFrame, changes: DataFrame) -> DataFrame:
    """Every region each logged location has had, with the first and last day it held (NULL where open).

    ``changes`` has change_id, state, region and valid_from. A location starts without a region; each
    change to another region closes the version before it. Of several changes on a day the one with the
    greatest change_id counts. A change without a date is ignored. Every date falls in one version of a location.
    """
    locations = distinct_members(review_logs, ["location"])
    daily = (
        changes.where(F.col("state").isNotNull() & F.col("valid_from").isNotNull())
        .groupBy(F.col("state").alias("location"), F.col("valid_from").cast("date").alias("valid_from"))
        .agg(F.max(F.struct("change_id", "region"))["region"].alias("region"))
    )
    start = locations.select("location", F.lit(None).cast("date").alias("valid_from"), F.lit(None).cast("string").alias("region"))
    in_order = Window.partitionBy("location").orderBy(F.asc_nulls_first("valid_from"))
    versions = (
        start.unionByName(daily.join(locations, "location", "left_semi"))
        .withColumn("before", F.lag("region").over(in_order))
        .where(F.col("valid_from").isNull() | ~F.col("region").eqNullSafe(F.col("before")))
        .select("location", "region", "valid_from", F.date_sub(F.lead("valid_from").over(in_order), 1).alias("valid_to"))
    )
    return assign_surrogate_keys(versions, "id_location_region", [F.asc_nulls_last("location"), F.asc_nulls_first("valid_from")])


def dimension_builders(review_logs: DataFrame, regions: DataFrame) -> dict[str, Callable[[], DataFrame]]:
    """A function for each dimension; they don't depend on each other and may run side by side."""
    return {
        "dim_devices": lambda: dim_devices(review_logs),
        "dim_os": lambda: dim_os(review_logs),
        "dim_location": lambda: dim_location(review_logs, regions),
        "dim_browser": lambda: dim_browser(review_logs),
        "dim_date": lambda: dim_date(review_logs),
    }


def build_dimensions(review_logs: DataFrame, regions: DataFrame) -> dict[str, DataFrame]:
    return {name: build() for name, build in dimension_builders(review_logs, regions).items()}


# ---- facts ---------------------------------------------------------------------------------


def review_log_pairs(reviews: DataFrame, review_logs: DataFrame, attributes=FACT_ATTRIBUTES) -> DataFrame:
    """Measures of all review/log pairs with equal non-NULL review id, per log attribute combination.

    Both sides are collapsed before the join: reviews to (positive count, row count) per id and
    logs to a row count per (id, attributes). Each pair group then contributes
    log_rows x positives to the score and log_rows x review_rows to the count, exactly as the
    row-level join would, but a hot review id or repeated rows no longer multiply rows.
    """
    per_review = (
        reviews.where(F.col("review_id").isNotNull()).groupBy("review_id")
        .agg(F.sum("positive_review").cast("long").alias("positives"), F.count(F.lit(1)).alias("review_rows"))
    )
    per_log = (
        review_logs.where(F.col("review_id").isNotNull()).groupBy("review_id", *attributes)
        .agg(F.count(F.lit(1)).alias("log_rows"))
    )
    return (
        per_log.join(per_review, "review_id")
        .groupBy(*attributes)
        .agg(
            F.sum(F.col("log_rows") * F.col("positives")).alias("review_score"),
            F.sum(F.col("log_rows") * F.col("review_rows")).alias("review_count"),
        )
    )


def fact_movie_analytics(reviews: DataFrame, review_logs: DataFrame, dims: dict[str, DataFrame],
                         checked_broadcast: bool = False) -> DataFrame:
    """Review score and count per combination of the five dimension keys, with a random row id."""
    return keyed_movie_fact(review_log_pairs(reviews, review_logs), dims, checked_broadcast)


def keyed_movie_fact(combos: DataFrame, dims: dict[str, DataFrame], checked_broadcast: bool = False) -> DataFrame:
    """The movie fact from the measures of :func:`review_log_pairs`, whose attributes may be split over several rows."""
    lookups = [
        ("dim_date", "log_date", "id_dim_date"),
        ("dim_location", "location", "id_dim_location"),
        ("dim_devices", "device", "id_dim_devices"),
        ("dim_os", "os", "id_dim_os"),
        ("dim_browser", "browser", "id_dim_browser"),
    ]
    keyed = lookup_dimension_keys(combos, [(dims[d], attr, key) for d, attr, key in lookups], checked_broadcast)
    keys = [key for _, _, key in lookups]
    fact = keyed.groupBy(*keys).agg(
        F.sum("review_score").cast("long").alias("review_score"),
        F.sum("review_count").cast("long").alias("review_count"),
    )
    fact = add_row_uuid(fact, "id_fact_movie_analytics")
    return fact.select("id_fact_movie_analytics", *keys, "review_score", "review_count")


def fact_movie_region_history(reviews: DataFrame, review_logs: DataFrame, dims: dict[str, DataFrame], history: DataFrame) -> DataFrame:
    """The movie fact with the location version of each log date (see :func:`location_region_history`) in place of the location.

    A later change of a region leaves the keys of earlier dates alone. A NULL location or date has no version.
    """
    combos = review_log_pairs(reviews, review_logs)
    versions = broadcast_if_small(history.where("location is not null").select(
        F.col("location").alias("_location"), "id_location_region", "valid_from", "valid_to"))
    valid = ((F.col("location") == F.col("_location")) & F.col("log_date").isNotNull()
             & (F.col("valid_from").isNull() | (F.col("log_date") >= F.col("valid_from")))
             & (F.col("valid_to").isNull() | (F.col("log_date") <= F.col("valid_to"))))
    keyed = lookup_dimension_keys(combos.join(versions, valid, "left"), [
        (dims["dim_date"], "log_date", "id_dim_date"), (dims["dim_devices"], "device", "id_dim_devices"),
        (dims["dim_os"], "os", "id_dim_os"), (dims["dim_browser"], "browser", "id_dim_browser")], checked_broadcast=True)
    return keyed.groupBy("id_dim_date", "id_location_region", "id_dim_devices", "id_dim_os", "id_dim_browser").agg(
        F.sum("review_score").cast("long").alias("review_score"), F.sum("review_count").cast("long").alias("review_count"))


def fact_customer_analytics(purchases: DataFrame) -> DataFrame:
    """Exact decimal spend per customer and calendar month of the zone-less invoice time."""
    keyed = purchases.select(
        F.col("customer_id").cast("long").alias("customer_id"),
        F.month("invoice_date").cast("long").alias("month"),
        F.year("invoice_date").cast("long").alias("year"),
        "quantity", "unit_price",
    )
    return spend_measures(keyed, ["customer_id", "month", "year"])


# ---- checks and star queries ---------------------------------------------------------------


def ambiguous_region_states(regions: DataFrame) -> DataFrame:
    """States listed under two or more distinct regions (NULL counting as a region)."""
    return regions.groupBy("state").agg(
        (F.count_distinct("region") + F.max(F.when(F.col("region").isNull(), 1).otherwise(0))).cast("long").alias("regions")
    ).where(F.col("regions") >= 2)


def assert_unambiguous_locations(dim_loc: DataFrame) -> None:
    """Fail when a non-NULL location has two rows in the location dimension."""
    dup = dim_loc.where(F.col("location").isNotNull()).groupBy("location").count().where(F.col("count") > 1)
    bad = dup.limit(5).collect()
    if bad:
        names = ", ".join(repr(r["location"]) for r in bad)
        raise AmbiguousRegionError(f"locations listed under more than one region: {names}")


def review_score_by_region_season(reviews: DataFrame, review_logs: DataFrame, regions: DataFrame) -> DataFrame:
    """Positive reviews and review count per census region and season over the review/log pairs."""
    combos = review_log_pairs(reviews, review_logs, attributes=("log_date", "location"))
    state_regions = regions.select(F.col("state").alias("location"), "region").distinct()
    keyed = guarded_lookup(combos, state_regions, "location", "region", checked_broadcast=True)
    out = keyed.groupBy("region", season_expr(F.col("log_date")).alias("season")).agg(
        F.sum("review_score").cast("long").alias("review_score"),
        F.sum("review_count").cast("long").alias("review_count"),
    )
    return out.withColumn("positive_share", F.col("review_score") / F.col("review_count"))


# ---- jobs over a folder of landing tables -------------------------------------------------


def _landing_logs(spark: SparkSession, source_dir: str) -> DataFrame:
    return parse_review_logs(read_landing(spark, source_dir, "log_reviews", spread=True))


def dim_devices_job(spark: SparkSession, source_dir: str, database: str = DEFAULT_WAREHOUSE_DB) -> DataFrame:
    return replace_table(dim_devices(_landing_logs(spark, source_dir)), database, "dim_devices")


def dim_os_job(spark: SparkSession, source_dir: str, database: str = DEFAULT_WAREHOUSE_DB) -> DataFrame:
    return replace_table(dim_os(_landing_logs(spark, source_dir)), database, "dim_os")


def dim_browser_job(spark: SparkSession, source_dir: str, database: str = DEFAULT_WAREHOUSE_DB) -> DataFrame:
    return replace_table(dim_browser(_landing_logs(spark, source_dir)), database, "dim_browser")


def dim_location_job(spark: SparkSession, source_dir: str, database: str = DEFAULT_WAREHOUSE_DB) -> DataFrame:
    dim = dim_location(_landing_logs(spark, source_dir), read_landing(spark, source_dir, "us_regions"))
    return replace_table(dim, database, "dim_location")


def dim_date_job(spark: SparkSession, source_dir: str, database: str = DEFAULT_WAREHOUSE_DB) -> DataFrame:
    return replace_table(dim_date(_landing_logs(spark, source_dir)), database, "dim_date")


def dim_date_own_year_seasons_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return dim_date(_landing_logs(spark, source_dir), season_year=None)


def location_region_history_job(spark: SparkSession, source_dir: str, database: str = DEFAULT_WAREHOUSE_DB) -> DataFrame:
    history = location_region_history(_landing_logs(spark, source_dir), read_landing(spark, source_dir, "region_changes"))
    return replace_table(history, database, "location_region_history")


def fact_movie_analytics_job(spark: SparkSession, source_dir: str, database: str = DEFAULT_WAREHOUSE_DB,
                             as_of: dt.datetime | None = None) -> DataFrame:
    """Build the five dimensions, store them, then build and store the movie fact against them.

    The parsed logs feed six outputs, so they are stored once and read back by each.
    """
    regions = read_landing(spark, source_dir, "us_regions")
    checkpoint_root(spark)
    with stored_once(_landing_logs(spark, source_dir), "review-logs") as review_logs:
        dims = side_by_side(spark, {name: lambda name=name, build=build: replace_table(build(), database, name)
                                    for name, build in dimension_builders(review_logs, regions).items()})
        reviews = classify_reviews(read_landing(spark, source_dir, "movie_review"), as_of=as_of)
        fact = fact_movie_analytics(reviews, review_logs, dims, checked_broadcast=True)
        return replace_table(fact, database, "fact_movie_analytics")


def fact_movie_region_history_job(spark: SparkSession, source_dir: str, database: str = DEFAULT_WAREHOUSE_DB) -> DataFrame:
    """Build and store the location versions and the dimensions, then the movie fact keyed by them."""
    regions, changes = read_landing(spark, source_dir, "us_regions"), read_landing(spark, source_dir, "region_changes")
    checkpoint_root(spark)
    with stored_once(_landing_logs(spark, source_dir), "review-logs") as review_logs:
        builders = dimension_builders(review_logs, regions)
        del builders["dim_location"]
        builders["location_region_history"] = lambda: location_region_history(review_logs, changes)
        dims = side_by_side(spark, {name: lambda name=name, build=build: replace_table(build(), database, f"{name}_versioned")
                                    for name, build in builders.items()})
        reviews = classify_reviews(read_landing(spark, source_dir, "movie_review"))
        fact = fact_movie_region_history(reviews, review_logs, dims, dims["location_region_history"])
        return replace_table(fact, database, "fact_movie_region_history")


def fact_customer_analytics_job(spark: SparkSession, source_dir: str, database: str = DEFAULT_WAREHOUSE_DB) -> DataFrame:
    fact = fact_customer_analytics(read_landing(spark, source_dir, "user_purchase"))
    return replace_table(fact, database, "fact_customer_analytics")


def ambiguous_region_states_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return ambiguous_region_states(read_landing(spark, source_dir, "us_regions"))


def review_score_by_region_season_job(spark: SparkSession, source_dir: str) -> DataFrame:
    reviews = classify_reviews(read_landing(spark, source_dir, "movie_review"))
    return review_score_by_region_season(reviews, _landing_logs(spark, source_dir), read_landing(spark, source_dir, "us_regions"))


# ---- the same results as DuckDB SQL (checked by the tests) ---------------------------------

FACT_CUSTOMER_ANALYTICS_SQL = """
SELECT CAST(customer_id AS BIGINT) AS customer_id,
       CAST(month(invoice_date) AS BIGINT) AS month,
       CAST(year(invoice_date) AS BIGINT) AS year,
       CAST(SUM(CAST(quantity AS DECIMAL(10,0)) * unit_price) AS DECIMAL(29,3)) AS amount_spent
FROM user_purchase
GROUP BY 1, 2, 3
"""

AMBIGUOUS_REGION_STATES_SQL = """
SELECT state, CAST(COUNT(DISTINCT region) + MAX(CASE WHEN region IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS regions
FROM us_regions
GROUP BY state
HAVING COUNT(DISTINCT region) + MAX(CASE WHEN region IS NULL THEN 1 ELSE 0 END) >= 2
"""

_SEASON_SQL = """CASE WHEN {d} BETWEEN make_date({y}, 3, 21) AND make_date({y}, 6, 21) THEN 'spring'
            WHEN {d} BETWEEN make_date({y}, 6, 22) AND make_date({y}, 9, 23) THEN 'summer'
            WHEN {d} BETWEEN make_date({y}, 9, 24) AND make_date({y}, 12, 21) THEN 'autumn' ELSE 'winter' END"""

DIM_DEVICES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY device ASC NULLS LAST) AS BIGINT) AS id_dim_devices, device
FROM (SELECT DISTINCT device FROM ({REVIEW_LOGS_SQL}) rl) m
"""

DIM_OS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY os ASC NULLS LAST) AS BIGINT) AS id_dim_os, os
FROM (SELECT DISTINCT os FROM ({REVIEW_LOGS_SQL}) rl) m
"""

DIM_BROWSER_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY browser ASC NULLS LAST) AS BIGINT) AS id_dim_browser, browser
FROM (SELECT DISTINCT browser FROM ({REVIEW_LOGS_SQL}) rl) m
"""

DIM_LOCATION_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY location ASC NULLS LAST, region ASC NULLS LAST) AS BIGINT) AS id_dim_location,
       location, region
FROM (SELECT DISTINCT rl.location, r.region FROM ({REVIEW_LOGS_SQL}) rl LEFT JOIN us_regions r ON rl.location = r.state) m
"""

DIM_DATE_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY log_date ASC NULLS LAST) AS BIGINT) AS id_dim_date, log_date,
       CAST(day(log_date) AS BIGINT) AS day, CAST(month(log_date) AS BIGINT) AS month, CAST(year(log_date) AS BIGINT) AS year,
       {_SEASON_SQL.format(d='log_date', y='2021')} AS season
FROM (SELECT DISTINCT log_date FROM ({REVIEW_LOGS_SQL}) rl) m
"""

DIM_DATE_OWN_YEAR_SEASONS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY log_date ASC NULLS LAST) AS BIGINT) AS id_dim_date, log_date,
       CAST(day(log_date) AS BIGINT) AS day, CAST(month(log_date) AS BIGINT) AS month, CAST(year(log_date) AS BIGINT) AS year,
       {_SEASON_SQL.format(d='log_date', y='CAST(year(log_date) AS INTEGER)')} AS season
FROM (SELECT DISTINCT log_date FROM ({REVIEW_LOGS_SQL}) rl) m
"""

REVIEW_SCORE_BY_REGION_SEASON_SQL = f"""
WITH rv AS (SELECT id_review AS review_id, COALESCE({POSITIVE_REVIEW_SQL_EXPR}, 0) AS pos FROM movie_review),
sr AS (SELECT DISTINCT state, region FROM us_regions),
p AS (
  SELECT sr.region, {_SEASON_SQL.format(d='rl.log_date', y='2021')} AS season, rv.pos
  FROM ({REVIEW_LOGS_SQL}) rl JOIN rv ON rl.review_id = rv.review_id LEFT JOIN sr ON rl.location = sr.state)
SELECT region, season, CAST(SUM(pos) AS BIGINT) AS review_score, CAST(COUNT(*) AS BIGINT) AS review_count,
       CAST(SUM(pos) AS DOUBLE) / COUNT(*) AS positive_share
FROM p GROUP BY region, season
"""

# The movie fact without its random row id.
FACT_MOVIE_ANALYTICS_MEASURES_SQL = f"""
WITH rl AS ({REVIEW_LOGS_SQL}),
rv AS (SELECT id_review AS review_id, COALESCE({POSITIVE_REVIEW_SQL_EXPR}, 0) AS pos FROM movie_review),
dd AS ({DIM_DATE_SQL}), dl AS ({DIM_LOCATION_SQL}), dv AS ({DIM_DEVICES_SQL}), dos AS ({DIM_OS_SQL}), db AS ({DIM_BROWSER_SQL})
SELECT dd.id_dim_date, dl.id_dim_location, dv.id_dim_devices, dos.id_dim_os, db.id_dim_browser,
       CAST(SUM(rv.pos) AS BIGINT) AS review_score, CAST(COUNT(*) AS BIGINT) AS review_count
FROM rl JOIN rv ON rl.review_id = rv.review_id
LEFT JOIN dd ON rl.log_date = dd.log_date
LEFT JOIN dl ON rl.location = dl.location
LEFT JOIN dv ON rl.device = dv.device
LEFT JOIN dos ON rl.os = dos.os
LEFT JOIN db ON rl.browser = db.browser
GROUP BY 1, 2, 3, 4, 5
"""

LOCATION_REGION_HISTORY_SQL = f"""
WITH l AS (SELECT DISTINCT location FROM ({REVIEW_LOGS_SQL}) x),
c AS (SELECT state AS location, valid_from, region FROM region_changes WHERE valid_from IS NOT NULL
      QUALIFY ROW_NUMBER() OVER (PARTITION BY state, valid_from ORDER BY change_id DESC) = 1),
e AS (SELECT location, CAST(NULL AS DATE) AS valid_from, CAST(NULL AS VARCHAR) AS region FROM l
      UNION ALL SELECT c.location, c.valid_from, c.region FROM c JOIN l ON c.location = l.location),
v AS (SELECT location, region, valid_from FROM e
      QUALIFY valid_from IS NULL
           OR region IS DISTINCT FROM LAG(region) OVER (PARTITION BY location ORDER BY valid_from NULLS FIRST))
SELECT CAST(ROW_NUMBER() OVER (ORDER BY location NULLS LAST, valid_from NULLS FIRST) AS BIGINT) AS id_location_region,
       location, region, valid_from,
       CAST(LEAD(valid_from) OVER (PARTITION BY location ORDER BY valid_from NULLS FIRST) - 1 AS DATE) AS valid_to
FROM v
"""

FACT_MOVIE_REGION_HISTORY_SQL = f"""
WITH rl AS ({REVIEW_LOGS_SQL}),
rv AS (SELECT id_review AS review_id, COALESCE({POSITIVE_REVIEW_SQL_EXPR}, 0) AS pos FROM movie_review),
dd AS ({DIM_DATE_SQL}), dl AS ({LOCATION_REGION_HISTORY_SQL}), dv AS ({DIM_DEVICES_SQL}), dos AS ({DIM_OS_SQL}), db AS ({DIM_BROWSER_SQL})
SELECT dd.id_dim_date, dl.id_location_region, dv.id_dim_devices, dos.id_dim_os, db.id_dim_browser,
       CAST(SUM(rv.pos) AS BIGINT) AS review_score, CAST(COUNT(*) AS BIGINT) AS review_count
FROM rl JOIN rv ON rl.review_id = rv.review_id
LEFT JOIN dd ON rl.log_date = dd.log_date
LEFT JOIN dl ON rl.location = dl.location AND rl.log_date >= COALESCE(dl.valid_from, DATE '0001-01-01')
            AND rl.log_date <= COALESCE(dl.valid_to, DATE '9999-12-31')
LEFT JOIN dv ON rl.device = dv.device
LEFT JOIN dos ON rl.os = dos.os
LEFT JOIN db ON rl.browser = db.browser
GROUP BY 1, 2, 3, 4, 5
"""
