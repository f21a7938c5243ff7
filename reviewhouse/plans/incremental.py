"""Incremental maintenance: merging a new day's logs into the dimensions and the movie fact, and a
new purchase file into the customer fact, without rebuilding what did not change.

Dimension keys of known members never move; new members get max+1, max+2, ... in the dimension's
own order. The movie fact is merged on its five keys (NULL keys match NULL keys): measures of the
new review/log pairs are added to existing rows, which keep their row ids, and new combinations
get fresh ids. The customer fact adds the spend of the new purchase lines to the groups they
touch and leaves every other group as it was.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewhouse.functions.dates import add_date_parts, ntz_literal, season_expr
from reviewhouse.operators.aggregates import distinct_members
from reviewhouse.operators.joins import enrich_region, lookup_dimension_keys, null_safe_join
from reviewhouse.operators.windows import assign_surrogate_keys
from reviewhouse.plans.logs import parse_review_logs, review_logs_sql
from reviewhouse.plans.reviews import classify_reviews
from reviewhouse.plans.warehouse import (
    DEFAULT_RAW_DB,
    DEFAULT_WAREHOUSE_DB,
    build_dimensions,
    fact_customer_analytics,
    fact_movie_analytics,
    review_log_pairs,
)
from reviewhouse.session import stored_once
from reviewhouse.sources.files import (
    append_to_table,
    read_landing,
    replace_partitioned_table,
    replace_partitions,
    replace_table,
)
from reviewhouse.sources.purchases import IMPORT_PURCHASES_QUARANTINE_SQL, import_purchases_quarantine, purchase_import_rejects

# Dimension table -> (short name, key column, member columns in key order).
DIMENSIONS = {
    "dim_devices": ("devices", "id_dim_devices", ["device"]),
    "dim_os": ("os", "id_dim_os", ["os"]),
    "dim_location": ("location", "id_dim_location", ["location", "region"]),
    "dim_browser": ("browser", "id_dim_browser", ["browser"]),
    "dim_date": ("date", "id_dim_date", ["log_date"]),
}
FACT_KEYS = ["id_dim_date", "id_dim_location", "id_dim_devices", "id_dim_os", "id_dim_browser"]
# Consecutive date keys stored together in one partition of the incrementally merged movie fact.
DATE_KEYS_PER_PARTITION = 32
# Landing time that splits the logs into the earlier load and the new day in the registered jobs.
DEFAULT_CUTOFF = dt.datetime(2022, 6, 1)


def anti_join_null_safe(left: DataFrame, right: DataFrame, cols: list[str]) -> DataFrame:
    """Rows of ``left`` with no row of ``right`` equal on ``cols`` (NULL equal to NULL)."""
    return null_safe_join(left, right.select(*cols), cols, "left_anti")


def new_members(existing: DataFrame, candidates: DataFrame, key: str, members: list[str]) -> DataFrame:
    """Candidates not yet among the existing rows, keyed max+1.. in member order, NULL last."""
    current = existing.select(key, *members)
    new = anti_join_null_safe(candidates.select(*members).distinct(), current.select(*members), members)
    top = current.agg(F.coalesce(F.max(key), F.lit(0)).cast("long")).first()[0]
    return assign_surrogate_keys(new, key, members).withColumn(key, F.col(key) + F.lit(top))


def append_members(existing: DataFrame, candidates: DataFrame, key: str, members: list[str]) -> DataFrame:
    """The existing rows unchanged and after them :func:`new_members`."""
    return existing.select(key, *members).unionByName(new_members(existing, candidates, key, members))


def candidate_members(review_logs: DataFrame, regions: DataFrame) -> dict[str, DataFrame]:
    """Distinct members of each dimension found in ``review_logs``."""
    locations = distinct_members(review_logs, ["location"])
    return {
        "dim_devices": distinct_members(review_logs, ["device"]),
        "dim_os": distinct_members(review_logs, ["os"]),
        "dim_location": enrich_region(locations, regions).select("location", "region").distinct(),
        "dim_browser": distinct_members(review_logs, ["browser"]),
        "dim_date": distinct_members(review_logs, ["log_date"]),
    }


def merge_dimensions(dims: dict[str, DataFrame], new_logs: DataFrame, regions: DataFrame) -> dict[str, DataFrame]:
    """Dimensions with the members of ``new_logs`` appended; date rows get their parts and season."""
    merged = {}
    for name, candidates in candidate_members(new_logs, regions).items():
        _, key, members = DIMENSIONS[name]
        merged[name] = append_members(dims[name], candidates, key, members)
    dated = add_date_parts(merged["dim_date"], "log_date")
    merged["dim_date"] = dated.withColumn("season", season_expr(F.col("log_date")))
    return merged


def dimension_members_report(dims: dict[str, DataFrame]) -> DataFrame:
    """All dimensions in one long table: (dimension, id, member, region)."""
    parts = []
    for name, (short, key, members) in DIMENSIONS.items():
        d = dims[name]
        member = F.date_format("log_date", "yyyy-MM-dd") if name == "dim_date" else F.col(members[0])
        region = F.col("region") if name == "dim_location" else F.lit(None).cast("string")
        parts.append(d.select(F.lit(short).alias("dimension"), F.col(key).cast("long").alias("id"),
                              member.alias("member"), region.alias("region")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def movie_fact_delta(reviews: DataFrame, new_logs: DataFrame, merged_dims: dict[str, DataFrame]) -> DataFrame:
    """Measures of the new logs' review/log pairs per combination of (merged) dimension keys."""
    combos = review_log_pairs(reviews, new_logs)
    lookups = [("dim_date", "log_date", "id_dim_date"), ("dim_location", "location", "id_dim_location"),
               ("dim_devices", "device", "id_dim_devices"), ("dim_os", "os", "id_dim_os"),
               ("dim_browser", "browser", "id_dim_browser")]
    keyed = lookup_dimension_keys(combos, [(merged_dims[d], attr, key) for d, attr, key in lookups], checked_broadcast=True)
    return keyed.groupBy(*FACT_KEYS).agg(F.sum("review_score").cast("long").alias("d_score"),
                                         F.sum("review_count").cast("long").alias("d_count"))


def merge_movie_fact(fact: DataFrame, delta: DataFrame) -> DataFrame:
    """Add the delta's measures to the fact rows with the same keys (NULL keys match), keeping their
    ids; key combinations the fact lacks become new rows with fresh ids."""
    old = fact.select("id_fact_movie_analytics", *FACT_KEYS, "review_score", "review_count")
    joined = null_safe_join(old, delta, FACT_KEYS, "full_outer")
    keys = [F.coalesce(F.col(k), F.col(f"_r_{k}")).alias(k) for k in FACT_KEYS]
    merged = joined.select(
        "id_fact_movie_analytics", *keys,
        (F.coalesce(F.col("review_score"), F.lit(0)) + F.coalesce(F.col("d_score"), F.lit(0))).alias("review_score"),
        (F.coalesce(F.col("review_count"), F.lit(0)) + F.coalesce(F.col("d_count"), F.lit(0))).alias("review_count"),
    )
    return merged.withColumn("id_fact_movie_analytics",
                             F.coalesce(F.col("id_fact_movie_analytics"), F.expr("uuid()")))


def merge_customer_fact(fact: DataFrame, new_purchases: DataFrame) -> DataFrame:
    """Add the spend of new purchase lines to the groups they touch; other groups stay as they are."""
    keys = ["customer_id", "month", "year"]
    delta = fact_customer_analytics(new_purchases).withColumnRenamed("amount_spent", "delta")
    joined = null_safe_join(fact.select(*keys, "amount_spent"), delta, keys, "full_outer")
    amount = F.when(F.col("amount_spent").isNull() & F.col("delta").isNull(), F.lit(None)).otherwise(
        F.coalesce(F.col("amount_spent"), F.lit(0)) + F.coalesce(F.col("delta"), F.lit(0)))
    return joined.select(*[F.coalesce(F.col(k), F.col(f"_r_{k}")).alias(k) for k in keys],
                         amount.cast("decimal(29,3)").alias("amount_spent"))


# ---- jobs over a folder of landing tables -------------------------------------------------


def _parsed_split(spark: SparkSession, source_dir: str, cutoff: dt.datetime):
    logs = read_landing(spark, source_dir, "log_reviews", spread=True)
    landed_before = F.col("landed_at") < ntz_literal(cutoff)
    return parse_review_logs(logs.where(landed_before)), parse_review_logs(logs.where(~landed_before))


def merge_dimensions_incremental_job(spark: SparkSession, source_dir: str, cutoff: dt.datetime = DEFAULT_CUTOFF,
                                     database: str = DEFAULT_WAREHOUSE_DB) -> DataFrame:
    """Build the dimensions from logs landed before ``cutoff``, merge the rest, store and report them."""
    before, after = _parsed_split(spark, source_dir, cutoff)
    regions = read_landing(spark, source_dir, "us_regions")
    with stored_once(before, "logs-before") as before, stored_once(after, "logs-after") as after:
        first = {name: replace_table(df, database, f"{name}_incremental") for name, df in build_dimensions(before, regions).items()}
        merged = merge_dimensions(first, after, regions)
        stored = {name: replace_table(df, database, f"{name}_merged") for name, df in merged.items()}
    return dimension_members_report(stored)


def date_bucket_expr():
    """Storage partition of a movie fact row: its date key divided into runs of consecutive keys."""
    return F.floor((F.col("id_dim_date") - 1) / DATE_KEYS_PER_PARTITION).cast("long")


def merge_movie_fact_incremental_job(spark: SparkSession, source_dir: str, cutoff: dt.datetime = DEFAULT_CUTOFF,
                                     database: str = DEFAULT_WAREHOUSE_DB) -> DataFrame:
    """Build the movie fact from logs landed before ``cutoff``, then merge in the rest.

    The fact is stored partitioned by runs of consecutive date keys; only the partitions holding
    dates the new logs touch are rewritten (their stored rows merged with the new measures), every
    other partition keeps its files. Rerunning the job rebuilds everything from the start.
    """
    before, after = _parsed_split(spark, source_dir, cutoff)
    regions = read_landing(spark, source_dir, "us_regions")
    reviews = classify_reviews(read_landing(spark, source_dir, "movie_review"))
    table = "fact_movie_analytics_by_date_run"
    order = ["id_fact_movie_analytics", *FACT_KEYS, "review_score", "review_count"]
    with stored_once(before, "logs-before") as before, stored_once(after, "logs-after") as after, \
            stored_once(reviews, "reviews") as reviews:
        first = {name: replace_table(df, database, f"{name}_incremental")
                 for name, df in build_dimensions(before, regions).items()}
        initial = fact_movie_analytics(reviews, before, first, checked_broadcast=True)
        replace_partitioned_table(initial.withColumn("date_bucket", date_bucket_expr()), database, table, ["date_bucket"])
        merged_dims = {name: replace_table(df, database, f"{name}_merged")
                       for name, df in merge_dimensions(first, after, regions).items()}
        with stored_once(movie_fact_delta(reviews, after, merged_dims).withColumn("date_bucket", date_bucket_expr()),
                         "fact-delta") as delta:
            touched = delta.select("date_bucket").distinct()
            current = null_safe_join(spark.table(f"`{database}`.`{table}`"), touched, ["date_bucket"], "left_semi")
            merged = merge_movie_fact(current, delta.drop("date_bucket")).withColumn("date_bucket", date_bucket_expr())
            with stored_once(merged, "touched-dates") as merged:
                replace_partitions(merged, database, table)
    return spark.table(f"`{database}`.`{table}`").select(*order)


def refresh_customer_fact_incremental_job(spark: SparkSession, source_dir: str, raw_db: str = DEFAULT_RAW_DB,
                                          database: str = DEFAULT_WAREHOUSE_DB) -> DataFrame:
    """Quarantine a purchase file, append its valid lines to the purchase table, and refresh the
    customer fact in the calendar months the new lines touch.

    The fact is stored partitioned by (year, month). Only the touched months are rewritten: their
    stored rows are merged with the spend of the new lines (see :func:`merge_customer_fact`) and
    replace those partitions; every other month keeps its files. The whole job can be rerun: it
    starts by reloading the purchase table and the fact.
    """
    keys = ["customer_id", "month", "year"]
    purchases = replace_table(read_landing(spark, source_dir, "user_purchase"), raw_db, "user_purchase")
    replace_partitioned_table(fact_customer_analytics(purchases), database, "fact_customer_analytics_monthly",
                              ["year", "month"])
    lines = read_landing(spark, source_dir, "purchase_csv")
    replace_table(purchase_import_rejects(lines), raw_db, "user_purchase_rejects")
    with stored_once(import_purchases_quarantine(lines).drop("line_no"), "new-purchases") as new:
        append_to_table(new, raw_db, "user_purchase")
        fact = spark.table(f"`{database}`.`fact_customer_analytics_monthly`")
        touched = fact_customer_analytics(new).select("year", "month").distinct()
        current = null_safe_join(fact, touched, ["year", "month"], "left_semi").select(*keys, "amount_spent")
        with stored_once(merge_customer_fact(current, new), "touched-months") as merged:
            replace_partitions(merged, database, "fact_customer_analytics_monthly")
    return spark.table(f"`{database}`.`fact_customer_analytics_monthly`").select(*keys, "amount_spent")


# ---- the same results as DuckDB SQL (checked by the tests) ---------------------------------

REFRESH_CUSTOMER_FACT_INCREMENTAL_SQL = f"""
WITH all_lines AS (
  SELECT quantity, invoice_date, unit_price, customer_id FROM user_purchase
  UNION ALL
  SELECT quantity, invoice_date, unit_price, customer_id FROM ({IMPORT_PURCHASES_QUARANTINE_SQL}) q)
SELECT CAST(customer_id AS BIGINT) AS customer_id, CAST(month(invoice_date) AS BIGINT) AS month,
       CAST(year(invoice_date) AS BIGINT) AS year,
       CAST(SUM(CAST(quantity AS DECIMAL(10,0)) * unit_price) AS DECIMAL(29,3)) AS amount_spent
FROM all_lines GROUP BY 1, 2, 3
"""


def _merged_members_sql(members: list[str], source: str) -> str:
    cols = ", ".join(members)
    order = ", ".join(f"{m} ASC NULLS LAST" for m in members)
    match = " AND ".join(f"n.{m} IS NOT DISTINCT FROM o.{m}" for m in members)
    return f"""
  old AS (SELECT CAST(row_number() OVER (ORDER BY {order}) AS BIGINT) AS id, {cols}
          FROM (SELECT DISTINCT {cols} FROM {source} WHERE landed_before) m),
  new AS (SELECT DISTINCT {cols} FROM {source} n WHERE NOT landed_before
          AND NOT EXISTS (SELECT 1 FROM old o WHERE {match}))
SELECT id, {cols} FROM old
UNION ALL
SELECT (SELECT COALESCE(MAX(id), 0) FROM old) + CAST(row_number() OVER (ORDER BY {order}) AS BIGINT), {cols} FROM new"""


def _merge_dimensions_sql(cutoff: str) -> str:
    base = f"SELECT rl.*, rl.landed_at < TIMESTAMP '{cutoff}' AS landed_before FROM ({review_logs_sql(True)}) rl"
    located = ("(SELECT rl.location, r.region, rl.landed_before FROM rl "
               "LEFT JOIN (SELECT DISTINCT state, region FROM us_regions) r ON rl.location = r.state)")
    parts = []
    for short, members, source, member_sql, region_sql in [
        ("devices", ["device"], "rl", "device", "CAST(NULL AS VARCHAR)"),
        ("os", ["os"], "rl", "os", "CAST(NULL AS VARCHAR)"),
        ("location", ["location", "region"], located, "location", "region"),
        ("browser", ["browser"], "rl", "browser", "CAST(NULL AS VARCHAR)"),
        ("date", ["log_date"], "rl", "strftime(log_date, '%Y-%m-%d')", "CAST(NULL AS VARCHAR)"),
    ]:
        parts.append(f"SELECT '{short}' AS dimension, id, {member_sql} AS member, {region_sql} AS region FROM ("
                     f"WITH rl AS ({base}), {_merged_members_sql(members, source)}) d_{short}")
    return "\nUNION ALL\n".join(parts)


MERGE_DIMENSIONS_INCREMENTAL_SQL = _merge_dimensions_sql(DEFAULT_CUTOFF.strftime("%Y-%m-%d %H:%M:%S"))
