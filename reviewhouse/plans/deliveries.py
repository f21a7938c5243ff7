"""Merging log deliveries into stored dimensions and the stored movie fact.

The tables live in a folder of their own as releases (see :mod:`reviewhouse.sources.releases`), which also record the deliveries
that are merged. A delivery adds a folder of new members to each dimension and rewrites only the fact's date runs that its
pairs fall into; everything else keeps its files. Nothing of it is visible before all of it is, so a stopped run is
repeated as it was, and a delivery that has been merged already changes nothing.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewhouse.functions.dates import add_date_parts, ntz_literal, season_expr
from reviewhouse.operators.joins import null_safe_join
from reviewhouse.plans.incremental import (
    DIMENSIONS,
    FACT_KEYS,
    candidate_members,
    date_bucket_expr,
    merge_movie_fact,
    movie_fact_delta,
    new_members,
)
from reviewhouse.plans.logs import parse_review_logs
from reviewhouse.plans.reviews import classify_reviews
from reviewhouse.session import checkpoint_root, shared_scratch, side_by_side, stored_once
from reviewhouse.sources.files import read_landing
from reviewhouse.sources.releases import current_release, publish_release, read_released

MOVIE_FACT = "fact_movie_analytics"
SCHEMAS = {
    "dim_devices": "id_dim_devices bigint, device string",
    "dim_os": "id_dim_os bigint, os string",
    "dim_location": "id_dim_location bigint, location string, region string",
    "dim_browser": "id_dim_browser bigint, browser string",
    "dim_date": "id_dim_date bigint, log_date date, day bigint, month bigint, year bigint, season string",
    MOVIE_FACT: "id_fact_movie_analytics string, " + ", ".join(f"{k} bigint" for k in FACT_KEYS) + ", review_score bigint, review_count bigint",
}
REPORT = "table_name string, rows_added bigint, rows_updated bigint, rows_total bigint"
# Landing times that split the logs into the deliveries of the registered job.
DEFAULT_BOUNDARIES = (dt.datetime(2021, 7, 1), dt.datetime(2022, 1, 1))


def stored_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The five dimensions and the movie fact as the last merged delivery left them."""
    release = current_release(spark, root)
    return {name: read_released(spark, release, name, schema) for name, schema in SCHEMAS.items()}


def merge_delivery(spark: SparkSession, root: str, delivery: str, logs: DataFrame, reviews: DataFrame, regions: DataFrame) -> DataFrame:
    """Merge the raw log rows of one delivery into the tables below ``root``; the first delivery builds them.

    ``delivery`` names it for good: a name that has been merged is skipped. Reports for each table the rows added, the stored fact rows
    that gained pairs, and the rows there are now. A location with two regions fails the merge as soon as a pair looks it up,
    and the tables stay as they were. ``reviews`` are the classified reviews of all pairs.
    """
    base = current_release(spark, root)
    before = {name: read_released(spark, base, name, schema) for name, schema in SCHEMAS.items()}
    if delivery in base.deliveries:
        return spark.createDataFrame([(name, 0, 0, table.count()) for name, table in before.items()], REPORT)
    checkpoint_root(spark)
    folder, tables, updated = f"{root.rstrip('/')}/data/{uuid.uuid4().hex}", dict(base.tables), 0

    with stored_once(parse_review_logs(logs), "delivery") as parsed:
        candidates = candidate_members(parsed, regions)

        def add_members(name: str) -> None:
            _, key, members = DIMENSIONS[name]
            new = new_members(before[name], candidates[name], key, members)
            if name == "dim_date":
                new = add_date_parts(new, "log_date").withColumn("season", season_expr(F.col("log_date")))
            new.write.parquet(f"{folder}/{name}")

        side_by_side(spark, {name: lambda name=name: add_members(name) for name in DIMENSIONS})
        for name in DIMENSIONS:
            tables[name] = [*tables.get(name, []), f"{folder}/{name}"]
        dims = {name: spark.read.schema(SCHEMAS[name]).parquet(*tables[name]) for name in DIMENSIONS}
        run = F.coalesce(date_bucket_expr(), F.lit(-1)).alias("date_run")
        with stored_once(movie_fact_delta(reviews, parsed, dims).select("*", run), "fact-delta") as delta:
            touched = {f"date_run={r[0]}" for r in delta.select("date_run").distinct().collect()}  # one for each month or so
            kept = [f for f in tables.get(MOVIE_FACT, []) if f.rsplit("/", 1)[1] not in touched]
            replaced = [f for f in tables.get(MOVIE_FACT, []) if f.rsplit("/", 1)[1] in touched]
            old = spark.read.schema(SCHEMAS[MOVIE_FACT]).parquet(*replaced) if replaced else spark.createDataFrame([], SCHEMAS[MOVIE_FACT])
            updated = null_safe_join(old, delta.select(*FACT_KEYS), FACT_KEYS, "left_semi").count()
            merge_movie_fact(old, delta.drop("date_run")).select("*", run).write.partitionBy("date_run").parquet(f"{folder}/{MOVIE_FACT}")
            tables[MOVIE_FACT] = kept + [f"{folder}/{MOVIE_FACT}/{t}" for t in sorted(touched)]

    release = publish_release(spark, root, tables, [*base.deliveries, delivery], after=base)
    report = []
    for name, schema in SCHEMAS.items():
        total = read_released(spark, release, name, schema).count()
        report.append((name, total - before[name].count(), updated if name == MOVIE_FACT else 0, total))
    return spark.createDataFrame(report, REPORT)


def merge_log_deliveries_job(spark: SparkSession, source_dir: str, root: str | None = None,
                             boundaries: tuple[dt.datetime, ...] = DEFAULT_BOUNDARIES) -> DataFrame:
    """Merge the landed logs delivery by delivery, split at the landing times ``boundaries``, and report each delivery.

    Without ``root``, the tables are built in a new folder.
    """
    root = root or shared_scratch(spark, "log-deliveries")
    logs, regions = read_landing(spark, source_dir, "log_reviews", spread=True), read_landing(spark, source_dir, "us_regions")
    landed = F.col("landed_at")
    limits = [None, *boundaries, None]
    report = None
    with stored_once(classify_reviews(read_landing(spark, source_dir, "movie_review")), "reviews") as reviews:
        for number, (start, end) in enumerate(zip(limits, limits[1:]), 1):
            rows = logs if start is None else logs.where(landed >= ntz_literal(start))
            rows = rows if end is None else rows.where(landed < ntz_literal(end))
            merged = merge_delivery(spark, root, f"landed {start or ''}/{end or ''}", rows, reviews, regions)
            merged = merged.select(F.lit(number).alias("delivery"), "*")
            report = merged if report is None else report.unionByName(merged)
    return report
