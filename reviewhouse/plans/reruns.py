"""Running the warehouse build again for past days, each with the data that had arrived when its run started.

Logs and purchases are read once for all days. Each row is marked with the first run that sees it, and rows are summed by
that mark, so the tables of a day come from sums that are small beside the raw data, not from another pass over it.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewhouse.operators.aggregates import spend_measures
from reviewhouse.plans.logs import parse_review_logs
from reviewhouse.plans.pipeline import _WAREHOUSE_COUNTS, control_report
from reviewhouse.plans.reviews import classify_reviews
from reviewhouse.plans.warehouse import FACT_ATTRIBUTES, assert_unambiguous_locations, dimension_builders, keyed_movie_fact, review_log_pairs
from reviewhouse.session import checkpoint_root, side_by_side, stored_once
from reviewhouse.sources.files import read_landing
from reviewhouse.sources.releases import current_release, publish_release, read_released

START_HOUR = 5
REPORT = "run_date date, table_name string, row_count bigint, control_total decimal(38,3)"


def first_run(at: str, first_day: dt.date) -> Column:
    """The first day, from ``first_day`` on, whose run starts after the zone-less time ``at``; NULL times belong to every run."""
    return F.greatest(F.date_add(F.to_date(F.col(at) - F.make_dt_interval(hours=F.lit(START_HOUR))), 1), F.lit(first_day))


def release_root(spark: SparkSession, name: str) -> str:
    """Where the releases of the past days' tables are recorded."""
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/{name}"


def tables_of_day(spark: SparkSession, day: dt.date, name: str = "past_days") -> dict[str, DataFrame]:
    """The seven warehouse tables as the run of ``day`` left them; none if that day was never run again."""
    release = current_release(spark, release_root(spark, name))
    return {table.split("/")[1]: read_released(spark, release, table) for table in release.tables if table.startswith(f"{day}/")}


def rerun_days(reviews: DataFrame, logs: DataFrame, purchases: DataFrame, regions: DataFrame, first_day: dt.date, last_day: dt.date,
               name: str = "past_days") -> DataFrame:
    """Build and store the five dimensions and two facts of every day from ``first_day`` to ``last_day``; report rows and control totals.

    ``reviews`` are classified, ``logs`` and ``purchases`` are the landing tables. A day's tables are published together, and take the
    place of those an earlier rerun of that day made; other days keep theirs. A location in two regions fails the run of its day.
    """
    spark = reviews.sparkSession
    checkpoint_root(spark)
    root = release_root(spark, name)
    folder, report = f"{root}/runs/{uuid.uuid4().hex}", []
    arrived = logs.where("landed_at is not null").withColumn("first_run", first_run("landed_at", first_day)).where(F.col("first_run") <= F.lit(last_day))
    spent = spend_measures(purchases.select(
        F.col("customer_id").cast("long").alias("customer_id"), F.month("invoice_date").cast("long").alias("month"),
        F.year("invoice_date").cast("long").alias("year"), "quantity", "unit_price", first_run("invoice_date", first_day).alias("first_run")),
        ["customer_id", "month", "year", "first_run"])
    with stored_once(parse_review_logs(arrived, keep=("first_run",)).select("review_id", *FACT_ATTRIBUTES, "first_run"), "logs-by-run") as entries, \
            stored_once(entries.groupBy(*FACT_ATTRIBUTES).agg(F.min("first_run").alias("first_run")), "members-by-run") as members, \
            stored_once(review_log_pairs(reviews, entries, (*FACT_ATTRIBUTES, "first_run")), "pairs-by-run") as pairs, \
            stored_once(spent, "spend-by-run") as spent:
        for day in (first_day + dt.timedelta(n) for n in range((last_day - first_day).days + 1)):
            seen = F.col("first_run") <= F.lit(day)

            def store(table: str, build) -> DataFrame:
                build().write.parquet(f"{folder}/{day}/{table}")
                return spark.read.parquet(f"{folder}/{day}/{table}")

            builders = dimension_builders(members.where(seen), regions)
            builders["fact_customer_analytics"] = lambda: spent.where(seen).groupBy("customer_id", "month", "year").agg(
                F.sum("amount_spent").cast("decimal(29,3)").alias("amount_spent"))
            tables = side_by_side(spark, {table: partial(store, table, build) for table, build in builders.items()})
            assert_unambiguous_locations(tables["dim_location"])
            tables["fact_movie_analytics"] = store("fact_movie_analytics", lambda: keyed_movie_fact(pairs.where(seen), tables, checked_broadcast=True))
            report += [(day, *row) for row in control_report(tables).collect()]
            before = current_release(spark, root)
            publish_release(spark, root, {**before.tables, **{f"{day}/{table}": [f"{folder}/{day}/{table}"] for table in tables}}, after=before)
    return spark.createDataFrame(report, REPORT)


def rerun_past_days_job(spark: SparkSession, source_dir: str, first_day: dt.date = dt.date(2021, 12, 28),
                        last_day: dt.date = dt.date(2022, 1, 3)) -> DataFrame:
    """:func:`rerun_days` over the landing tables in ``source_dir``."""
    return rerun_days(
        classify_reviews(read_landing(spark, source_dir, "movie_review")), read_landing(spark, source_dir, "log_reviews", spread=True),
        read_landing(spark, source_dir, "user_purchase"), read_landing(spark, source_dir, "us_regions"), first_day, last_day)


# ---- the same results as DuckDB SQL (checked by the tests) ---------------------------------


def rerun_sql(first_day: dt.date, last_day: dt.date) -> str:
    """The report of :func:`rerun_days`: every day builds everything anew from the rows that had arrived."""
    totals = {"fact_movie_analytics": "COALESCE(SUM(review_count), 0)", "fact_customer_analytics": "COALESCE(SUM(amount_spent), 0)"}
    parts = []
    for day in (first_day + dt.timedelta(n) for n in range((last_day - first_day).days + 1)):
        start = f"TIMESTAMP '{day} {START_HOUR:02}:00:00'"
        tables = "\nUNION ALL\n".join(
            f"SELECT DATE '{day}' AS run_date, '{name}' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count, "
            f"CAST({totals.get(name, 'NULL')} AS DECIMAL(38,3)) AS control_total FROM ({sql}) t"
            for name, sql in _WAREHOUSE_COUNTS if name.startswith(("dim_", "fact_")))
        parts.append(f"""SELECT * FROM (
WITH log_reviews AS (SELECT * FROM main.log_reviews WHERE landed_at < {start}),
user_purchase AS (SELECT * FROM main.user_purchase WHERE invoice_date IS NULL OR invoice_date < {start})
{tables}) d""")
    return "\nUNION ALL\n".join(parts)


RERUN_PAST_DAYS_SQL = rerun_sql(dt.date(2021, 12, 28), dt.date(2022, 1, 3))
