"""Reports that follow customers and reviews through time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewhouse.functions.text import positive_label_expr
from reviewhouse.operators.aggregates import line_value_expr
from reviewhouse.plans.logs import parse_review_logs, reviewed_dates, review_logs_sql
from reviewhouse.plans.reviews import POSITIVE_REVIEW_SQL_EXPR
from reviewhouse.sources.files import read_landing


def spend_around_reviews(reviews: DataFrame, review_logs: DataFrame, purchases: DataFrame, days: int = 30) -> DataFrame:
    """What each customer spent in the ``days`` before and after each day with activity of their reviews, the day itself left out.

    Purchases are added up by customer and day first. Both sums are then range windows over a customer's days, so no review is
    paired with single purchases. ``positive_review`` is 1 if any of the reviews active on the day is positive. Rows without a
    customer, review id, date, quantity or price add nothing; repeated purchase lines count each time.
    """
    wrote = reviews.where("cid is not null and id_review is not null").groupBy(
        F.col("id_review").cast("bigint").alias("review_id"), F.col("cid").cast("bigint").alias("customer_id")).agg(
        F.max(positive_label_expr(F.col("review_str"))).cast("int").alias("positive_review"))
    active = review_logs.where("review_id is not null and log_date is not null").select("review_id", "log_date").distinct()
    reviewed = wrote.join(active, "review_id").groupBy("customer_id", F.col("log_date").alias("day")).agg(
        F.max("positive_review").alias("positive_review"))
    spent = purchases.where("customer_id is not null and invoice_date is not null").groupBy(
        F.col("customer_id").cast("bigint").alias("customer_id"), F.to_date("invoice_date").alias("day")).agg(
        F.sum(line_value_expr()).cast("decimal(29,3)").alias("spent"))
    timeline = reviewed.join(spent, ["customer_id", "day"], "full_outer").withColumn("number", F.unix_date("day"))
    by_day = Window.partitionBy("customer_id").orderBy("number")

    def total(first: int, last: int):
        return F.coalesce(F.sum("spent").over(by_day.rangeBetween(first, last)), F.lit(0)).cast("decimal(29,3)")

    return timeline.select("customer_id", F.col("day").alias("review_day"), "positive_review", total(-days, -1).alias("spend_before"),
                           total(1, days).alias("spend_after")).where("positive_review is not null")


def review_counts_as_reported(reviews: DataFrame, logs: DataFrame) -> DataFrame:
    """Review score and count of each activity month as they were known at the end of that month and of each month since.

    ``logs`` are raw log rows with landed_at. Figures only grow along report_month; the last report month is that of the latest log row.
    """
    def month(column):
        return F.trunc(column, "month")

    per_review = reviews.where("id_review is not null").groupBy(F.col("id_review").cast("bigint").alias("review_id")).agg(
        F.sum(positive_label_expr(F.col("review_str"))).alias("positives"), F.count(F.lit(1)).alias("written"))
    dated = reviewed_dates(logs).where("log_date is not null and landed_at is not null").groupBy(
        "review_id", month("log_date").alias("activity_month"), month("landed_at").alias("report_month")).agg(F.count(F.lit(1)).alias("rows"))
    # What landed before its own activity month is known in the first report.
    new = dated.join(per_review, "review_id").groupBy("activity_month", F.greatest("activity_month", "report_month").alias("report_month")).agg(
        F.sum(F.col("rows") * F.col("positives")).alias("review_score"), F.sum(F.col("rows") * F.col("written")).alias("review_count"))
    last = logs.agg(month(F.max("landed_at")).alias("last"))
    grid = new.select("activity_month").distinct().join(F.broadcast(last), F.col("activity_month") <= F.col("last")).select(
        "activity_month", F.explode(F.expr("sequence(activity_month, last, interval 1 month)")).alias("report_month"))
    so_far = Window.partitionBy("activity_month").orderBy("report_month")
    return grid.join(new, ["activity_month", "report_month"], "left").select("activity_month", "report_month", *[
        F.coalesce(F.sum(c).over(so_far), F.lit(0)).cast("bigint").alias(c) for c in ("review_score", "review_count")])


def customer_cohort_retention(purchases: DataFrame) -> DataFrame:
    """How many customers of each first-purchase month buy again so many months later, and what they spend then.

    Cancelled lines and rows without customer or time are left out. Every cohort has a row for each month up to the
    latest purchase of all, also where nobody bought.
    """
    bought = purchases.where("customer_id is not null and invoice_date is not null and not coalesce(startswith(invoice_number, 'C'), false)")
    index = F.year("invoice_date") * 12 + F.month("invoice_date") - 1  # months since year 0
    monthly = bought.groupBy("customer_id", index.alias("month")).agg(F.sum(line_value_expr()).alias("spent"))
    placed = monthly.withColumn("cohort", F.min("month").over(Window.partitionBy("customer_id")))
    active = placed.groupBy("cohort", (F.col("month") - F.col("cohort")).alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_customers"), F.sum("spent").alias("amount_spent"))
    last = active.agg(F.max(F.col("cohort") + F.col("months_since")).alias("last"))
    sizes = active.where("months_since = 0").select("cohort", F.col("active_customers").alias("cohort_size"))
    grid = sizes.join(F.broadcast(last)).select("cohort", "cohort_size", F.explode(F.expr("sequence(0, last - cohort)")).alias("months_since"))
    number = F.coalesce("active_customers", F.lit(0)).cast("bigint")
    return grid.join(active, ["cohort", "months_since"], "left").select(
        F.make_date(F.floor(F.col("cohort") / 12).cast("int"), F.col("cohort") % 12 + 1, F.lit(1)).alias("cohort_month"), "months_since",
        "cohort_size", number.alias("active_customers"), (number / F.col("cohort_size")).alias("retention"),
        F.coalesce("amount_spent", F.lit(0)).cast("decimal(29,3)").alias("amount_spent"))


# ---- jobs over a folder of landing tables -------------------------------------------------


def spend_around_reviews_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return spend_around_reviews(read_landing(spark, source_dir, "movie_review"),
                                parse_review_logs(read_landing(spark, source_dir, "log_reviews", spread=True)),
                                read_landing(spark, source_dir, "user_purchase"))


def review_counts_as_reported_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return review_counts_as_reported(read_landing(spark, source_dir, "movie_review"), read_landing(spark, source_dir, "log_reviews", spread=True))


def customer_cohort_retention_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return customer_cohort_retention(read_landing(spark, source_dir, "user_purchase"))


# ---- the same results as DuckDB SQL (checked by the tests) ---------------------------------

_LINE_VALUE_SQL = "CAST(quantity AS DECIMAL(10,0)) * unit_price"

SPEND_AROUND_REVIEWS_SQL = f"""
WITH days AS (SELECT CAST(r.cid AS BIGINT) AS customer_id, l.log_date AS review_day, MAX(COALESCE({POSITIVE_REVIEW_SQL_EXPR}, 0)) AS positive_review
              FROM movie_review r JOIN ({review_logs_sql()}) l ON l.review_id = r.id_review
              WHERE r.cid IS NOT NULL AND l.log_date IS NOT NULL GROUP BY 1, 2)
SELECT d.customer_id, d.review_day, CAST(positive_review AS INTEGER) AS positive_review,
       CAST(COALESCE(SUM({_LINE_VALUE_SQL}) FILTER (CAST(p.invoice_date AS DATE) < d.review_day), 0) AS DECIMAL(29,3)) AS spend_before,
       CAST(COALESCE(SUM({_LINE_VALUE_SQL}) FILTER (CAST(p.invoice_date AS DATE) > d.review_day), 0) AS DECIMAL(29,3)) AS spend_after
FROM days d LEFT JOIN user_purchase p ON p.customer_id = d.customer_id AND abs(CAST(p.invoice_date AS DATE) - d.review_day) BETWEEN 1 AND 30
GROUP BY 1, 2, 3
"""

REVIEW_COUNTS_AS_REPORTED_SQL = f"""
WITH pairs AS (SELECT CAST(date_trunc('month', l.log_date) AS DATE) AS activity_month, l.landed_at, COALESCE({POSITIVE_REVIEW_SQL_EXPR}, 0) AS pos
               FROM movie_review r JOIN ({review_logs_sql(True)}) l ON l.review_id = r.id_review WHERE l.log_date IS NOT NULL),
months AS (SELECT DISTINCT activity_month FROM pairs),
grid AS (SELECT activity_month, CAST(unnest(generate_series(activity_month, (SELECT date_trunc('month', MAX(landed_at)) FROM log_reviews),
                                                            INTERVAL 1 MONTH)) AS DATE) AS report_month FROM months)
SELECT g.activity_month, g.report_month, CAST(COALESCE(SUM(p.pos), 0) AS BIGINT) AS review_score, CAST(COUNT(p.pos) AS BIGINT) AS review_count
FROM grid g LEFT JOIN pairs p ON p.activity_month = g.activity_month AND p.landed_at < g.report_month + INTERVAL 1 MONTH
GROUP BY 1, 2
"""

CUSTOMER_COHORT_RETENTION_SQL = f"""
WITH b AS (SELECT customer_id, date_trunc('month', invoice_date) AS m, {_LINE_VALUE_SQL} AS v FROM user_purchase
           WHERE customer_id IS NOT NULL AND invoice_date IS NOT NULL AND NOT COALESCE(starts_with(invoice_number, 'C'), false)),
c AS (SELECT customer_id, MIN(m) AS cohort FROM b GROUP BY 1),
s AS (SELECT cohort, COUNT(*) AS n FROM c GROUP BY 1),
g AS (SELECT cohort, n, unnest(generate_series(cohort, (SELECT MAX(m) FROM b), INTERVAL 1 MONTH)) AS m FROM s),
a AS (SELECT c.cohort, b.m, COUNT(DISTINCT b.customer_id) AS active, SUM(b.v) AS spent FROM b JOIN c USING (customer_id) GROUP BY 1, 2)
SELECT CAST(g.cohort AS DATE) AS cohort_month, CAST(date_diff('month', g.cohort, g.m) AS INTEGER) AS months_since, CAST(g.n AS BIGINT) AS cohort_size,
       CAST(COALESCE(a.active, 0) AS BIGINT) AS active_customers, COALESCE(a.active, 0) / g.n AS retention,
       CAST(COALESCE(a.spent, 0) AS DECIMAL(29,3)) AS amount_spent
FROM g LEFT JOIN a ON a.cohort = g.cohort AND a.m = g.m
"""
