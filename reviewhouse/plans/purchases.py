"""Purchase analytics over the invoice-line table: invoices, customers, products, months, quality.

Line value is always the exact decimal product quantity x unit_price; sums stay decimal(29,3).
Every report aggregates before any window or join, so hot customers, countries or invoices are
absorbed by partial (map-side) aggregation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewhouse.functions.dates import micros_between, ntz_literal
from reviewhouse.operators.aggregates import line_value_expr
from reviewhouse.operators.windows import top_n, top_n_per_group
from reviewhouse.plans.logs import REVIEW_LOGS_SQL, parse_review_logs
from reviewhouse.plans.reviews import check_rows
from reviewhouse.functions.text import positive_label_expr
from reviewhouse.plans.warehouse import fact_customer_analytics
from reviewhouse.schemas import PURCHASE_FIELDS
from reviewhouse.sources.files import read_landing

RFM_AS_OF = dt.datetime(2022, 7, 1)
_DAY_MICROS = 86_400_000_000


def is_cancellation_expr(invoice: str = "invoice_number"):
    """True when the invoice number starts with an upper-case C (NULL for a NULL number)."""
    return F.col(invoice).startswith("C")


def invoice_totals(purchases: DataFrame) -> DataFrame:
    """One row per invoice number (NULL as a group): lines, units, exact total, first time, cancellation flag."""
    return purchases.groupBy("invoice_number").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").cast("long").alias("units"),
        F.sum(line_value_expr()).alias("total"),
        F.min("invoice_date").alias("invoice_date"),
    ).withColumn("is_cancellation", is_cancellation_expr())


def customer_monthly_spend_running_total(purchases: DataFrame) -> DataFrame:
    """Monthly spend per customer with the running total over the customer's months in order."""
    fact = fact_customer_analytics(purchases).where(
        F.col("customer_id").isNotNull() & F.col("year").isNotNull() & F.col("month").isNotNull())
    upto = Window.partitionBy("customer_id").orderBy("year", "month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return fact.select(
        "customer_id", "year", "month", "amount_spent",
        F.sum("amount_spent").over(upto).cast("decimal(38,3)").alias("cumulative_spent"),
    )


def customer_spend_rank_by_country(purchases: DataFrame, n: int = 10) -> DataFrame:
    """Top n customers by exact spend within each country (NULL country as a group)."""
    spent = (
        purchases.where(F.col("customer_id").isNotNull())
        .groupBy("country", "customer_id").agg(F.sum(line_value_expr()).alias("spent"))
        .where(F.col("spent").isNotNull())
    )
    ranked = top_n_per_group(spent, ["country"], [F.col("spent").desc(), F.col("customer_id").asc()], n)
    return ranked.select("country", F.col("rank").cast("int"), F.col("customer_id").cast("long"), "spent")


_ROLLUP_LEVELS = {0: "month", 1: "year", 3: "country", 7: "all"}


def monthly_revenue_rollup(purchases: DataFrame) -> DataFrame:
    """Revenue and lines by country, year and month, with country-year, country and grand totals."""
    dated = purchases.select(
        "country",
        F.year("invoice_date").cast("long").alias("year"),
        F.month("invoice_date").cast("long").alias("month"),
        line_value_expr().alias("value"),
    )
    rolled = dated.rollup("country", "year", "month").agg(
        F.sum("value").alias("revenue"), F.count(F.lit(1)).alias("lines"), F.grouping_id().alias("gid"))
    level = None
    for gid, name in _ROLLUP_LEVELS.items():
        cond = F.col("gid") == gid
        level = F.when(cond, F.lit(name)) if level is None else level.when(cond, F.lit(name))
    return rolled.select(level.alias("level"), "country", "year", "month", "revenue", "lines")


def product_revenue_top(purchases: DataFrame, n: int = 20) -> DataFrame:
    """The n stock codes with the highest net revenue (cancellations netted), ties by code."""
    per_code = (
        purchases.where(F.col("stock_code").isNotNull()).groupBy("stock_code").agg(
            F.sum(line_value_expr()).alias("revenue"),
            F.sum("quantity").cast("long").alias("units"),
            F.count_distinct("invoice_number").alias("invoices"),
        ).where(F.col("revenue").isNotNull())
    )
    ranked = top_n(per_code, [F.col("revenue").desc(), F.col("stock_code").asc()], n)
    return ranked.select(F.col("rank").cast("int"), "stock_code", "revenue", "units", "invoices")


def cancellation_rate_by_month(purchases: DataFrame) -> DataFrame:
    """Per calendar month: lines, cancelled lines, their share and their exact value."""
    cancelled = F.coalesce(is_cancellation_expr(), F.lit(False))
    return (
        purchases.where(F.col("invoice_date").isNotNull())
        .groupBy(F.year("invoice_date").cast("long").alias("year"), F.month("invoice_date").cast("long").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count(F.when(cancelled, F.lit(1))).alias("cancelled_lines"),
            F.sum(F.when(cancelled, line_value_expr())).alias("cancelled_value"),
        )
        .select("year", "month", "lines", "cancelled_lines",
                (F.col("cancelled_lines") / F.col("lines")).alias("cancelled_share"), "cancelled_value")
    )


def customer_rfm(purchases: DataFrame, as_of: dt.datetime = RFM_AS_OF) -> DataFrame:
    """Recency (whole days to ``as_of``), frequency (non-cancelled invoices) and monetary value per customer."""
    regular = F.col("invoice_number").isNotNull() & ~is_cancellation_expr()
    per_customer = purchases.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.max("invoice_date").alias("last_purchase"),
        F.count_distinct(F.when(regular, F.col("invoice_number"))).alias("frequency"),
        F.sum(line_value_expr()).alias("monetary"),
    )
    micros = micros_between(F.col("last_purchase"), ntz_literal(as_of))
    return per_customer.select(
        F.col("customer_id").cast("long"),
        F.floor(micros / F.lit(_DAY_MICROS)).cast("int").alias("recency_days"),
        "frequency", "monetary",
    )


def repeat_purchase_gap(purchases: DataFrame) -> DataFrame:
    """Average and longest gap in days between a customer's consecutive distinct purchase times.

    Consecutive gaps are found in two levels so that no customer's whole history is ordered in
    one task: first within each (customer, day), then between the last time of one active day and
    the first time of the customer's next active day (at most one row per active day).
    """
    times = (
        purchases.where(F.col("customer_id").isNotNull() & F.col("invoice_date").isNotNull()
                        & ~F.coalesce(is_cancellation_expr(), F.lit(False)))
        .select("customer_id", "invoice_date").distinct()
        .withColumn("day", F.to_date("invoice_date"))
    )
    within_day = Window.partitionBy("customer_id", "day").orderBy("invoice_date")
    per_time = times.withColumn(
        "gap", micros_between(F.lag("invoice_date").over(within_day), F.col("invoice_date")))
    per_day = per_time.groupBy("customer_id", "day").agg(
        F.count(F.lit(1)).alias("times"), F.min("invoice_date").alias("first"),
        F.max("invoice_date").alias("last"), F.max("gap").alias("inner_gap"))
    across_days = Window.partitionBy("customer_id").orderBy("day")
    per_day = per_day.withColumn(
        "cross_gap", micros_between(F.lag("last").over(across_days), F.col("first")))
    stats = per_day.groupBy("customer_id").agg(
        F.sum("times").alias("purchase_times"),
        F.min("first").alias("first"), F.max("last").alias("last"),
        F.greatest(F.max("inner_gap"), F.max("cross_gap")).alias("max_gap"),
    ).where(F.col("purchase_times") >= 2)
    span = micros_between(F.col("first"), F.col("last"))
    return stats.select(
        F.col("customer_id").cast("long"), F.col("purchase_times").cast("long"),
        (span / F.lit(float(_DAY_MICROS)) / (F.col("purchase_times") - 1)).alias("avg_gap_days"),
        (F.col("max_gap") / F.lit(float(_DAY_MICROS))).alias("max_gap_days"),
    )


def duplicate_purchase_lines(purchases: DataFrame) -> DataFrame:
    """Groups of purchase rows equal in all eight columns (NULLs equal) with two or more copies."""
    return purchases.groupBy(*PURCHASE_FIELDS).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)


def purchase_quality_report(purchases: DataFrame) -> DataFrame:
    """Seven data-quality checks over the purchase table, one row each, with the total row count."""
    copies = purchases.groupBy(*PURCHASE_FIELDS).agg(F.count(F.lit(1)).alias("copies"))

    def copies_where(cond):
        return F.sum(F.when(cond, F.col("copies")).otherwise(F.lit(0)))

    totals = copies.agg(
        F.sum("copies").alias("total_rows"),
        copies_where(F.col("customer_id").isNull()).alias("null_customer"),
        copies_where(F.col("quantity").isNull()).alias("null_quantity"),
        copies_where(F.col("quantity") <= 0).alias("non_positive_quantity"),
        copies_where(F.col("unit_price").isNull()).alias("null_price"),
        copies_where(F.col("unit_price") == 0).alias("zero_price"),
        copies_where(F.col("invoice_date").isNull()).alias("null_invoice_date"),
        (F.sum("copies") - F.count(F.lit(1))).alias("repeated_row"),
    )
    return check_rows(totals, ["null_customer", "null_quantity", "non_positive_quantity", "null_price",
                               "zero_price", "null_invoice_date", "repeated_row"])


def customer_review_and_spend(reviews: DataFrame, purchases: DataFrame) -> DataFrame:
    """Per customer id found in either source: review counts next to purchase lines and spend."""
    review_side = (
        reviews.where(F.col("cid").isNotNull())
        .groupBy(F.col("cid").cast("long").alias("customer_id"))
        .agg(F.count(F.lit(1)).alias("reviews"), F.sum(positive_label_expr(F.col("review_str"))).cast("long").alias("positive_reviews"))
    )
    purchase_side = (
        purchases.where(F.col("customer_id").isNotNull())
        .groupBy(F.col("customer_id").cast("long").alias("customer_id"))
        .agg(F.count(F.lit(1)).alias("purchase_lines"), F.sum(line_value_expr()).alias("amount_spent"))
    )
    both = review_side.join(purchase_side, "customer_id", "full_outer")
    return both.select(
        "customer_id",
        F.coalesce("reviews", F.lit(0)).cast("long").alias("reviews"),
        F.coalesce("positive_reviews", F.lit(0)).cast("long").alias("positive_reviews"),
        F.coalesce("purchase_lines", F.lit(0)).cast("long").alias("purchase_lines"),
        "amount_spent",
    )


def customer_activity_timeline(reviews: DataFrame, review_logs: DataFrame, purchases: DataFrame) -> DataFrame:
    """Per customer id found in the reviews or the purchases: the first and last log date of their
    reviews' activity next to their first and last purchase time.

    Reviews carry no date of their own, so review activity is dated by the parsed log rows of the
    customer's reviews (equal non-NULL review id). NULL customers are left out.
    """
    owners = (reviews.where(F.col("id_review").isNotNull() & F.col("cid").isNotNull())
              .select(F.col("id_review").alias("review_id"), F.col("cid").cast("long").alias("customer_id")).distinct())
    dated = (review_logs.where(F.col("review_id").isNotNull() & F.col("log_date").isNotNull())
             .groupBy("review_id").agg(F.min("log_date").alias("first"), F.max("log_date").alias("last")))
    review_side = (owners.join(dated, "review_id", "left").groupBy("customer_id")
                   .agg(F.min("first").alias("first_review_activity"), F.max("last").alias("last_review_activity")))
    purchase_side = (purchases.where(F.col("customer_id").isNotNull())
                     .groupBy(F.col("customer_id").cast("long").alias("customer_id"))
                     .agg(F.min("invoice_date").alias("first_purchase"), F.max("invoice_date").alias("last_purchase")))
    return review_side.join(purchase_side, "customer_id", "full_outer").select(
        "customer_id", "first_review_activity", "last_review_activity", "first_purchase", "last_purchase")


def distinct_customers_per_country_approx(purchases: DataFrame, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of distinct customers per country (NULL country as a group)."""
    return purchases.groupBy("country").agg(F.approx_count_distinct("customer_id", rsd).cast("long").alias("approx_customers"))


def invoice_total_quantiles_approx(purchases: DataFrame, quantiles=(0.5, 0.9, 0.99), accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of non-cancelled invoice totals from a bounded-memory summary."""
    totals = invoice_totals(purchases).where((F.col("is_cancellation") == F.lit(False)) & F.col("total").isNotNull())
    qs = list(quantiles)
    summary = totals.agg(F.percentile_approx(F.col("total").cast("double"), F.array(*[F.lit(q) for q in qs]), accuracy).alias("v"))
    return summary.select(F.inline(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("quantile"), F.col("v").alias("total"))))


# ---- jobs over a folder of landing tables -------------------------------------------------


def _purchases(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_landing(spark, source_dir, "user_purchase")


def invoice_totals_job(spark, source_dir):
    return invoice_totals(_purchases(spark, source_dir))


def customer_monthly_spend_running_total_job(spark, source_dir):
    return customer_monthly_spend_running_total(_purchases(spark, source_dir))


def customer_spend_rank_by_country_job(spark, source_dir):
    return customer_spend_rank_by_country(_purchases(spark, source_dir))


def monthly_revenue_rollup_job(spark, source_dir):
    return monthly_revenue_rollup(_purchases(spark, source_dir))


def product_revenue_top_job(spark, source_dir):
    return product_revenue_top(_purchases(spark, source_dir))


def cancellation_rate_by_month_job(spark, source_dir):
    return cancellation_rate_by_month(_purchases(spark, source_dir))


def customer_rfm_job(spark, source_dir):
    return customer_rfm(_purchases(spark, source_dir))


def repeat_purchase_gap_job(spark, source_dir):
    return repeat_purchase_gap(_purchases(spark, source_dir))


def duplicate_purchase_lines_job(spark, source_dir):
    return duplicate_purchase_lines(_purchases(spark, source_dir))


def purchase_quality_report_job(spark, source_dir):
    return purchase_quality_report(_purchases(spark, source_dir))


def customer_review_and_spend_job(spark, source_dir):
    return customer_review_and_spend(read_landing(spark, source_dir, "movie_review"), _purchases(spark, source_dir))


def customer_activity_timeline_job(spark, source_dir):
    return customer_activity_timeline(read_landing(spark, source_dir, "movie_review"),
                                      parse_review_logs(read_landing(spark, source_dir, "log_reviews", spread=True)),
                                      _purchases(spark, source_dir))


def distinct_customers_per_country_approx_job(spark, source_dir):
    return distinct_customers_per_country_approx(_purchases(spark, source_dir))


def invoice_total_quantiles_approx_job(spark, source_dir):
    return invoice_total_quantiles_approx(_purchases(spark, source_dir))


# ---- the same results as DuckDB SQL (checked by the tests) ---------------------------------

# Exact line value in DuckDB: widen quantity to a decimal so the product stays exact.
_VALUE = "CAST(quantity AS DECIMAL(10,0)) * unit_price"

INVOICE_TOTALS_SQL = f"""
SELECT invoice_number, CAST(COUNT(*) AS BIGINT) AS lines, CAST(SUM(quantity) AS BIGINT) AS units,
       CAST(SUM({_VALUE}) AS DECIMAL(29,3)) AS total, MIN(invoice_date) AS invoice_date,
       starts_with(invoice_number, 'C') AS is_cancellation
FROM user_purchase GROUP BY invoice_number
"""

CUSTOMER_MONTHLY_SPEND_RUNNING_TOTAL_SQL = f"""
WITH f AS (
  SELECT CAST(customer_id AS BIGINT) AS customer_id, CAST(year(invoice_date) AS BIGINT) AS year,
         CAST(month(invoice_date) AS BIGINT) AS month, CAST(SUM({_VALUE}) AS DECIMAL(29,3)) AS amount_spent
  FROM user_purchase GROUP BY 1, 2, 3)
SELECT customer_id, year, month, amount_spent,
       CAST(SUM(amount_spent) OVER (PARTITION BY customer_id ORDER BY year, month
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,3)) AS cumulative_spent
FROM f WHERE customer_id IS NOT NULL AND year IS NOT NULL AND month IS NOT NULL
"""

CUSTOMER_SPEND_RANK_BY_COUNTRY_SQL = f"""
WITH s AS (
  SELECT country, CAST(customer_id AS BIGINT) AS customer_id, CAST(SUM({_VALUE}) AS DECIMAL(29,3)) AS spent
  FROM user_purchase WHERE customer_id IS NOT NULL GROUP BY country, customer_id),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY country ORDER BY spent DESC, customer_id ASC) AS INTEGER) AS rank
      FROM s WHERE spent IS NOT NULL)
SELECT country, rank, customer_id, spent FROM r WHERE rank <= 10
"""

MONTHLY_REVENUE_ROLLUP_SQL = f"""
SELECT CASE GROUPING(country, y, m) WHEN 0 THEN 'month' WHEN 1 THEN 'year' WHEN 3 THEN 'country' ELSE 'all' END AS level,
       country, y AS year, m AS month,
       CAST(SUM(v) AS DECIMAL(29,3)) AS revenue, CAST(COUNT(*) AS BIGINT) AS lines
FROM (SELECT country, CAST(year(invoice_date) AS BIGINT) AS y, CAST(month(invoice_date) AS BIGINT) AS m, {_VALUE} AS v
      FROM user_purchase) t
GROUP BY ROLLUP (country, y, m)
"""

PRODUCT_REVENUE_TOP_SQL = f"""
WITH p AS (
  SELECT stock_code, CAST(SUM({_VALUE}) AS DECIMAL(29,3)) AS revenue, CAST(SUM(quantity) AS BIGINT) AS units,
         CAST(COUNT(DISTINCT invoice_number) AS BIGINT) AS invoices
  FROM user_purchase WHERE stock_code IS NOT NULL GROUP BY stock_code)
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, stock_code ASC) AS INTEGER) AS rank, stock_code, revenue, units, invoices
FROM p WHERE revenue IS NOT NULL
ORDER BY revenue DESC, stock_code ASC LIMIT 20
"""

CANCELLATION_RATE_BY_MONTH_SQL = f"""
SELECT CAST(year(invoice_date) AS BIGINT) AS year, CAST(month(invoice_date) AS BIGINT) AS month,
       CAST(COUNT(*) AS BIGINT) AS lines,
       CAST(COUNT(*) FILTER (WHERE starts_with(invoice_number, 'C')) AS BIGINT) AS cancelled_lines,
       CAST(COUNT(*) FILTER (WHERE starts_with(invoice_number, 'C')) AS DOUBLE) / COUNT(*) AS cancelled_share,
       CAST(SUM(CASE WHEN starts_with(invoice_number, 'C') THEN {_VALUE} END) AS DECIMAL(29,3)) AS cancelled_value
FROM user_purchase WHERE invoice_date IS NOT NULL GROUP BY 1, 2
"""

CUSTOMER_RFM_SQL = f"""
SELECT CAST(customer_id AS BIGINT) AS customer_id,
       CAST(floor(epoch_us(TIMESTAMP '2022-07-01 00:00:00' - MAX(invoice_date)) / 86400000000.0) AS INTEGER) AS recency_days,
       CAST(COUNT(DISTINCT CASE WHEN NOT starts_with(invoice_number, 'C') THEN invoice_number END) AS BIGINT) AS frequency,
       CAST(SUM({_VALUE}) AS DECIMAL(29,3)) AS monetary
FROM user_purchase WHERE customer_id IS NOT NULL GROUP BY customer_id
"""

REPEAT_PURCHASE_GAP_SQL = """
WITH t AS (SELECT DISTINCT customer_id, invoice_date FROM user_purchase
           WHERE customer_id IS NOT NULL AND invoice_date IS NOT NULL 
             AND NOT coalesce(starts_with(invoice_number, 'C'), false)),
g AS (SELECT customer_id, invoice_date,
             epoch_us(invoice_date) - epoch_us(lag(invoice_date) OVER (PARTITION BY customer_id ORDER BY invoice_date)) AS gap
      FROM t)
SELECT CAST(customer_id AS BIGINT) AS customer_id, CAST(COUNT(*) AS BIGINT) AS purchase_times,
       (epoch_us(MAX(invoice_date)) - epoch_us(MIN(invoice_date))) / 86400000000.0 / (COUNT(*) - 1) AS avg_gap_days,
       MAX(gap) / 86400000000.0 AS max_gap_days
FROM g GROUP BY customer_id HAVING COUNT(*) >= 2
"""

DUPLICATE_PURCHASE_LINES_SQL = """
SELECT invoice_number, stock_code, detail, quantity, invoice_date, unit_price, customer_id, country,
       CAST(COUNT(*) AS BIGINT) AS copies
FROM user_purchase
GROUP BY invoice_number, stock_code, detail, quantity, invoice_date, unit_price, customer_id, country
HAVING COUNT(*) >= 2
"""

PURCHASE_QUALITY_REPORT_SQL = """
WITH c AS (
  SELECT CAST(COUNT(*) AS BIGINT) AS total_rows,
    CAST(COUNT(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS null_customer,
    CAST(COUNT(*) FILTER (WHERE quantity IS NULL) AS BIGINT) AS null_quantity,
    CAST(COUNT(*) FILTER (WHERE quantity <= 0) AS BIGINT) AS non_positive_quantity,
    CAST(COUNT(*) FILTER (WHERE unit_price IS NULL) AS BIGINT) AS null_price,
    CAST(COUNT(*) FILTER (WHERE unit_price = 0) AS BIGINT) AS zero_price,
    CAST(COUNT(*) FILTER (WHERE invoice_date IS NULL) AS BIGINT) AS null_invoice_date
  FROM user_purchase),
d AS (SELECT CAST(COUNT(*) AS BIGINT) AS n FROM (SELECT DISTINCT * FROM user_purchase) x)
SELECT 'null_customer' AS check_name, null_customer AS failing_rows, total_rows FROM c
UNION ALL SELECT 'null_quantity', null_quantity, total_rows FROM c
UNION ALL SELECT 'non_positive_quantity', non_positive_quantity, total_rows FROM c
UNION ALL SELECT 'null_price', null_price, total_rows FROM c
UNION ALL SELECT 'zero_price', zero_price, total_rows FROM c
UNION ALL SELECT 'null_invoice_date', null_invoice_date, total_rows FROM c
UNION ALL SELECT 'repeated_row', c.total_rows - d.n, c.total_rows FROM c, d
"""

CUSTOMER_REVIEW_AND_SPEND_SQL = f"""
WITH r AS (
  SELECT CAST(cid AS BIGINT) AS customer_id, CAST(COUNT(*) AS BIGINT) AS reviews,
         CAST(SUM(COALESCE(CASE WHEN regexp_matches(lower(review_str),
              '(^|[ \\t\\n\\x0B\\f\\r])(good|funny)([ \\t\\n\\x0B\\f\\r]|$)') THEN 1 ELSE 0 END, 0)) AS BIGINT) AS positive_reviews
  FROM movie_review WHERE cid IS NOT NULL GROUP BY cid),
p AS (
  SELECT CAST(customer_id AS BIGINT) AS customer_id, CAST(COUNT(*) AS BIGINT) AS purchase_lines,
         CAST(SUM({_VALUE}) AS DECIMAL(29,3)) AS amount_spent
  FROM user_purchase WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT COALESCE(r.customer_id, p.customer_id) AS customer_id,
       COALESCE(r.reviews, 0) AS reviews, COALESCE(r.positive_reviews, 0) AS positive_reviews,
       COALESCE(p.purchase_lines, 0) AS purchase_lines, p.amount_spent
FROM r FULL OUTER JOIN p ON r.customer_id = p.customer_id
"""

CUSTOMER_ACTIVITY_TIMELINE_SQL = f"""
WITH o AS (SELECT DISTINCT id_review AS review_id, CAST(cid AS BIGINT) AS customer_id FROM movie_review
           WHERE id_review IS NOT NULL AND cid IS NOT NULL),
d AS (SELECT review_id, MIN(log_date) AS f, MAX(log_date) AS l FROM ({REVIEW_LOGS_SQL}) rl
      WHERE review_id IS NOT NULL AND log_date IS NOT NULL GROUP BY review_id),
r AS (SELECT o.customer_id, MIN(d.f) AS first_review_activity, MAX(d.l) AS last_review_activity
      FROM o LEFT JOIN d ON o.review_id = d.review_id GROUP BY o.customer_id),
p AS (SELECT CAST(customer_id AS BIGINT) AS customer_id, MIN(invoice_date) AS first_purchase, MAX(invoice_date) AS last_purchase
      FROM user_purchase WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT COALESCE(r.customer_id, p.customer_id) AS customer_id, r.first_review_activity, r.last_review_activity,
       p.first_purchase, p.last_purchase
FROM r FULL OUTER JOIN p ON r.customer_id = p.customer_id
"""
