"""Units of each product that will be sold in the coming weeks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewhouse.sources.files import read_landing

WEEKS_AHEAD = 4


def weekly_units(purchases: DataFrame) -> DataFrame:
    """(stock_code, week, units) of all sales, by the Monday of their week; cancelled lines (invoice ``C...``) are no sales."""
    sold = purchases.where("stock_code is not null and quantity is not null and invoice_date is not null"
                           " and (invoice_number is null or not startswith(invoice_number, 'C'))")
    return sold.groupBy("stock_code", F.trunc(F.to_date("invoice_date"), "week").alias("week")).agg(F.sum("quantity").alias("units"))


def product_demand_forecast(purchases: DataFrame, first_week: dt.date = dt.date(2022, 5, 30), memory_weeks: int = 26, cap: float = 3.0) -> DataFrame:
    """Forecast and actual units of each product sold before ``first_week`` (a Monday), for the four weeks from then on.

    The forecast is the mean of the last ``memory_weeks`` weeks, or of those since the first sale. Weeks without sales count as 0, and
    a week counts at most ``cap`` times the product's median week with sales, so that one huge order doesn't raise the forecast
    for half a year. In earlier four-week periods these defaults came closer to the sales than shorter memories and looser caps did.
    """
    first, week = F.lit(first_week), F.col("week")
    recent = (week < first) & (week >= F.date_sub(first, 7 * memory_weeks))
    ahead = (week >= first) & (week < F.date_add(first, 7 * WEEKS_AHEAD))
    products = weekly_units(purchases).groupBy("stock_code").agg(
        F.min("week").alias("first_sale"), F.median(F.when((week < first) & (F.col("units") > 0), F.col("units"))).alias("typical"),
        F.collect_list(F.when(recent, F.col("units"))).alias("recent"), F.collect_list(F.when(ahead, F.struct("week", "units"))).alias("ahead"),
    ).where(F.col("first_sale") < first)
    most = F.coalesce("typical", F.lit(0.0)) * cap
    total = F.aggregate("recent", F.lit(0.0), lambda sum_, units: sum_ + F.greatest(F.least(units.cast("double"), most), F.lit(0.0)))
    weeks = F.least(F.lit(memory_weeks), F.date_diff(first, F.col("first_sale")) / 7)
    coming = F.explode(F.array(*[F.date_add(first, 7 * n) for n in range(WEEKS_AHEAD)]))
    rows = products.select("stock_code", coming.alias("week"), (total / weeks).alias("units_forecast"), "ahead")
    sold = F.get(F.filter("ahead", lambda a: a["week"] == F.col("week")), F.lit(0))["units"]
    return rows.select("stock_code", "week", "units_forecast", F.coalesce(sold, F.lit(0)).cast("bigint").alias("units_actual"))


def product_demand_forecast_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return product_demand_forecast(read_landing(spark, source_dir, "user_purchase"))


# ---- the same results as DuckDB SQL (checked by the tests) ---------------------------------

PRODUCT_DEMAND_FORECAST_SQL = """
WITH w AS (SELECT stock_code, CAST(date_trunc('week', invoice_date) AS DATE) AS week, SUM(quantity) AS units FROM user_purchase
           WHERE stock_code IS NOT NULL AND quantity IS NOT NULL AND invoice_date IS NOT NULL
             AND (invoice_number IS NULL OR NOT starts_with(invoice_number, 'C')) GROUP BY 1, 2),
p AS (SELECT stock_code, MIN(week) AS first_sale, COALESCE(MEDIAN(units) FILTER (units > 0), 0) AS typical
      FROM w WHERE week < DATE '2022-05-30' GROUP BY 1),
f AS (SELECT p.stock_code, COALESCE(SUM(GREATEST(LEAST(w.units, 3 * p.typical), 0)) FILTER (w.units IS NOT NULL), 0)
             / LEAST(26, (DATE '2022-05-30' - ANY_VALUE(p.first_sale)) / 7) AS units_forecast
      FROM p LEFT JOIN w ON w.stock_code = p.stock_code AND w.week >= DATE '2022-05-30' - 182 AND w.week < DATE '2022-05-30' GROUP BY 1),
h AS (SELECT DATE '2022-05-30' + CAST(7 * i AS INTEGER) AS week FROM range(4) t(i))
SELECT f.stock_code, h.week, CAST(f.units_forecast AS DOUBLE) AS units_forecast, CAST(COALESCE(w.units, 0) AS BIGINT) AS units_actual
FROM f CROSS JOIN h LEFT JOIN w ON w.stock_code = f.stock_code AND w.week = h.week
"""
