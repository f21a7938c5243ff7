"""The demand forecast on rows made up for the test, and against simple forecasts on the shared tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from reviewhouse.plans.forecast import product_demand_forecast, product_demand_forecast_job, weekly_units

from .conftest import scale_dir


def test_huge_orders_and_later_sales_leave_the_forecast_alone(spark):
    def sale(day, quantity, stock="a", invoice="1"):
        return (invoice, stock, quantity, dt.datetime.fromisoformat(day))

    lines = [sale("2022-05-02", 4), sale("2022-05-08 23:00", 2), sale("2022-05-16", 6), sale("2022-05-29 23:59:59", 90_000),
             sale("2022-05-20", 50, invoice="C1"), sale("2022-05-03", -5, "b", None), sale("2022-05-30", 9, "c")]
    later = [sale("2022-05-30", 7), sale("2022-06-26 23:59:59", 1), sale("2022-06-27", 100)]
    schema = "invoice_number string, stock_code string, quantity int, invoice_date timestamp_ntz"
    got = {(r.stock_code, str(r.week)): (r.units_forecast, r.units_actual) for r in product_demand_forecast(spark.createDataFrame(lines + later, schema)).collect()}
    # Weeks of a: 6, 0, 6 and 90,000, which counts as three times the median of 6.
    assert got == {("a", "2022-05-30"): (7.5, 7), ("a", "2022-06-06"): (7.5, 0), ("a", "2022-06-13"): (7.5, 0), ("a", "2022-06-20"): (7.5, 1),
                   **{("b", w): (0.0, 0) for w in ("2022-05-30", "2022-06-06", "2022-06-13", "2022-06-20")}}


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_closer_than_nothing_and_than_the_week_before(spark, scale):
    rows = product_demand_forecast_job(spark, scale_dir(scale))
    before = weekly_units(spark.read.parquet(f"{scale_dir(scale)}/user_purchase.parquet")).where("week = '2022-05-23'").select("stock_code", F.col("units").alias("last"))
    off, nothing, naive = rows.join(before, "stock_code", "left").agg(*[F.sum((F.col("units_actual") - x) ** 2) for x in (
        F.col("units_forecast"), F.lit(0), F.coalesce("last", F.lit(0)))]).first()
    assert off < nothing and off < naive
