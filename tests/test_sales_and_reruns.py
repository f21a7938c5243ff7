"""The sales star and reruns of past days, worked out by hand on rows made up for the test."""

import datetime as dt
from decimal import Decimal

import pytest
from reviewhouse.plans.sales import dim_country, dim_products, dim_sale_date, fact_sales

PURCHASE = ("invoice_number string, stock_code string, detail string, quantity int, invoice_date timestamp_ntz, unit_price decimal(8,3), "
            "customer_id bigint, country string")


def bought(stock="a", detail="mug", quantity=1, at="2021-12-30 04:00:00", customer=7, country="Peru"):
    return ("1", stock, detail, quantity, at and dt.datetime.fromisoformat(at), Decimal("2.500"), customer, country)


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_sales_star(spark):
    lines = spark.createDataFrame([bought(), bought(), bought(detail="cup"), bought("b", "pot"), bought("b", "pan"), bought("b", None), bought("b", None),
                                   bought("c", None, None), bought(None, "x", at=None, country=None)], PURCHASE)
    dims = {"dim_products": dim_products(lines), "dim_country": dim_country(lines), "dim_sale_date": dim_sale_date(lines)}
    assert rows(dims["dim_products"]) == [(1, "a", "mug"), (2, "b", "pan"), (3, "c", None), (4, None, "x")]
    assert rows(dims["dim_sale_date"]) == [(1, dt.date(2021, 12, 30), 30, 12, 2021, "winter"), (2, None, None, None, None, "winter")]
    assert rows(fact_sales(lines, dims)) == sorted([
        (1, 1, 1, 7, 3, 3, Decimal("7.500")), (1, 2, 1, 7, 4, 4, Decimal("10.000")), (1, 3, 1, 7, 1, None, None),
        (None, None, None, 7, 1, 1, Decimal("2.500"))], key=repr)
