"""A small hand-worked warehouse: dimensions, keys, facts, seasons and the ambiguous-region failure."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from reviewhouse.functions.dates import season_expr
from reviewhouse.plans.logs import parse_review_logs
from reviewhouse.plans.reviews import classify_reviews
from reviewhouse.plans.warehouse import (
    build_dimensions,
    fact_customer_analytics,
    fact_movie_analytics,
    review_log_pairs,
)

from .test_logs import SCHEMA, T0, doc, entry

REGION_SCHEMA = "state string, state_code string, region string, division string"


@pytest.fixture
def inputs(spark):
    # Made-up reviews and logs of a tiny warehouse.
    reviews = spark.createDataFrame(
        [(1, 10, "A GOOD film"), (2, 10, "so funny"), (3, 11, "It was good."), (4, 12, "not good at all"),
         (5, 13, "goodness me"), (6, 14, "dull")], "id_review long, cid long, review_str string")
    texas = doc(entry("03-21-2021", "Linux", "Texas", "Linux"))
    logs = spark.createDataFrame(
        [(1, texas, T0), (2, texas, T0), (3, texas, T0),
         (4, doc(entry("07-04-2022", "Mobile", "Atlantis", "Apple iOS")), T0),
         (5, doc(entry("12-21-2021", "Apple iOS", None, "Apple iOS")), T0),
         (7, doc(entry("06-22-2021", "Google Android", "Ohio", "Google Android")), T0)], SCHEMA)
    regions = spark.createDataFrame(
        [("Texas", "TX", "South", "West South Central"), ("Ohio", "OH", "Midwest", "East North Central"),
         ("Utah", "UT", "West", "Mountain")], REGION_SCHEMA)
    return classify_reviews(reviews), parse_review_logs(logs), regions


def test_dimensions(inputs):
    _, logs, regions = inputs
    dims = {k: [tuple(r) for r in v.orderBy(v.columns[0]).collect()] for k, v in build_dimensions(logs, regions).items()}
    assert dims["dim_date"] == [
        (1, dt.date(2021, 3, 21), 21, 3, 2021, "spring"), (2, dt.date(2021, 6, 22), 22, 6, 2021, "summer"),
        (3, dt.date(2021, 12, 21), 21, 12, 2021, "autumn"), (4, dt.date(2022, 7, 4), 4, 7, 2022, "winter")]
    assert dims["dim_location"] == [(1, "Atlantis", None), (2, "Ohio", "Midwest"), (3, "Texas", "South"), (4, None, None)]
    assert dims["dim_devices"] == [(1, "Apple iOS"), (2, "Google Android"), (3, "Linux"), (4, "Mobile")]
    assert dims["dim_os"] == [(1, "Apple iOS"), (2, "Google Android"), (3, "Linux")]
    assert dims["dim_browser"] == [(1, "Google Chrome"), (2, "Mozilla Firefox"), (3, "Opera"), (4, "Safari")]


def test_movie_fact(inputs):
    reviews, logs, regions = inputs
    fact = fact_movie_analytics(reviews, logs, build_dimensions(logs, regions))
    rows = fact.collect()
    got = sorted((tuple(r)[1:] for r in rows), key=repr)
    assert got == sorted([(1, 3, 3, 3, 2, 2, 3), (4, 1, 4, 1, 3, 1, 1), (3, None, 1, 1, 4, 0, 1)], key=repr)
    ids = [r["id_fact_movie_analytics"] for r in rows]
    assert len(set(ids)) == len(ids)
    assert all(len(i) == 36 and i == i.lower() for i in ids)


def test_pair_counts_equal_row_level_join(inputs, spark):
    reviews, logs, _ = inputs
    doubled = reviews.unionByName(reviews.where(F.col("review_id") == 1))
    pairs = review_log_pairs(doubled, logs.unionByName(logs.where(F.col("review_id") == 1)))
    total = pairs.agg(F.sum("review_count"), F.sum("review_score")).first()
    joined = doubled.join(logs.unionByName(logs.where(F.col("review_id") == 1)), "review_id")
    assert total[0] == joined.count()
    assert total[1] == joined.agg(F.sum("positive_review")).first()[0]


def test_ambiguous_location_fails(inputs, spark):
    reviews, logs, regions = inputs
    twice = regions.unionByName(spark.createDataFrame([("Texas", "TX", "West", "x")], REGION_SCHEMA))
    with pytest.raises(Exception, match="more than one"):
        fact_movie_analytics(reviews, logs, build_dimensions(logs, twice)).collect()
    same = regions.unionByName(spark.createDataFrame([("Texas", "TX", "South", "y")], REGION_SCHEMA))
    assert build_dimensions(logs, same)["dim_location"].count() == 4


@pytest.mark.parametrize("day,season", [
    ("2021-03-20", "winter"), ("2021-03-21", "spring"), ("2021-06-21", "spring"), ("2021-06-22", "summer"),
    ("2021-09-23", "summer"), ("2021-09-24", "autumn"), ("2021-12-21", "autumn"), ("2021-12-22", "winter"),
    ("2022-04-01", "winter"), (None, "winter"),
])
def test_seasons(spark, day, season):
    df = spark.createDataFrame([(day,)], "d string").select(F.to_date("d").alias("d"))
    assert df.select(season_expr(F.col("d"))).first()[0] == season


def test_own_year_seasons(spark):
    df = spark.createDataFrame([("2022-04-01",), ("2020-12-22",)], "d string").select(F.to_date("d").alias("d"))
    assert [r[0] for r in df.select(season_expr(F.col("d"), None)).collect()] == ["spring", "winter"]


def test_customer_fact(spark):
    rows = [
        (10, dt.datetime(2010, 12, 1, 8), 6, Decimal("2.550")), (10, dt.datetime(2010, 12, 31, 23, 59, 59), -2, Decimal("2.550")),
        (10, dt.datetime(2011, 1, 1), 1, Decimal("1.235")), (None, dt.datetime(2010, 12, 5, 10), 3, Decimal("0.100")),
        (11, dt.datetime(2010, 12, 6, 10), None, Decimal("4.000")),
    ]
    df = spark.createDataFrame(rows, "customer_id long, invoice_date timestamp_ntz, quantity int, unit_price decimal(8,3)")
    got = sorted((tuple(r) for r in fact_customer_analytics(df).collect()), key=repr)
    assert got == sorted([(10, 12, 2010, Decimal("10.200")), (10, 1, 2011, Decimal("1.235")),
                          (None, 12, 2010, Decimal("0.300")), (11, 12, 2010, None)], key=repr)
    assert str(fact_customer_analytics(df).schema["amount_spent"].dataType) == "DecimalType(29,3)"
