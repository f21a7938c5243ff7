"""Reports through time and recommendations, worked out by hand on rows made up for the test."""

import datetime as dt
from decimal import Decimal

from reviewhouse.plans.activity import customer_cohort_retention, review_counts_as_reported, spend_around_reviews
from reviewhouse.plans.warehouse import fact_movie_region_history, location_region_history

PURCHASE = "invoice_number string, stock_code string, quantity int, unit_price decimal(8,3), customer_id bigint, invoice_date timestamp_ntz"
REVIEW = "id_review bigint, cid bigint, review_str string"


def date(text):
    return dt.date.fromisoformat(text)


def purchase(day, quantity=1, customer=7, invoice="1", stock="a"):
    return (invoice, stock, quantity, Decimal("2.500"), customer, day and dt.datetime.fromisoformat(day))


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_spend_leaves_out_the_day_itself_and_counts_reviews_once(spark):
    reviews = spark.createDataFrame([(1, 7, "good"), (1, 7, "bad"), (2, 7, "dull"), (None, 7, "good"), (3, None, "good")], REVIEW)
    logs = spark.createDataFrame([(1, date("2021-05-31"))] * 3 + [(2, date("2021-06-01")), (None, date("2021-01-01")), (3, date("2021-01-01")), (2, None)],
                                 "review_id bigint, log_date date")
    bought = [purchase("2021-05-01 00:00:00"), purchase("2021-04-30 23:59:59"), purchase("2021-05-31 12:00:00"), purchase("2021-06-30 23:59:59", -2),
              purchase("2021-07-01 00:00:00", 4), purchase("2021-05-30 09:00:00", None), purchase("2021-05-30 09:00:00", customer=8), purchase(None)]
    got = spend_around_reviews(reviews, logs, spark.createDataFrame(bought, PURCHASE))
    assert rows(got) == sorted([(7, date("2021-05-31"), 1, Decimal("2.500"), Decimal("-5.000")),
                                (7, date("2021-06-01"), 0, Decimal("2.500"), Decimal("5.000"))], key=repr)


def test_reports_grow_month_by_month(spark):
    def log(day):
        return f"<reviewlog><log><logDate>{day}</logDate></log></reviewlog>"

    reviews = spark.createDataFrame([(1, 7, "good"), (2, 7, "dull"), (2, 7, "dull")], REVIEW)
    logs = spark.createDataFrame([
        (1, log("01-31-2021"), dt.datetime(2021, 1, 31, 23, 59)), (2, log("01-05-2021"), dt.datetime(2021, 3, 1)),
        (2, log("02-30-2021"), dt.datetime(2021, 1, 1)), (1, log("03-02-2021"), dt.datetime(2021, 2, 27)),  # dated after it landed
        (1, log("05-02-2021"), dt.datetime(2021, 2, 27)), (9, None, dt.datetime(2021, 4, 1))], "id_review bigint, log string, landed_at timestamp_ntz")
    expected = [("2021-01-01", "2021-01-01", 1, 1), ("2021-01-01", "2021-02-01", 1, 1), ("2021-01-01", "2021-03-01", 1, 3), ("2021-01-01", "2021-04-01", 1, 3),
                ("2021-03-01", "2021-03-01", 1, 1), ("2021-03-01", "2021-04-01", 1, 1)]
    assert rows(review_counts_as_reported(reviews, logs)) == sorted([(date(a), date(b), s, n) for a, b, s, n in expected], key=repr)


def test_cohorts_have_every_month(spark):
    bought = [purchase("2020-12-31 23:00:00"), purchase("2021-02-01 00:00:00"), purchase("2021-02-01 00:00:00"), purchase("2020-12-01 00:00:00", customer=8),
              purchase("2021-01-05 00:00:00", customer=9, invoice=None), purchase("2021-03-01 00:00:00", invoice="C1"), purchase("2021-03-01 00:00:00", customer=None)]
    got = customer_cohort_retention(spark.createDataFrame(bought, PURCHASE))
    december, january, price = date("2020-12-01"), date("2021-01-01"), Decimal("2.500")
    assert rows(got) == sorted([(december, 0, 2, 2, 1.0, 2 * price), (december, 1, 2, 0, 0.0, Decimal("0.000")), (december, 2, 2, 1, 0.5, 2 * price),
                                (january, 0, 1, 1, 1.0, price), (january, 1, 1, 0, 0.0, Decimal("0.000"))], key=repr)
    assert customer_cohort_retention(spark.createDataFrame([], PURCHASE)).count() == 0


def test_a_region_change_leaves_earlier_dates_alone(spark):
    changes = spark.createDataFrame([(1, "Ohio", "East", date("2021-02-01")), (3, "Ohio", "West", date("2021-03-01")), (2, "Ohio", "South", date("2021-03-01")),
                                     (4, "Ohio", "West", date("2021-04-01"))], "change_id bigint, state string, region string, valid_from date")
    days = ["2021-01-31", "2021-02-28", "2021-03-01", "2021-05-01"]
    logs = spark.createDataFrame([(1, date(d), "Ohio", "x", "x", "x") for d in days] + [(1, None, "Ohio", "x", "x", "x"), (1, date(days[0]), None, "x", "x", "x")],
                                 "review_id bigint, log_date date, location string, device string, os string, browser string")
    history = location_region_history(logs, changes).cache()
    versions = {r.id_location_region: tuple(r)[1:] for r in history.where("location is not null").collect()}
    # Of two changes on a day the later one counts, and a change to the same region starts nothing.
    assert versions == {1: ("Ohio", None, None, date("2021-01-31")), 2: ("Ohio", "East", date("2021-02-01"), date("2021-02-28")),
                        3: ("Ohio", "West", date("2021-03-01"), None)}
    dims = {f"dim_{n}": spark.createDataFrame([(1, "x")], f"id_dim_{n} bigint, {c} string") for n, c in (("devices", "device"), ("os", "os"), ("browser", "browser"))}
    dims["dim_date"] = spark.createDataFrame([(i, date(d)) for i, d in enumerate(days)], "id_dim_date bigint, log_date date")
    reviews = spark.createDataFrame([(1, 1), (1, 0)], "review_id bigint, positive_review int")
    got = fact_movie_region_history(reviews, logs, dims, history)
    assert rows(got.select("id_dim_date", "id_location_region", "review_score", "review_count")) == sorted(
        [(0, 1, 1, 2), (1, 2, 1, 2), (2, 3, 1, 2), (3, 3, 1, 2), (None, None, 1, 2), (0, None, 1, 2)], key=repr)
