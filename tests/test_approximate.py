"""Approximate reports stay within their error bounds of the exact answers."""

import math

from pyspark.sql import functions as F

from reviewhouse.plans import logs, purchases
from reviewhouse.sources.files import read_landing


def within(estimates, exact):
    exact = dict(exact)
    assert len(estimates) == len(exact)
    return all(abs(n - exact[k]) <= 0.15 * exact[k] for k, n in estimates)


def test_distinct_customers_per_country(spark, medium_dir):
    lines = read_landing(spark, medium_dir, "user_purchase")
    exact = lines.groupBy("country").agg(F.count_distinct("customer_id")).collect()
    assert within(purchases.distinct_customers_per_country_approx_job(spark, medium_dir).collect(), exact)


def test_distinct_ips_per_location(spark, medium_dir):
    rows = logs.parse_review_logs_job(spark, medium_dir)
    exact = rows.groupBy("location").agg(F.count_distinct("ip")).collect()
    assert within(logs.distinct_ips_per_location_approx_job(spark, medium_dir).collect(), exact)


def test_invoice_total_quantiles(spark, medium_dir):
    totals = purchases.invoice_totals(read_landing(spark, medium_dir, "user_purchase"))
    values = sorted(float(r.total) for r in totals.where("not is_cancellation and total is not null").collect())
    n = len(values)
    found = purchases.invoice_total_quantiles_approx_job(spark, medium_dir).collect()
    assert [r.quantile for r in found] == [0.5, 0.9, 0.99]
    for q, total in found:
        low, high = max(1, math.floor((q - 0.01) * n)), min(n, math.ceil((q + 0.01) * n))
        assert values[low - 1] <= total <= values[high - 1]
