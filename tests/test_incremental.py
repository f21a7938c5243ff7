"""Incremental merges equal full rebuilds over all the data, while known keys and row ids stay put."""

import datetime as dt

from pyspark.sql import functions as F

from reviewhouse.functions.dates import ntz_literal
from reviewhouse.plans.incremental import merge_dimensions, merge_movie_fact, movie_fact_delta
from reviewhouse.plans.logs import parse_review_logs
from reviewhouse.plans.reviews import classify_reviews
from reviewhouse.plans.warehouse import build_dimensions, fact_customer_analytics, fact_movie_analytics
from reviewhouse.sources.files import read_landing

from .conftest import scale_dir

CUTOFF = dt.datetime(2021, 9, 1)


def split(spark):
    d = scale_dir("sf0.001")
    logs = read_landing(spark, d, "log_reviews")
    before = parse_review_logs(logs.where(F.col("landed_at") < ntz_literal(CUTOFF))).cache()
    after = parse_review_logs(logs.where(F.col("landed_at") >= ntz_literal(CUTOFF))).cache()
    return before, after, read_landing(spark, d, "us_regions"), classify_reviews(read_landing(spark, d, "movie_review")).cache()


def same_rows(a, b):
    return a.count() == b.count() and a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_merged_dimensions_keep_keys_and_cover_all_members(spark):
    before, after, regions, _ = split(spark)
    first = {k: v.cache() for k, v in build_dimensions(before, regions).items()}
    merged = merge_dimensions(first, after, regions)
    full = build_dimensions(before.unionByName(after), regions)
    for name, dim in merged.items():
        key = dim.columns[0]
        members = [c for c in first[name].columns]
        assert same_rows(first[name], dim.join(first[name].select(key), key).select(*members))
        ids = sorted(r[0] for r in dim.select(key).collect())
        assert ids == list(range(1, len(ids) + 1))
        cols = [c for c in full[name].columns if c != key]
        assert same_rows(dim.select(*cols), full[name].select(*cols))
        top = first[name].agg(F.max(key)).first()[0] or 0
        new = dim.where(F.col(key) > top).orderBy(key).select(cols[0]).collect()
        values = [r[0] for r in new]
        assert values == sorted(values, key=lambda v: (v is None, v))


def test_merged_movie_fact_equals_rebuild_and_keeps_ids(spark):
    before, after, regions, reviews = split(spark)
    first = {k: v.cache() for k, v in build_dimensions(before, regions).items()}
    fact = fact_movie_analytics(reviews, before, first).cache()
    merged_dims = {k: v.cache() for k, v in merge_dimensions(first, after, regions).items()}
    merged = merge_movie_fact(fact, movie_fact_delta(reviews, after, merged_dims)).cache()
    rebuilt = fact_movie_analytics(reviews, before.unionByName(after), merged_dims)
    measures = [c for c in rebuilt.columns if c != "id_fact_movie_analytics"]
    assert same_rows(merged.select(*measures), rebuilt.select(*measures))
    kept = fact.select("id_fact_movie_analytics").join(merged.select("id_fact_movie_analytics"), "id_fact_movie_analytics")
    assert kept.count() == fact.count()
    assert merged.select("id_fact_movie_analytics").distinct().count() == merged.count()


def test_refresh_rewrites_only_touched_months(spark):
    import os
    from urllib.parse import urlparse

    from reviewhouse.sources.files import replace_partitioned_table, replace_partitions

    def month_two_files():
        files = [urlparse(f).path for f in spark.table("t_incremental.monthly").inputFiles()]
        return {p: os.path.getmtime(p) for p in files if "year=2021/month=2/" in p}

    rows = [(1, 1, 2021, "1.000"), (2, 2, 2021, "2.000"), (3, None, None, "3.000")]
    fact = spark.createDataFrame(rows, "customer_id long, month long, year long, amount_spent string") \
        .withColumn("amount_spent", F.col("amount_spent").cast("decimal(29,3)"))
    replace_partitioned_table(fact, "t_incremental", "monthly", ["year", "month"])
    before = month_two_files()
    update = spark.createDataFrame([(1, 1, 2021, "5.000"), (4, None, None, "4.000")],
                                   "customer_id long, month long, year long, amount_spent string") \
        .withColumn("amount_spent", F.col("amount_spent").cast("decimal(29,3)"))
    replace_partitions(update, "t_incremental", "monthly")
    after = month_two_files()
    assert before == after and before
    got = sorted((r["customer_id"], str(r["amount_spent"])) for r in spark.table("t_incremental.monthly").collect())
    assert got == [(1, "5.000"), (2, "2.000"), (4, "4.000")]


def test_incremental_movie_fact_job_equals_rebuild(spark):
    from reviewhouse.plans.incremental import merge_movie_fact_incremental_job

    d = scale_dir("sf0.001")
    out = merge_movie_fact_incremental_job(spark, d, cutoff=CUTOFF, database="t_inc_job")
    dims = {name: spark.table(f"t_inc_job.{name}_merged") for name in
            ("dim_devices", "dim_os", "dim_location", "dim_browser", "dim_date")}
    logs = parse_review_logs(read_landing(spark, d, "log_reviews"))
    reviews = classify_reviews(read_landing(spark, d, "movie_review"))
    rebuilt = fact_movie_analytics(reviews, logs, dims)
    measures = [c for c in rebuilt.columns if c != "id_fact_movie_analytics"]
    assert same_rows(out.select(*measures), rebuilt.select(*measures))
    assert out.select("id_fact_movie_analytics").distinct().count() == out.count()
