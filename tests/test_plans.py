"""Physical plans: no Python evaluation or cartesian products in the core jobs, pruned scans, no needless shuffles."""

import pytest

from reviewhouse.plans import logs, purchases, reviews, warehouse
from reviewhouse.sources.files import read_landing

from .conftest import scale_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")
BAD_JOINS = ("CartesianProduct", "BroadcastNestedLoopJoin")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def optimized_of(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


CORE_JOBS = [
    reviews.classify_reviews_job, reviews.review_tokens_job, reviews.top_review_words_job,
    reviews.validate_review_input_job, logs.parse_review_logs_job, logs.flatten_log_entries_job,
    logs.log_quality_report_job, logs.shared_phone_numbers_job, logs.mask_log_pii_job,
    warehouse.review_score_by_region_season_job, warehouse.dim_date_own_year_seasons_job,
    purchases.invoice_totals_job, purchases.customer_rfm_job, purchases.repeat_purchase_gap_job,
    purchases.customer_review_and_spend_job, purchases.monthly_revenue_rollup_job,
]


@pytest.mark.parametrize("job", CORE_JOBS, ids=[j.__name__ for j in CORE_JOBS])
def test_no_python_and_no_cartesian(spark, job):
    plan = plan_of(job(spark, scale_dir("sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES), plan
    assert not any(node in plan for node in BAD_JOINS), plan


def test_parse_is_map_only(spark):
    df = logs.parse_review_logs(read_landing(spark, scale_dir("sf0.001"), "log_reviews"))
    assert "Exchange" not in plan_of(df)
    classify = reviews.classify_reviews(read_landing(spark, scale_dir("sf0.001"), "movie_review"))
    assert "Exchange" not in plan_of(classify)


def test_scans_read_only_needed_columns(spark):
    from reviewhouse.operators.aggregates import distinct_members
    plan = plan_of(distinct_members(spark.read.parquet(_stored_logs(spark)), ["device"]))
    assert "ReadSchema: struct<device:string>" in plan
    fact = warehouse.fact_customer_analytics(read_landing(spark, scale_dir("sf0.001"), "user_purchase"))
    assert "ReadSchema: struct<quantity:int,invoice_date:timestamp_ntz,unit_price:decimal(8,3),customer_id:bigint>" in plan_of(fact)


def test_filters_reach_the_scan(spark):
    df = purchases.customer_rfm(read_landing(spark, scale_dir("sf0.001"), "user_purchase"))
    assert "PushedFilters: [IsNotNull(customer_id)]" in plan_of(df)


def test_top_k_per_country_limits_before_shuffle(spark):
    df = purchases.customer_spend_rank_by_country(read_landing(spark, scale_dir("sf0.001"), "user_purchase"))
    assert "WindowGroupLimit" in plan_of(df) or "WindowGroupLimit" in optimized_of(df)


_LOGS = {}


def _stored_logs(spark):
    if "path" not in _LOGS:
        import tempfile
        path = tempfile.mkdtemp(prefix="stored-logs-") + "/logs"
        logs.parse_review_logs(read_landing(spark, scale_dir("sf0.001"), "log_reviews")).write.parquet(path)
        _LOGS["path"] = path
    return _LOGS["path"]


def test_movie_fact_plan_broadcasts_lookups_and_preaggregates(spark):
    stored = spark.read.parquet(_stored_logs(spark))
    regions = read_landing(spark, scale_dir("sf0.001"), "us_regions")
    import tempfile
    folder = tempfile.mkdtemp(prefix="dims-")
    dims = {}
    for name, df in warehouse.build_dimensions(stored, regions).items():
        df.write.parquet(f"{folder}/{name}")
        dims[name] = spark.read.parquet(f"{folder}/{name}")
    reviews_df = reviews.classify_reviews(read_landing(spark, scale_dir("sf0.001"), "movie_review"))
    fact = warehouse.fact_movie_analytics(reviews_df, stored, dims, checked_broadcast=True)
    plan = plan_of(fact)
    assert plan.count("BroadcastHashJoin") >= 5
    assert not any(node in plan for node in BAD_JOINS + PYTHON_NODES)
    optimized = optimized_of(fact)
    assert optimized.index("Join Inner") < optimized.rindex("Aggregate")
