"""Erasing customers from stored datasets; all rows are made up for the test."""

import glob

import duckdb
import pytest

from reviewhouse.plans import erasure
from reviewhouse.session import shared_scratch

REVIEWS = [(1, 7, "mine"), (1, 7, "mine"), (1, None, "same id, no customer"), (1, 8, "same id, someone else"), (2, 8, "theirs"),
           (None, 7, "mine without id"), (None, None, "nobody's"), (3, None, "no customer")]
LOGS = [(1, "<a/>"), (1, None), (2, "<b/>"), (None, "<c/>"), (9, "<d/>")]
PURCHASES = [(7, 5), (7, None), (8, 1), (None, 2)]


@pytest.fixture
def stored(spark):
    root = shared_scratch(spark, "erasure-test").removeprefix("file:")
    tables = {"movie_review": spark.createDataFrame(REVIEWS, "id_review bigint, cid bigint, review_str string"),
              "log_reviews": spark.createDataFrame(LOGS, "id_review bigint, log string"),
              "user_purchase": spark.createDataFrame(PURCHASES, "customer_id bigint, quantity int"),
              "fact_customer_analytics": spark.createDataFrame([(7, 1), (8, 1)], "customer_id bigint, month int")}
    for name, column in erasure.DATASETS.items():
        erasure.store_in_parts(tables[name], f"{root}/{name}", column, parts=3)
    return root


def rows(spark, root, name):
    return sorted((tuple(r) for r in spark.read.parquet(f"{root}/{name}").drop("part").collect()), key=repr)


def erase(spark, root, *ids):
    report = erasure.erase_customers(spark, root, spark.createDataFrame([(i,) for i in ids], "customer_id bigint")).collect()
    return {r.dataset: (r.rows_removed, r.rows_left) for r in report}


def test_erased_rows_and_their_files_are_gone(spark, stored):
    assert erase(spark, stored, 7, 404, None) == {
        "movie_review": (4, 4), "log_reviews": (2, 3), "user_purchase": (2, 2), "fact_customer_analytics": (1, 1)}
    assert rows(spark, stored, "movie_review") == sorted([REVIEWS[3], REVIEWS[4], REVIEWS[6], REVIEWS[7]], key=repr)
    assert rows(spark, stored, "log_reviews") == sorted(LOGS[2:], key=repr)
    files = glob.glob(f"{stored}/movie_review/**/*.parquet", recursive=True, include_hidden=True)
    assert files and not any(duckdb.sql(f"select * from read_parquet('{f}') where cid = 7").fetchall() for f in files)
    assert all(n == 0 for n, _ in erase(spark, stored, 7).values())


def test_all_customers_can_go(spark, stored):
    assert erase(spark, stored, 7, 8) == {
        "movie_review": (6, 2), "log_reviews": (3, 2), "user_purchase": (3, 1), "fact_customer_analytics": (2, 0)}
    assert rows(spark, stored, "fact_customer_analytics") == []


def test_failed_write_names_the_kept_rows(spark, stored, monkeypatch):
    frame = type(spark.range(1))
    hint = frame.hint

    def fail(df, name, *columns):
        if name == "rebalance":
            raise OSError("disk full")
        return hint(df, name, *columns)

    monkeypatch.setattr(frame, "hint", fail)
    with pytest.raises(erasure.ErasureError, match="kept-rows"):
        erase(spark, stored, 7)
