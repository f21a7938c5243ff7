"""Shared operators: dense surrogate keys, positional zip and checked broadcasts."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from reviewhouse.operators.joins import broadcast_if_small
from reviewhouse.operators.reshape import zip_explode
from reviewhouse.operators.windows import assign_surrogate_keys


def test_surrogate_keys_match_a_global_row_number(spark):
    rows = [(f"m{i % 997:04d}" if i % 13 else None, i % 3 if i % 5 else None) for i in range(5000)]
    members = spark.createDataFrame(rows, "a string, b int").distinct().repartition(7)
    keyed = assign_surrogate_keys(members, "k", ["a", "b"])
    reference = members.select(
        F.row_number().over(Window.orderBy(F.asc_nulls_last("a"), F.asc_nulls_last("b"))).cast("long").alias("k"), "a", "b")
    got, expected = keyed.collect(), reference.collect()
    assert sorted(map(tuple, got), key=lambda r: r[0]) == sorted(map(tuple, expected), key=lambda r: r[0])


def test_surrogate_keys_of_nothing(spark):
    empty = spark.createDataFrame([], "a string")
    assert assign_surrogate_keys(empty, "k", ["a"]).count() == 0


def test_zip_explode_pads_and_keeps_id_on_first_row(spark):
    df = spark.createDataFrame([(1, ["a", "b"], ["x"]), (2, [], []), (3, None, ["y"])], "id long, p array<string>, q array<string>")
    rows = sorted((tuple(r) for r in zip_explode(df, "id", ["p", "q"]).collect()), key=repr)
    assert rows == sorted([(1, "a", "x"), (None, "b", None), (2, None, None)], key=repr)


def test_broadcast_only_when_small(spark):
    small = spark.range(10)
    big = spark.range(100)
    plan = small.join(broadcast_if_small(small, 10), "id")._jdf.queryExecution().executedPlan().toString()
    assert "Broadcast" in plan
    assert broadcast_if_small(big, 10) is big


def test_review_join_and_measures(spark):
    from reviewhouse.operators.aggregates import review_measures
    from reviewhouse.operators.joins import join_reviews_logs
    reviews = spark.createDataFrame([(1, 1), (1, 1), (2, 0), (None, 1)], "review_id long, positive_review int")
    logs = spark.createDataFrame([(1, "a"), (2, "a"), (2, "b"), (3, "a"), (None, "a")], "review_id long, device string")
    pairs = join_reviews_logs(reviews, logs)
    assert pairs.count() == 4
    got = {r["device"]: (r["review_score"], r["review_count"]) for r in review_measures(pairs, ["device"]).collect()}
    assert got == {"a": (2, 3), "b": (0, 1)}


def test_micros_between_ignores_clock_changes(spark):
    from pyspark.sql import functions as F

    from reviewhouse.functions.dates import micros_between

    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        row = spark.sql("select timestamp_ntz'2022-03-13 00:00:00' a, timestamp_ntz'2022-03-13 02:30:00.5' b").select(
            micros_between(F.col("a"), F.col("b")).alias("ab"), micros_between(F.col("b"), F.col("a")).alias("ba")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert row.ab == 9_000_500_000 and row.ba == -9_000_500_000
