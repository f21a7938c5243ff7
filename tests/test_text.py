"""Tokens, stop words and keyword labels against Spark ML's own text transformers."""

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml.feature import StopWordsRemover, Tokenizer
from pyspark.sql import functions as F

from reviewhouse.functions.text import ENGLISH_STOP_WORDS, keyword_match_expr, tokens_expr
from reviewhouse.plans.reviews import classify_reviews, review_tokens

WS = " \t\n\r\f\x0b"


def test_stop_words_equal_spark_default(spark):
    assert list(ENGLISH_STOP_WORDS) == StopWordsRemover.loadDefaultStopWords("english")


@pytest.mark.parametrize("text,expected", [
    ("Red\t\tFox. ", ["red", "", "fox."]),
    ("", [""]),
    ("   ", []),
    (" \n lead", ["", "", "", "lead"]),
    ("A GOOD film", ["a", "good", "film"]),
    (None, None),
])
def test_tokens_edge_cases(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(tokens_expr(F.col("t")).alias("x")).first()["x"] == expected


texts = st.text(alphabet=st.sampled_from(list("abgodfunyGODFUNY.é") + list(WS) + [" ", "ｇ"]), max_size=25)


@settings(max_examples=60, deadline=None)
@given(st.lists(texts, min_size=1, max_size=20))
def test_tokens_and_words_match_ml_transformers(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id_review long, review_str string")
    ml = StopWordsRemover(inputCol="tok", outputCol="words").transform(
        Tokenizer(inputCol="review_str", outputCol="tok").transform(df))
    expected = {r["id_review"]: (r["tok"], r["words"]) for r in ml.collect()}
    ours = review_tokens(df).collect()
    for r in ours:
        assert (r["tokens"], r["words"]) == expected[r["review_id"]]


@settings(max_examples=60, deadline=None)
@given(st.lists(texts, min_size=1, max_size=20))
def test_keyword_scan_equals_token_comparison(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    tokens = tokens_expr(F.col("t"))
    token_flag = F.arrays_overlap(tokens, F.array(F.lit("good"), F.lit("funny")))
    rows = df.select(token_flag.alias("a"), keyword_match_expr(F.col("t"), ["good", "funny"]).alias("b")).collect()
    for r in rows:
        assert bool(r["a"]) == bool(r["b"])


def test_classify_reviews_labels(spark):
    # Made-up review texts covering the keyword rule's edge cases.
    rows = [
        (1, 10, "A GOOD film"), (2, 10, "so funny"), (3, 11, "It was good."), (4, 12, "not good at all"),
        (5, 13, "goodness me"), (6, 14, "dull"), (7, 15, None), (8, 15, ""), (9, 16, "unfunny"),
        (10, 16, "ｇｏｏｄ"), (11, 17, "good film"), (12, None, "\tGood\r\n"), (None, 18, "funny"),
        (2, 10, "so funny"),
    ]
    df = spark.createDataFrame(rows, "id_review long, cid long, review_str string")
    as_of = dt.datetime(2024, 1, 2, 3, 4, 5, tzinfo=dt.timezone.utc)
    out = classify_reviews(df, as_of=as_of).collect()
    assert len(out) == len(rows)
    labels = sorted((r["review_id"] if r["review_id"] is not None else -1, r["positive_review"]) for r in out)
    assert labels == sorted([(1, 1), (2, 1), (2, 1), (3, 0), (4, 1), (5, 0), (6, 0), (7, 0), (8, 0), (9, 0),
                             (10, 0), (11, 0), (12, 1), (-1, 1)])
    assert {r["inserted_date"] for r in out} == {as_of.replace(tzinfo=None)}
