"""Review jobs: keyword sentiment labels, tokens, word statistics and input checks."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewhouse.functions.audit import audit_timestamp_expr
from reviewhouse.functions.text import (
    DEFAULT_KEYWORDS,
    ENGLISH_STOP_WORDS,
    WHITESPACE_CLASS,
    positive_label_expr,
    stop_words_filter_expr,
    tokens_expr,
)
from reviewhouse.operators.sketches import heavy_hitters
from reviewhouse.operators.windows import top_n
from reviewhouse.sources.files import read_landing


def classify_reviews(reviews: DataFrame, keywords: Iterable[str] = DEFAULT_KEYWORDS,
                     as_of: dt.datetime | None = None,
                     stop_words: Iterable[str] = ENGLISH_STOP_WORDS) -> DataFrame:
    """Label each review 1 when a non-stop-word token equals a keyword, else 0, and stamp the run's instant.

    One output row per input row; NULL text is labelled 0. The stop words are removed from the
    keyword list rather than from every row's tokens, which gives the same labels with less work.
    """
    return reviews.select(
        F.col("id_review").cast("long").alias("review_id"),
        F.col("cid").cast("long").alias("customer_id"),
        audit_timestamp_expr(as_of).alias("inserted_date"),
        positive_label_expr(F.col("review_str"), tuple(keywords), tuple(stop_words)).cast("int").alias("positive_review"),
    )


def review_tokens(reviews: DataFrame, stop_words: Iterable[str] = ENGLISH_STOP_WORDS) -> DataFrame:
    """Tokens of each review and the same tokens without stop words (order, repeats, empties kept)."""
    tokens = tokens_expr(F.col("review_str"))
    return reviews.select(
        F.col("id_review").cast("long").alias("review_id"),
        tokens.alias("tokens"),
        stop_words_filter_expr(tokens, tuple(stop_words)).alias("words"),
    )


def review_words(reviews: DataFrame) -> DataFrame:
    """One row per non-empty, non-stop-word token occurrence, column ``word``."""
    words = stop_words_filter_expr(tokens_expr(F.col("review_str")))
    return reviews.select(F.explode(words).alias("word")).where(F.col("word") != "")


def top_review_words(reviews: DataFrame, n: int = 100) -> DataFrame:
    """The n most frequent non-stop words: rank by occurrences descending, then word ascending."""
    counts = review_words(reviews).groupBy("word").agg(F.count(F.lit(1)).alias("occurrences"))
    ranked = top_n(counts, [F.col("occurrences").desc(), F.col("word").asc()], n)
    return ranked.select(F.col("rank").cast("int"), "word", "occurrences")


def approx_top_review_words(reviews: DataFrame, n: int = 100, capacity: int = 4000) -> DataFrame:
    """The most frequent non-stop words from bounded-memory summaries (estimates within N/(capacity+1))."""
    estimates = heavy_hitters(review_words(reviews), "word", capacity).withColumnRenamed("item", "word")
    ranked = top_n(estimates, [F.col("est").desc(), F.col("word").asc()], n)
    return ranked.select(F.col("rank").cast("int"), "word", F.col("est").cast("long"))


def review_sentiment_by_customer(reviews: DataFrame) -> DataFrame:
    """Per customer (NULL as one group): reviews written, how many are positive, and the share."""
    labelled = reviews.select(F.col("cid").cast("long").alias("customer_id"),
                              positive_label_expr(F.col("review_str")).alias("pos"))
    return labelled.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.sum("pos").cast("long").alias("positive_reviews"),
    ).withColumn("positive_share", F.col("positive_reviews") / F.col("reviews"))


def validate_review_input(reviews: DataFrame) -> DataFrame:
    """Six data-quality checks over the review input, one row each, with the total row count.

    All counts come from grouping identical rows: each distinct row carries its number of copies,
    so NULL, blank and repeat counts are sums over copies, and a conflicting id is a non-NULL id
    with two or more distinct (cid, text) versions. Two aggregations, no join; texts are compared by their SHA-256, so
    none is shuffled.
    """
    blank = F.col("review_str").isNotNull() & F.col("review_str").rlike("^" + WHITESPACE_CLASS + "*\\z")

    def copies_where(cond):
        return F.sum(F.when(cond, F.col("copies")).otherwise(F.lit(0)))

    per_id = (
        reviews.select("id_review", "cid", F.sha2("review_str", 256).alias("digest"), blank.alias("blank"))
        .groupBy("id_review", "cid", "digest", "blank").agg(F.count(F.lit(1)).alias("copies"))
        .groupBy("id_review").agg(
            F.count(F.lit(1)).alias("versions"),
            F.sum("copies").alias("rows"),
            copies_where(F.col("cid").isNull()).alias("null_cid"),
            copies_where(F.col("digest").isNull()).alias("null_text"),
            copies_where(F.col("blank")).alias("blank_text"),
        )
    )
    totals = per_id.agg(
        F.sum("rows").alias("total_rows"),
        F.sum(F.when(F.col("id_review").isNull(), F.col("rows")).otherwise(F.lit(0))).alias("null_id_review"),
        F.sum("null_cid").alias("null_cid"),
        F.sum("null_text").alias("null_text"),
        F.sum("blank_text").alias("blank_text"),
        F.sum(F.col("rows") - F.col("versions")).alias("repeated_row"),
        F.count(F.when(F.col("id_review").isNotNull() & (F.col("versions") >= 2), F.lit(1))).alias("conflicting_id"),
    )
    checks = ["null_id_review", "null_cid", "null_text", "blank_text", "repeated_row", "conflicting_id"]
    return check_rows(totals, checks)


def check_rows(totals: DataFrame, checks: list[str]) -> DataFrame:
    """Turn a one-row aggregate of check counts into one (check_name, failing_rows, total_rows) row per check."""
    return totals.select(
        F.inline(F.array(*[
            F.struct(F.lit(c).alias("check_name"),
                     F.coalesce(F.col(c), F.lit(0)).cast("long").alias("failing_rows"),
                     F.coalesce(F.col("total_rows"), F.lit(0)).cast("long").alias("total_rows"))
            for c in checks
        ]))
    )


# ---- jobs over a folder of landing tables -------------------------------------------------


def classify_reviews_job(spark: SparkSession, source_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    return classify_reviews(read_landing(spark, source_dir, "movie_review", spread=True), as_of=as_of)


def review_tokens_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return review_tokens(read_landing(spark, source_dir, "movie_review", spread=True))


def top_review_words_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return top_review_words(read_landing(spark, source_dir, "movie_review", spread=True))


def review_sentiment_by_customer_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return review_sentiment_by_customer(read_landing(spark, source_dir, "movie_review"))


def approx_top_review_words_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_top_review_words(read_landing(spark, source_dir, "movie_review", spread=True))


def validate_review_input_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return validate_review_input(read_landing(spark, source_dir, "movie_review"))


# ---- the same results as DuckDB SQL over the landing tables (checked by the tests) ---------

# A review is positive when 'good' or 'funny' stands between whitespace characters or text ends.
POSITIVE_REVIEW_SQL_EXPR = (
    "CASE WHEN regexp_matches(lower(review_str), "
    "'(^|[ \\t\\n\\x0B\\f\\r])(good|funny)([ \\t\\n\\x0B\\f\\r]|$)') THEN 1 ELSE 0 END"
)

REVIEW_SENTIMENT_BY_CUSTOMER_SQL = f"""
SELECT CAST(cid AS BIGINT) AS customer_id,
       CAST(COUNT(*) AS BIGINT) AS reviews,
       CAST(SUM(pos) AS BIGINT) AS positive_reviews,
       CAST(SUM(pos) AS DOUBLE) / COUNT(*) AS positive_share
FROM (SELECT cid, COALESCE({POSITIVE_REVIEW_SQL_EXPR}, 0) AS pos FROM movie_review) t
GROUP BY cid
"""

VALIDATE_REVIEW_INPUT_SQL = """
WITH c AS (
  SELECT
    CAST(COUNT(*) AS BIGINT) AS total_rows,
    CAST(COUNT(*) FILTER (WHERE id_review IS NULL) AS BIGINT) AS null_id_review,
    CAST(COUNT(*) FILTER (WHERE cid IS NULL) AS BIGINT) AS null_cid,
    CAST(COUNT(*) FILTER (WHERE review_str IS NULL) AS BIGINT) AS null_text,
    CAST(COUNT(*) FILTER (WHERE review_str IS NOT NULL
         AND regexp_matches(review_str, '^[ \\t\\n\\x0B\\f\\r]*$')) AS BIGINT) AS blank_text
  FROM movie_review),
d AS (SELECT CAST(COUNT(*) AS BIGINT) AS n FROM (SELECT DISTINCT id_review, cid, review_str FROM movie_review) x),
k AS (SELECT CAST(COUNT(*) AS BIGINT) AS n FROM (
        SELECT id_review FROM (SELECT DISTINCT id_review, cid, review_str FROM movie_review WHERE id_review IS NOT NULL) y
        GROUP BY id_review HAVING COUNT(*) >= 2) z)
SELECT 'null_id_review' AS check_name, null_id_review AS failing_rows, total_rows FROM c
UNION ALL SELECT 'null_cid', null_cid, total_rows FROM c
UNION ALL SELECT 'null_text', null_text, total_rows FROM c
UNION ALL SELECT 'blank_text', blank_text, total_rows FROM c
UNION ALL SELECT 'repeated_row', c.total_rows - d.n, c.total_rows FROM c, d
UNION ALL SELECT 'conflicting_id', k.n, c.total_rows FROM c, k
"""

_STOP_WORDS_SQL = "[" + ", ".join("'" + w.replace("'", "''") + "'" for w in ENGLISH_STOP_WORDS) + "]"
# Tokens in DuckDB: trailing whitespace stripped, split at each whitespace character.
_TOKENS_SQL = """CASE WHEN review_str IS NULL THEN NULL
     WHEN review_str <> '' AND regexp_matches(review_str, '^[ \\t\\n\\x0B\\f\\r]+$') THEN CAST([] AS VARCHAR[])
     ELSE string_split_regex(regexp_replace(lower(review_str), '[ \\t\\n\\x0B\\f\\r]+$', ''), '[ \\t\\n\\x0B\\f\\r]') END"""

REVIEW_TOKENS_SQL = f"""
SELECT CAST(id_review AS BIGINT) AS review_id, tokens,
       list_filter(tokens, lambda t: NOT list_contains({_STOP_WORDS_SQL}, t)) AS words
FROM (SELECT id_review, {_TOKENS_SQL} AS tokens FROM movie_review) t
"""

TOP_REVIEW_WORDS_SQL = f"""
WITH w AS (SELECT unnest(words) AS word FROM ({REVIEW_TOKENS_SQL}) t),
c AS (SELECT word, CAST(COUNT(*) AS BIGINT) AS occurrences FROM w WHERE word <> '' GROUP BY word)
SELECT CAST(row_number() OVER (ORDER BY occurrences DESC, word ASC) AS INTEGER) AS rank, word, occurrences
FROM c ORDER BY occurrences DESC, word ASC LIMIT 100
"""
