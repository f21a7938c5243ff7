"""The streaming jobs: flattening and classifying as data lands, and continuously updated counts."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewhouse.functions.text import positive_label_expr
from reviewhouse.plans.logs import REVIEW_LOGS_SQL, parse_review_logs
from reviewhouse.plans.reviews import POSITIVE_REVIEW_SQL_EXPR, classify_reviews
from reviewhouse.plans.warehouse import fact_customer_analytics
from reviewhouse.schemas import CLASSIFIED_MOVIE_REVIEW, REVIEW_LOGS
from reviewhouse.session import shared_scratch
from reviewhouse.sources.files import read_landing
from reviewhouse.streaming.core import (
    append_to_files,
    current_from_changes,
    emit_changes,
    landing_stream,
    run_to_completion,
)

DAY_COUNTS_SCHEMA = "log_date date, location string, entries bigint"
SPEND_SCHEMA = "customer_id bigint, month bigint, year bigint, amount_spent decimal(29,3)"
SENTIMENT_SCHEMA = "log_date date, review_score bigint, review_count bigint"
DEDUPE_SCHEMA = "id_review bigint, log string, landed_at timestamp_ntz"


def _dirs(work_dir: str) -> tuple[str, str]:
    return os.path.join(work_dir, "output"), os.path.join(work_dir, "checkpoint")


# ---- plans over streaming inputs ------------------------------------------------------------
# Each takes the streaming landing DataFrame(s) and returns the streaming result. Start them with
# ``append_to_files`` (appending plans) or ``emit_changes`` (aggregating plans); pass
# ``available_now=False`` and a processing-time trigger to keep a query running continuously.


def daily_log_counts_plan(log_stream: DataFrame) -> DataFrame:
    """Running rows per (log_date, location), late rows counted in their own day, however late."""
    parsed = parse_review_logs(log_stream)
    return parsed.where(F.col("log_date").isNotNull()).groupBy("log_date", "location").agg(
        F.count(F.lit(1)).alias("entries"))


def daily_log_counts_watermark_plan(log_stream: DataFrame, lateness: str = "3 days") -> DataFrame:
    """Per-day rows per location with bounded state.

    The event time is the log date; once the newest log date seen passes a day by ``lateness``,
    that day's state is dropped and rows arriving for it later are ignored. Each log date is one
    event-time value (its midnight), so grouping on it is a daily window that does not depend on
    how windows align with the session time zone.
    """
    parsed = parse_review_logs(log_stream)
    timed = parsed.where(F.col("log_date").isNotNull()).withColumn("event_time", F.col("log_date").cast("timestamp"))
    return (
        timed.withWatermark("event_time", lateness)
        .groupBy("event_time", "location")
        .agg(F.count(F.lit(1)).alias("entries"))
        .select(F.to_date("event_time").alias("log_date"), "location", "entries")
    )


def review_sentiment_by_date_plan(log_stream: DataFrame, reviews: DataFrame) -> DataFrame:
    """Positive and total review/log pairs per log date, joining landing logs to static reviews.

    The static side is reduced to one row per review id (positives, rows) before the stream-static
    join, so repeated reviews multiply pairs exactly as a row-level join would.
    """
    per_review = (
        reviews.where(F.col("id_review").isNotNull())
        .groupBy(F.col("id_review").alias("review_id"))
        .agg(F.sum(positive_label_expr(F.col("review_str"))).cast("long").alias("positives"),
             F.count(F.lit(1)).alias("review_rows"))
    )
    pairs = parse_review_logs(log_stream).where(F.col("review_id").isNotNull()).join(per_review, "review_id")
    return pairs.groupBy("log_date").agg(F.sum("positives").cast("long").alias("review_score"),
                                         F.sum("review_rows").cast("long").alias("review_count"))


def dedupe_log_rows_plan(log_stream: DataFrame) -> DataFrame:
    """Earliest landing time per distinct (id_review, log); seen keys live in the state store."""
    return log_stream.groupBy("id_review", "log").agg(F.min("landed_at").alias("landed_at"))


# ---- available-now runs that return the result ------------------------------------------------


def stream_parse_review_logs(spark: SparkSession, logs_path: str, work_dir: str,
                             max_files_per_trigger: int | None = None, file_glob: str | None = None) -> DataFrame:
    """Flatten landing logs into a ``review_logs`` Parquet dataset as files arrive; return the dataset."""
    output, checkpoint = _dirs(work_dir)
    stream = landing_stream(spark, logs_path, "log_reviews", max_files_per_trigger, file_glob)
    run_to_completion(append_to_files(parse_review_logs(stream), output, checkpoint))
    return spark.read.schema(REVIEW_LOGS).parquet(output)


def stream_classify_reviews(spark: SparkSession, reviews_path: str, work_dir: str,
                            max_files_per_trigger: int | None = None, file_glob: str | None = None) -> DataFrame:
    """Label landing reviews as files arrive; each row carries its micro-batch's start instant."""
    output, checkpoint = _dirs(work_dir)
    stream = landing_stream(spark, reviews_path, "movie_review", max_files_per_trigger, file_glob)
    run_to_completion(append_to_files(classify_reviews(stream), output, checkpoint))
    return spark.read.schema(CLASSIFIED_MOVIE_REVIEW).parquet(output)


def stream_daily_log_counts(spark: SparkSession, logs_path: str, work_dir: str,
                            max_files_per_trigger: int | None = None, file_glob: str | None = None) -> DataFrame:
    """Run :func:`daily_log_counts_plan` over the files landed so far and return the current counts."""
    output, checkpoint = _dirs(work_dir)
    stream = landing_stream(spark, logs_path, "log_reviews", max_files_per_trigger, file_glob)
    run_to_completion(emit_changes(daily_log_counts_plan(stream), output, checkpoint))
    return current_from_changes(spark, output, ["log_date", "location"], ["entries"], DAY_COUNTS_SCHEMA)


def stream_daily_log_counts_watermark(spark: SparkSession, logs_path: str, work_dir: str, lateness: str = "3 days",
                                      max_files_per_trigger: int | None = None,
                                      file_glob: str | None = None) -> DataFrame:
    """Run :func:`daily_log_counts_watermark_plan` over the files landed so far; return the counts."""
    output, checkpoint = _dirs(work_dir)
    stream = landing_stream(spark, logs_path, "log_reviews", max_files_per_trigger, file_glob)
    run_to_completion(emit_changes(daily_log_counts_watermark_plan(stream, lateness), output, checkpoint))
    return current_from_changes(spark, output, ["log_date", "location"], ["entries"], DAY_COUNTS_SCHEMA)


def stream_customer_monthly_spend(spark: SparkSession, purchases_path: str, work_dir: str,
                                  max_files_per_trigger: int | None = None, file_glob: str | None = None) -> DataFrame:
    """The customer monthly spend fact, kept current while purchase lines arrive."""
    output, checkpoint = _dirs(work_dir)
    stream = landing_stream(spark, purchases_path, "user_purchase", max_files_per_trigger, file_glob)
    run_to_completion(emit_changes(fact_customer_analytics(stream), output, checkpoint))
    return current_from_changes(spark, output, ["customer_id", "month", "year"], ["amount_spent"], SPEND_SCHEMA)


def stream_review_sentiment_by_date(spark: SparkSession, logs_path: str, reviews: DataFrame, work_dir: str,
                                    max_files_per_trigger: int | None = None,
                                    file_glob: str | None = None) -> DataFrame:
    """Run :func:`review_sentiment_by_date_plan` over the logs landed so far; return the counts."""
    output, checkpoint = _dirs(work_dir)
    stream = landing_stream(spark, logs_path, "log_reviews", max_files_per_trigger, file_glob)
    run_to_completion(emit_changes(review_sentiment_by_date_plan(stream, reviews), output, checkpoint))
    return current_from_changes(spark, output, ["log_date"], ["review_score", "review_count"], SENTIMENT_SCHEMA)


def stream_dedupe_log_rows(spark: SparkSession, logs_path: str, work_dir: str,
                           max_files_per_trigger: int | None = None, file_glob: str | None = None) -> DataFrame:
    """One row per distinct (id_review, log) seen so far, with its earliest landing time.

    Seen keys live in the query's state store, so a restarted query recognises rows delivered
    before the stop.
    """
    output, checkpoint = _dirs(work_dir)
    stream = landing_stream(spark, logs_path, "log_reviews", max_files_per_trigger, file_glob)
    run_to_completion(emit_changes(dedupe_log_rows_plan(stream), output, checkpoint))
    return current_from_changes(spark, output, ["id_review", "log"], ["landed_at"], DEDUPE_SCHEMA)


# ---- jobs over a folder of landing tables -------------------------------------------------
# Progress is kept in ``work_dir``: a later run with the same folder goes on from there. Without one, a run
# starts over in a folder of its own.


def _table_files(source_dir: str, table: str) -> str:
    """The table as a stream source, whether it is one file or a folder of part files."""
    return f"{source_dir}/{table}.parquet*"


def streaming_parse_review_logs_job(spark: SparkSession, source_dir: str, work_dir: str | None = None) -> DataFrame:
    return stream_parse_review_logs(spark, _table_files(source_dir, "log_reviews"), work_dir or shared_scratch(spark, "stream-parse"))


def streaming_classify_reviews_job(spark: SparkSession, source_dir: str, work_dir: str | None = None) -> DataFrame:
    return stream_classify_reviews(spark, _table_files(source_dir, "movie_review"), work_dir or shared_scratch(spark, "stream-classify"))


def streaming_daily_log_counts_job(spark: SparkSession, source_dir: str, work_dir: str | None = None) -> DataFrame:
    return stream_daily_log_counts(spark, _table_files(source_dir, "log_reviews"), work_dir or shared_scratch(spark, "stream-day-counts"))


def streaming_daily_log_counts_watermark_job(spark: SparkSession, source_dir: str, work_dir: str | None = None) -> DataFrame:
    return stream_daily_log_counts_watermark(spark, _table_files(source_dir, "log_reviews"), work_dir or shared_scratch(spark, "stream-day-counts-wm"))


def streaming_customer_monthly_spend_job(spark: SparkSession, source_dir: str, work_dir: str | None = None) -> DataFrame:
    return stream_customer_monthly_spend(spark, _table_files(source_dir, "user_purchase"), work_dir or shared_scratch(spark, "stream-spend"))


def streaming_review_sentiment_by_date_job(spark: SparkSession, source_dir: str, work_dir: str | None = None) -> DataFrame:
    return stream_review_sentiment_by_date(spark, _table_files(source_dir, "log_reviews"), read_landing(spark, source_dir, "movie_review"), work_dir or shared_scratch(spark, "stream-sentiment"))


def streaming_dedupe_log_rows_job(spark: SparkSession, source_dir: str, work_dir: str | None = None) -> DataFrame:
    return stream_dedupe_log_rows(spark, _table_files(source_dir, "log_reviews"), work_dir or shared_scratch(spark, "stream-dedupe"))


# ---- the same results as DuckDB SQL (checked by the tests) ---------------------------------

STREAMING_DAILY_LOG_COUNTS_SQL = f"""
SELECT log_date, location, CAST(COUNT(*) AS BIGINT) AS entries
FROM ({REVIEW_LOGS_SQL}) rl WHERE log_date IS NOT NULL GROUP BY log_date, location
"""

STREAMING_REVIEW_SENTIMENT_BY_DATE_SQL = f"""
WITH rv AS (SELECT id_review AS review_id, COALESCE({POSITIVE_REVIEW_SQL_EXPR}, 0) AS pos FROM movie_review)
SELECT rl.log_date, CAST(SUM(rv.pos) AS BIGINT) AS review_score, CAST(COUNT(*) AS BIGINT) AS review_count
FROM ({REVIEW_LOGS_SQL}) rl JOIN rv ON rl.review_id = rv.review_id
GROUP BY rl.log_date
"""

STREAMING_DEDUPE_LOG_ROWS_SQL = """
SELECT CAST(id_review AS BIGINT) AS id_review, log, MIN(landed_at) AS landed_at
FROM log_reviews GROUP BY id_review, log
"""
