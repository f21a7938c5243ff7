"""Streaming jobs: a stop and restart from the saved progress neither loses nor repeats rows."""

import os
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from reviewhouse.plans.logs import parse_review_logs
from reviewhouse.plans.warehouse import fact_customer_analytics
from reviewhouse.sources.files import landing_path, read_landing
from reviewhouse.streaming.jobs import (
    stream_classify_reviews,
    stream_customer_monthly_spend,
    stream_daily_log_counts,
    stream_dedupe_log_rows,
    stream_parse_review_logs,
)

from .conftest import scale_dir


def landing_files(table: str, parts: int, scale: str = "sf0.001"):
    """Split a landing table into ``parts`` files, returned in landing order."""
    data = pq.read_table(landing_path(scale_dir(scale), table))
    step = -(-data.num_rows // parts)
    return [data.slice(i * step, step) for i in range(parts)]


def land(folder: str, chunks, start: int):
    for i, chunk in enumerate(chunks, start):
        path = os.path.join(folder, f"part-{i:04d}.parquet")
        pq.write_table(chunk, path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))


def same_rows(a, b):
    return a.count() == b.count() and a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def run_in_two_sessions(job, table, parts=4):
    """Land half the files, run, land the rest, run again on the same progress folder."""
    inbox, work = tempfile.mkdtemp(prefix="inbox-"), tempfile.mkdtemp(prefix="work-")
    chunks = landing_files(table, parts)
    land(inbox, chunks[: parts // 2], 0)
    job(inbox, work)
    land(inbox, chunks[parts // 2:], parts // 2)
    return job(inbox, work)


def test_parse_restart(spark):
    out = run_in_two_sessions(lambda p, w: stream_parse_review_logs(spark, p, w, max_files_per_trigger=1), "log_reviews")
    assert same_rows(out, parse_review_logs(read_landing(spark, scale_dir("sf0.001"), "log_reviews")))


def test_classify_restart(spark):
    out = run_in_two_sessions(lambda p, w: stream_classify_reviews(spark, p, w, max_files_per_trigger=1), "movie_review")
    from reviewhouse.plans.reviews import classify_reviews
    expected = classify_reviews(read_landing(spark, scale_dir("sf0.001"), "movie_review")).drop("inserted_date")
    assert same_rows(out.drop("inserted_date"), expected)
    assert out.where(F.col("inserted_date").isNull()).count() == 0


def test_daily_counts_restart(spark):
    out = run_in_two_sessions(lambda p, w: stream_daily_log_counts(spark, p, w, max_files_per_trigger=1), "log_reviews")
    parsed = parse_review_logs(read_landing(spark, scale_dir("sf0.001"), "log_reviews"))
    expected = parsed.where(F.col("log_date").isNotNull()).groupBy("log_date", "location").agg(F.count(F.lit(1)).alias("entries"))
    assert same_rows(out, expected)


def test_customer_spend_restart(spark):
    out = run_in_two_sessions(lambda p, w: stream_customer_monthly_spend(spark, p, w, max_files_per_trigger=1), "user_purchase")
    assert same_rows(out, fact_customer_analytics(read_landing(spark, scale_dir("sf0.001"), "user_purchase")))


def test_dedupe_restart_keeps_earliest(spark):
    out = run_in_two_sessions(lambda p, w: stream_dedupe_log_rows(spark, p, w, max_files_per_trigger=1), "log_reviews")
    logs = read_landing(spark, scale_dir("sf0.001"), "log_reviews")
    expected = logs.groupBy("id_review", "log").agg(F.min("landed_at").alias("landed_at"))
    assert same_rows(out, expected)


def test_watermark_drops_rows_for_closed_days(spark):
    from reviewhouse.streaming.jobs import stream_daily_log_counts_watermark
    from .test_logs import doc, entry
    import datetime as dt
    import pyarrow as pa

    def chunk(rows):
        return pa.table({"id_review": pa.array([r[0] for r in rows], pa.int64()),
                         "log": pa.array([r[1] for r in rows], pa.string()),
                         "landed_at": pa.array([r[2] for r in rows], pa.timestamp("us"))})

    t = dt.datetime(2021, 6, 1)
    # Made-up log rows: the second file brings a day ten days behind the newest (dropped) and
    # one a day behind (still open, counted).
    first = [(1, doc(entry("05-20-2021", location="Ohio")), t), (2, doc(entry("05-31-2021", location="Ohio")), t)]
    second = [(3, doc(entry("05-21-2021", location="Ohio")), t), (4, doc(entry("05-30-2021", location="Ohio")), t)]
    inbox, work = tempfile.mkdtemp(prefix="inbox-"), tempfile.mkdtemp(prefix="work-")
    land(inbox, [chunk(first)], 0)
    stream_daily_log_counts_watermark(spark, inbox, work, lateness="3 days", max_files_per_trigger=1)
    land(inbox, [chunk(second)], 1)
    out = {(r["log_date"].isoformat(), r["location"]): r["entries"]
           for r in stream_daily_log_counts_watermark(spark, inbox, work, lateness="3 days", max_files_per_trigger=1).collect()}
    assert out == {("2021-05-20", "Ohio"): 1, ("2021-05-31", "Ohio"): 1, ("2021-05-30", "Ohio"): 1}


def test_continuous_query_picks_up_new_files(spark):
    from reviewhouse.streaming.core import emit_changes, current_from_changes, landing_stream
    from reviewhouse.streaming.jobs import DAY_COUNTS_SCHEMA, daily_log_counts_plan

    inbox, work = tempfile.mkdtemp(prefix="inbox-"), tempfile.mkdtemp(prefix="work-")
    chunks = landing_files("log_reviews", 2)
    land(inbox, chunks[:1], 0)
    stream = landing_stream(spark, inbox, "log_reviews")
    query = emit_changes(daily_log_counts_plan(stream), os.path.join(work, "out"), os.path.join(work, "ckpt"),
                         available_now=False, processing_time="1 second")
    try:
        query.processAllAvailable()
        land(inbox, chunks[1:], 1)
        query.processAllAvailable()
    finally:
        query.stop()
    out = current_from_changes(spark, os.path.join(work, "out"), ["log_date", "location"], ["entries"], DAY_COUNTS_SCHEMA)
    parsed = parse_review_logs(read_landing(spark, scale_dir("sf0.001"), "log_reviews"))
    expected = parsed.where(F.col("log_date").isNotNull()).groupBy("log_date", "location").agg(F.count(F.lit(1)).alias("entries"))
    assert same_rows(out, expected)


def test_jobs_read_folders_of_part_files_and_resume(spark, small_dir, scratch):
    from reviewhouse.streaming.jobs import streaming_daily_log_counts_job

    folder = f"{scratch}/parts"
    spark.read.parquet(f"{small_dir}/log_reviews.parquet").repartition(3).write.parquet(f"{folder}/log_reviews.parquet")
    one_file = sorted(streaming_daily_log_counts_job(spark, small_dir).collect(), key=repr)
    parts = sorted(streaming_daily_log_counts_job(spark, folder, f"{scratch}/progress").collect(), key=repr)
    assert parts == one_file and len(parts) > 100
    assert sorted(streaming_daily_log_counts_job(spark, folder, f"{scratch}/progress").collect(), key=repr) == one_file
