"""Review-log jobs: flattening the XML logs into ``review_logs`` and the checks and reports over them."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewhouse.functions.browser import browser_expr
from reviewhouse.functions.dates import micros_between, parse_date_expr
from reviewhouse.functions.masking import hmac_sha256_hex
from reviewhouse.functions.xml import LOG_FIELDS, entries_for_positions, field_arrays_from_entries, log_entries
from reviewhouse.operators.joins import broadcast_if_small
from reviewhouse.operators.reshape import zip_explode
from reviewhouse.plans.reviews import check_rows
from reviewhouse.schemas import REVIEW_LOG_COLUMNS
from reviewhouse.sources.files import read_landing

_ARRAY_COLS = [out for _, out in LOG_FIELDS]


def extract_log_fields(logs: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Six positional string arrays per log row (one per field), NULL for a NULL or empty log; then the columns in ``keep``."""
    parsed = logs.select(F.col("id_review").cast("long").alias("review_id"), entries_for_positions(F.col("log")).alias("_entries"), *keep)
    arrays = field_arrays_from_entries(F.col("_entries"))
    return parsed.select("review_id", *[arrays[c].alias(c) for c in _ARRAY_COLS], *keep)


def parse_review_logs(logs: DataFrame, browser_source: str = "device", keep: tuple[str, ...] = ()) -> DataFrame:
    """Flatten XML logs into ``review_logs``: one row per zipped position of the field arrays.

    The review id lands on the first row of each document only; dates are parsed month-first and
    the browser is derived from ``browser_source`` (``device`` as in the warehouse; ``os`` is the
    likely intent). No shuffle: the whole job is one projection and one generator. ``keep`` names columns of ``logs``
    to repeat on every row.
    """
    zipped = zip_explode(extract_log_fields(logs, keep), "review_id", _ARRAY_COLS, keep=keep)
    return zipped.select(
        parse_date_expr(F.col("log_date_text")).alias("log_date"),
        "review_id", "device", "location", "os", "ip", "phone_number",
        browser_expr(F.col(browser_source)).alias("browser"), *keep,
    )


def reviewed_dates(logs: DataFrame) -> DataFrame:
    """(review_id, log_date, landed_at) of the ``review_logs`` rows that carry a review id: the first of each document."""
    parsed = logs.select(F.col("id_review").cast("long").alias("review_id"), entries_for_positions(F.col("log")).alias("_entries"), "landed_at")
    dates = field_arrays_from_entries(F.col("_entries"))["log_date_text"]
    return parsed.where(F.col("review_id").isNotNull() & F.col("_entries").isNotNull()).select(
        "review_id", parse_date_expr(F.try_element_at(dates, F.lit(1))).alias("log_date"), "landed_at")


def flatten_log_entries(logs: DataFrame) -> DataFrame:
    """One row per ``<log>`` entry, its fields kept together and the review id on every row."""
    exploded = logs.select(
        F.col("id_review").cast("long").alias("review_id"),
        "landed_at",
        F.posexplode(log_entries(F.col("log"))).alias("pos", "e"),
    )

    def field(name):
        return F.nullif(F.col("e")[name], F.lit(""))

    return exploded.select(
        "review_id",
        (F.col("pos") + 1).cast("int").alias("entry_no"),
        parse_date_expr(field("logDate")).alias("log_date"),
        field("device").alias("device"),
        field("location").alias("location"),
        field("os").alias("os"),
        field("ipAddress").alias("ip"),
        field("phoneNumber").alias("phone_number"),
        browser_expr(field("device")).alias("browser"),
        "landed_at",
    )


def mask_log_pii(logs: DataFrame, key: str) -> DataFrame:
    """``review_logs`` with ip and phone_number replaced by keyed HMAC-SHA-256 hex digests."""
    parsed = parse_review_logs(logs)
    return parsed.select(*[
        hmac_sha256_hex(F.col(c), key).alias(c) if c in ("ip", "phone_number") else F.col(c)
        for c in REVIEW_LOG_COLUMNS
    ])


def browser_from_os(logs: DataFrame) -> DataFrame:
    return parse_review_logs(logs, browser_source="os")


def late_log_rows(logs: DataFrame, threshold_days: int = 3) -> DataFrame:
    """Entries that landed at least ``threshold_days`` x 24 hours after the start of their log date."""
    entries = flatten_log_entries(logs).where(F.col("log_date").isNotNull())
    start = F.col("log_date").cast("timestamp_ntz")
    micros = micros_between(start, F.col("landed_at"))
    day = 86_400_000_000
    return entries.where(micros >= F.lit(threshold_days * day)).select(
        "review_id", "entry_no", "log_date", "landed_at",
        F.floor(micros / F.lit(day)).cast("int").alias("days_late"),
    )


def log_quality_report(logs: DataFrame, regions: DataFrame) -> DataFrame:
    """Eight data-quality checks over the raw logs, each counting failing ``log_reviews`` rows.

    Identical rows are grouped first, so each distinct document is parsed once and every count
    carries its number of copies. Entry locations are checked against the state table with a
    size-checked broadcast join; the per-row verdict is then folded back on the same keys the
    rows are already partitioned by, so the text is shuffled only once.
    """
    keys = ["id_review", "log", "landed_at"]
    copies = logs.groupBy(*keys).agg(F.count(F.lit(1)).alias("copies"))
    usable = F.col("log").isNotNull() & (F.col("log") != "")
    parsed = copies.select(*keys, "copies", usable.alias("usable"),
                           F.when(usable, log_entries(F.col("log"))).alias("entries"))
    entries = F.col("entries")
    n_entries = F.coalesce(F.size(entries), F.lit(0))

    def empty(c):
        return c.isNull() | (c == "")

    missing = F.exists(entries, lambda e: empty(e["logDate"]) | empty(e["device"]) | empty(e["location"])
                       | empty(e["os"]) | empty(e["ipAddress"]) | empty(e["phoneNumber"]))
    bad_date = F.exists(entries, lambda e: ~empty(e["logDate"]) & parse_date_expr(e["logDate"]).isNull())
    per_entry = parsed.select(
        *keys, "copies", "usable",
        F.greatest(n_entries, F.lit(0)).alias("n_entries"),
        F.coalesce(missing, F.lit(False)).alias("missing"),
        F.coalesce(bad_date, F.lit(False)).alias("bad_date"),
        F.explode_outer(entries["location"]).alias("location"),
    )
    states = broadcast_if_small(
        regions.where(F.col("state").isNotNull()).select(F.col("state").alias("location"), F.lit(True).alias("known")).distinct())
    checked = per_entry.join(states, "location", "left").withColumn(
        "unknown", F.col("location").isNotNull() & (F.col("location") != "") & F.col("known").isNull())
    per_row = checked.groupBy(*keys).agg(
        F.first("copies").alias("copies"), F.first("usable").alias("usable"), F.first("n_entries").alias("n_entries"),
        F.first("missing").alias("missing"), F.first("bad_date").alias("bad_date"), F.max("unknown").alias("unknown"))

    def copies_where(cond):
        return F.sum(F.when(cond, F.col("copies")).otherwise(F.lit(0)))

    totals = per_row.agg(
        F.sum("copies").alias("total_rows"),
        copies_where(F.col("id_review").isNull()).alias("null_id_review"),
        copies_where(~F.col("usable")).alias("null_or_empty_log"),
        copies_where(F.col("usable") & (F.col("n_entries") == 0)).alias("no_entry"),
        copies_where(F.col("n_entries") > 1).alias("multi_entry"),
        copies_where(F.col("missing")).alias("missing_field"),
        copies_where(F.col("bad_date")).alias("bad_date"),
        copies_where(F.col("unknown")).alias("unknown_location"),
        (F.sum("copies") - F.count(F.lit(1))).alias("repeated_row"),
    )
    return check_rows(totals, ["null_id_review", "null_or_empty_log", "no_entry", "multi_entry",
                               "missing_field", "bad_date", "unknown_location", "repeated_row"])


def shared_phone_numbers(logs: DataFrame, reviews: DataFrame, min_customers: int = 2) -> DataFrame:
    """Phone numbers found in log entries of reviews written by at least ``min_customers`` customers."""
    per_review = (
        flatten_log_entries(logs)
        .where(F.col("phone_number").isNotNull() & F.col("review_id").isNotNull())
        .groupBy("phone_number", "review_id").agg(F.count(F.lit(1)).alias("entries"))
    )
    owners = (
        reviews.where(F.col("id_review").isNotNull() & F.col("cid").isNotNull())
        .select(F.col("id_review").alias("review_id"), F.col("cid").cast("long").alias("cid")).distinct()
    )
    customers = (
        per_review.select("phone_number", "review_id").join(owners, "review_id")
        .select("phone_number", "cid").distinct()
        .groupBy("phone_number").agg(F.count(F.lit(1)).alias("customers"))
        .where(F.col("customers") >= min_customers)
    )
    stats = per_review.groupBy("phone_number").agg(
        F.count(F.lit(1)).alias("reviews"), F.sum("entries").cast("long").alias("entries"))
    return customers.join(stats, "phone_number").select("phone_number", "customers", "reviews", "entries")


def orphan_logs(logs: DataFrame, reviews: DataFrame) -> DataFrame:
    """Non-NULL log review ids with no review, and how many log rows carry each."""
    counts = logs.where(F.col("id_review").isNotNull()).groupBy("id_review").agg(F.count(F.lit(1)).alias("log_rows"))
    known = reviews.select("id_review").where(F.col("id_review").isNotNull()).distinct()
    return counts.join(known, "id_review", "left_anti")


def reviews_without_logs(reviews: DataFrame, logs: DataFrame) -> DataFrame:
    """Review ids that no parsed log row carries, with their number of review rows.

    A parsed log row carries the id exactly when the log row has the id and a non-empty document,
    so the check needs no XML parsing.
    """
    counts = (reviews.where(F.col("id_review").isNotNull())
              .groupBy(F.col("id_review").alias("review_id")).agg(F.count(F.lit(1)).alias("review_rows")))
    carried = logs.where(F.col("id_review").isNotNull() & F.col("log").isNotNull() & (F.col("log") != "")) \
        .select(F.col("id_review").alias("review_id")).distinct()
    return counts.join(carried, "review_id", "left_anti")


def browser_share_by_month(logs: DataFrame) -> DataFrame:
    """Per (year, month) of the log date: rows per derived browser and their share of the month."""
    parsed = parse_review_logs(logs).where(F.col("log_date").isNotNull())
    counts = parsed.groupBy(
        F.year("log_date").cast("long").alias("year"), F.month("log_date").cast("long").alias("month"), "browser"
    ).agg(F.count(F.lit(1)).alias("entries"))
    month = Window.partitionBy("year", "month")
    return counts.withColumn("share", F.col("entries") / F.sum("entries").over(month))


def distinct_ips_per_location_approx(logs: DataFrame, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-NULL IPs per location (NULL location as a group)."""
    parsed = parse_review_logs(logs)
    return parsed.groupBy("location").agg(F.approx_count_distinct("ip", rsd).cast("long").alias("approx_ips"))


def unmatched_locations(logs: DataFrame, regions: DataFrame) -> DataFrame:
    """Log locations no state of the region table matches exactly, with the review_logs rows carrying each.

    These are the values that end up with a NULL region in the location dimension; the list is
    what a data steward fixes at the source.
    """
    counts = (parse_review_logs(logs).where(F.col("location").isNotNull())
              .groupBy("location").agg(F.count(F.lit(1)).alias("rows")))
    states = broadcast_if_small(regions.where(F.col("state").isNotNull()).select(F.col("state").alias("location")).distinct())
    return counts.join(states, "location", "left_anti")


def browser_rule_disagreement(logs: DataFrame) -> DataFrame:
    """(device, os) pairs whose device-derived browser differs from the os-derived one, with row counts.

    Measures how much of the browser dimension depends on deriving the browser from the device
    rather than from the operating system.
    """
    parsed = parse_review_logs(logs).select(
        "device", "os", F.col("browser").alias("browser_by_device"), browser_expr(F.col("os")).alias("browser_by_os"))
    return (parsed.where(F.col("browser_by_device") != F.col("browser_by_os"))
            .groupBy("device", "os", "browser_by_device", "browser_by_os").agg(F.count(F.lit(1)).alias("rows")))


# ---- jobs over a folder of landing tables -------------------------------------------------

# Session setting with the secret key of :func:`mask_log_pii_job`.
MASKING_KEY_SETTING = "spark.reviewhouse.masking.key"


def parse_review_logs_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return parse_review_logs(read_landing(spark, source_dir, "log_reviews", spread=True))


def extract_log_fields_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return extract_log_fields(read_landing(spark, source_dir, "log_reviews", spread=True))


def flatten_log_entries_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return flatten_log_entries(read_landing(spark, source_dir, "log_reviews", spread=True))


def mask_log_pii_job(spark: SparkSession, source_dir: str, key: str | None = None) -> DataFrame:
    """Masked logs under ``key`` or the session's key; without either, digests only agree within this run."""
    key = key or spark.conf.get(MASKING_KEY_SETTING, None) or secrets.token_hex(32)
    return mask_log_pii(read_landing(spark, source_dir, "log_reviews", spread=True), key)


def browser_from_os_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return browser_from_os(read_landing(spark, source_dir, "log_reviews", spread=True))


def late_log_rows_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return late_log_rows(read_landing(spark, source_dir, "log_reviews", spread=True))


def log_quality_report_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return log_quality_report(read_landing(spark, source_dir, "log_reviews"), read_landing(spark, source_dir, "us_regions"))


def shared_phone_numbers_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return shared_phone_numbers(read_landing(spark, source_dir, "log_reviews", spread=True), read_landing(spark, source_dir, "movie_review"))


def orphan_logs_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return orphan_logs(read_landing(spark, source_dir, "log_reviews"), read_landing(spark, source_dir, "movie_review"))


def reviews_without_logs_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return reviews_without_logs(read_landing(spark, source_dir, "movie_review"), read_landing(spark, source_dir, "log_reviews"))


def browser_share_by_month_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return browser_share_by_month(read_landing(spark, source_dir, "log_reviews", spread=True))


def unmatched_locations_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return unmatched_locations(read_landing(spark, source_dir, "log_reviews", spread=True),
                               read_landing(spark, source_dir, "us_regions"))


def browser_rule_disagreement_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return browser_rule_disagreement(read_landing(spark, source_dir, "log_reviews", spread=True))


def distinct_ips_per_location_approx_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return distinct_ips_per_location_approx(read_landing(spark, source_dir, "log_reviews", spread=True))


# ---- the same results as DuckDB SQL (checked by the tests) ---------------------------------

ORPHAN_LOGS_SQL = """
SELECT CAST(l.id_review AS BIGINT) AS id_review, CAST(COUNT(*) AS BIGINT) AS log_rows
FROM log_reviews l
WHERE l.id_review IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM movie_review r WHERE r.id_review = l.id_review)
GROUP BY l.id_review
"""

REVIEWS_WITHOUT_LOGS_SQL = """
SELECT CAST(r.id_review AS BIGINT) AS review_id, CAST(COUNT(*) AS BIGINT) AS review_rows
FROM movie_review r
WHERE r.id_review IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM log_reviews l
                  WHERE l.id_review = r.id_review AND l.log IS NOT NULL AND l.log <> '')
GROUP BY r.id_review
"""


def _xml_texts_sql(element: str) -> str:
    """DuckDB: non-empty texts of ``<element>`` in document order with the five XML entities decoded."""
    raw = f"regexp_extract_all(log, '<{element}>([^<]*)</{element}>', 1)"
    decoded = ("list_transform({raw}, lambda x: replace(replace(replace(replace(replace(x, '&lt;', '<'), '&gt;', '>'), "
               "'&quot;', '\"'), '&apos;', ''''), '&amp;', '&'))").format(raw=raw)
    return f"list_filter({decoded}, lambda x: x <> '')"


def review_logs_sql(with_landed_at: bool = False) -> str:
    """review_logs in DuckDB: positional zip of the six field lists, id on the first row only."""
    landed = "landed_at, " if with_landed_at else ""
    return f"""
WITH arr AS (
  SELECT id_review, {landed}
         {_xml_texts_sql('logDate')} AS d, {_xml_texts_sql('device')} AS dev, {_xml_texts_sql('location')} AS loc,
         {_xml_texts_sql('os')} AS os, {_xml_texts_sql('ipAddress')} AS ip, {_xml_texts_sql('phoneNumber')} AS ph
  FROM log_reviews WHERE log IS NOT NULL AND log <> ''),
pos AS (
  SELECT *, unnest(range(1, greatest(len(d), len(dev), len(loc), len(os), len(ip), len(ph), 1) + 1)) AS i FROM arr)
SELECT {landed}CASE WHEN regexp_matches(d[i], '^[0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}}$') THEN CAST(try_strptime(d[i], '%m-%d-%Y') AS DATE) END AS log_date,
       CASE WHEN i = 1 THEN CAST(id_review AS BIGINT) END AS review_id,
       dev[i] AS device, loc[i] AS location, os[i] AS os, ip[i] AS ip, ph[i] AS phone_number,
       CASE WHEN dev[i] IN ('Google Android', 'Microsoft Windows') THEN 'Google Chrome'
            WHEN dev[i] = 'Linux' THEN 'Mozilla Firefox'
            WHEN dev[i] IN ('Apple MacOS', 'Apple iOS') THEN 'Safari' ELSE 'Opera' END AS browser,
       CASE WHEN os[i] IN ('Google Android', 'Microsoft Windows') THEN 'Google Chrome'
            WHEN os[i] = 'Linux' THEN 'Mozilla Firefox'
            WHEN os[i] IN ('Apple MacOS', 'Apple iOS') THEN 'Safari' ELSE 'Opera' END AS browser_by_os
FROM pos
"""


REVIEW_LOGS_SQL = review_logs_sql()

PARSE_REVIEW_LOGS_SQL = f"""
SELECT log_date, review_id, device, location, os, ip, phone_number, browser FROM ({REVIEW_LOGS_SQL}) rl
"""

BROWSER_FROM_OS_SQL = f"""
SELECT log_date, review_id, device, location, os, ip, phone_number, browser_by_os AS browser FROM ({REVIEW_LOGS_SQL}) rl
"""

BROWSER_SHARE_BY_MONTH_SQL = f"""
WITH c AS (
  SELECT CAST(year(log_date) AS BIGINT) AS year, CAST(month(log_date) AS BIGINT) AS month, browser,
         CAST(COUNT(*) AS BIGINT) AS entries
  FROM ({REVIEW_LOGS_SQL}) rl WHERE log_date IS NOT NULL GROUP BY 1, 2, 3)
SELECT year, month, browser, entries, CAST(entries AS DOUBLE) / SUM(entries) OVER (PARTITION BY year, month) AS share FROM c
"""


def _entry_field_sql(element: str) -> str:
    """DuckDB: text of ``<element>`` inside one entry block, entities decoded, NULL when missing or empty."""
    raw = f"regexp_extract(block, '<{element}>([^<]*)</{element}>', 1)"
    decoded = (f"replace(replace(replace(replace(replace({raw}, '&lt;', '<'), '&gt;', '>'), "
               "'&quot;', '\"'), '&apos;', ''''), '&amp;', '&')")
    return f"NULLIF({decoded}, '')"


_DATE_SQL = ("CASE WHEN regexp_matches({x}, '^[0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}}$') "
             "THEN CAST(try_strptime({x}, '%m-%d-%Y') AS DATE) END")

# One row per <log> entry in DuckDB: entry blocks cut out of the document in order.
FLATTEN_LOG_ENTRIES_SQL = f"""
WITH blocks AS (
  SELECT id_review, landed_at, b.block, b.entry_no
  FROM log_reviews,
       LATERAL (SELECT unnest(regexp_extract_all(log, '(?s)<log(?:\\s*/>|>.*?</log>)')) AS block,
                       unnest(range(1, len(regexp_extract_all(log, '(?s)<log(?:\\s*/>|>.*?</log>)')) + 1)) AS entry_no) b
  WHERE log IS NOT NULL AND log <> ''),
f AS (
  SELECT CAST(id_review AS BIGINT) AS review_id, CAST(entry_no AS INTEGER) AS entry_no,
         {_entry_field_sql('logDate')} AS log_date_text, {_entry_field_sql('device')} AS device,
         {_entry_field_sql('location')} AS location, {_entry_field_sql('os')} AS os,
         {_entry_field_sql('ipAddress')} AS ip, {_entry_field_sql('phoneNumber')} AS phone_number, landed_at
  FROM blocks)
SELECT review_id, entry_no, {_DATE_SQL.format(x='log_date_text')} AS log_date, device, location, os, ip, phone_number,
       CASE WHEN device IN ('Google Android', 'Microsoft Windows') THEN 'Google Chrome'
            WHEN device = 'Linux' THEN 'Mozilla Firefox'
            WHEN device IN ('Apple MacOS', 'Apple iOS') THEN 'Safari' ELSE 'Opera' END AS browser,
       landed_at
FROM f
"""

LATE_LOG_ROWS_SQL = f"""
SELECT review_id, entry_no, log_date, landed_at,
       CAST(floor((epoch_us(landed_at) - epoch_us(CAST(log_date AS TIMESTAMP))) / 86400000000.0) AS INTEGER) AS days_late
FROM ({FLATTEN_LOG_ENTRIES_SQL}) e
WHERE log_date IS NOT NULL AND epoch_us(landed_at) - epoch_us(CAST(log_date AS TIMESTAMP)) >= 3 * 86400000000
"""

SHARED_PHONE_NUMBERS_SQL = f"""
WITH e AS (SELECT review_id, phone_number FROM ({FLATTEN_LOG_ENTRIES_SQL}) x
           WHERE phone_number IS NOT NULL AND review_id IS NOT NULL),
o AS (SELECT DISTINCT id_review, cid FROM movie_review WHERE id_review IS NOT NULL AND cid IS NOT NULL),
c AS (SELECT e.phone_number, COUNT(DISTINCT o.cid) AS customers FROM e JOIN o ON e.review_id = o.id_review GROUP BY 1)
SELECT e.phone_number, CAST(c.customers AS BIGINT) AS customers, CAST(COUNT(DISTINCT e.review_id) AS BIGINT) AS reviews,
       CAST(COUNT(*) AS BIGINT) AS entries
FROM e JOIN c ON e.phone_number = c.phone_number
WHERE c.customers >= 2
GROUP BY e.phone_number, c.customers
"""

EXTRACT_LOG_FIELDS_SQL = f"""
WITH arr AS (
  SELECT CAST(id_review AS BIGINT) AS review_id,
         CASE WHEN log IS NOT NULL AND log <> '' THEN {_xml_texts_sql('logDate')} END AS log_date_text,
         CASE WHEN log IS NOT NULL AND log <> '' THEN {_xml_texts_sql('device')} END AS device,
         CASE WHEN log IS NOT NULL AND log <> '' THEN {_xml_texts_sql('location')} END AS location,
         CASE WHEN log IS NOT NULL AND log <> '' THEN {_xml_texts_sql('os')} END AS os,
         CASE WHEN log IS NOT NULL AND log <> '' THEN {_xml_texts_sql('ipAddress')} END AS ip,
         CASE WHEN log IS NOT NULL AND log <> '' THEN {_xml_texts_sql('phoneNumber')} END AS phone_number
  FROM log_reviews)
SELECT * FROM arr
"""


def _block_field_sql(element: str) -> str:
    raw = f"regexp_extract(b, '<{element}>([^<]*)</{element}>', 1)"
    return (f"replace(replace(replace(replace(replace({raw}, '&lt;', '<'), '&gt;', '>'), "
            "'&quot;', '\"'), '&apos;', ''''), '&amp;', '&')")


_BLOCKS_SQL = "regexp_extract_all(log, '(?s)<log(?:\\s*/>|>.*?</log>)')"

LOG_QUALITY_REPORT_SQL = f"""
WITH d AS (SELECT id_review, log, landed_at, COUNT(*) AS copies FROM log_reviews GROUP BY id_review, log, landed_at),
s AS (SELECT list(state) AS states FROM us_regions WHERE state IS NOT NULL),
r AS (
  SELECT d.*, (log IS NOT NULL AND log <> '') AS usable,
         CASE WHEN log IS NOT NULL AND log <> '' THEN {_BLOCKS_SQL} ELSE CAST([] AS VARCHAR[]) END AS blocks
  FROM d),
f AS (
  SELECT r.*, len(blocks) AS n_entries,
    COALESCE(list_bool_or(list_transform(blocks, lambda b:
      {_block_field_sql('logDate')} = '' OR {_block_field_sql('device')} = '' OR {_block_field_sql('location')} = ''
      OR {_block_field_sql('os')} = '' OR {_block_field_sql('ipAddress')} = '' OR {_block_field_sql('phoneNumber')} = '')), false) AS missing,
    COALESCE(list_bool_or(list_transform(blocks, lambda b:
      {_block_field_sql('logDate')} <> '' AND NOT regexp_matches({_block_field_sql('logDate')}, '^[0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}}$')
      OR ({_block_field_sql('logDate')} <> '' AND try_strptime({_block_field_sql('logDate')}, '%m-%d-%Y') IS NULL))), false) AS bad_date,
    COALESCE(list_bool_or(list_transform(blocks, lambda b:
      {_block_field_sql('location')} <> '' AND NOT list_contains(s.states, {_block_field_sql('location')}))), false) AS unknown
  FROM r, s)
SELECT check_name, CAST(failing_rows AS BIGINT) AS failing_rows, CAST(total_rows AS BIGINT) AS total_rows FROM (
  SELECT SUM(copies) AS total_rows,
         SUM(CASE WHEN id_review IS NULL THEN copies ELSE 0 END) AS null_id_review,
         SUM(CASE WHEN NOT usable THEN copies ELSE 0 END) AS null_or_empty_log,
         SUM(CASE WHEN usable AND n_entries = 0 THEN copies ELSE 0 END) AS no_entry,
         SUM(CASE WHEN n_entries > 1 THEN copies ELSE 0 END) AS multi_entry,
         SUM(CASE WHEN missing THEN copies ELSE 0 END) AS missing_field,
         SUM(CASE WHEN bad_date THEN copies ELSE 0 END) AS bad_date,
         SUM(CASE WHEN unknown THEN copies ELSE 0 END) AS unknown_location,
         SUM(copies) - COUNT(*) AS repeated_row
  FROM f) t
UNPIVOT (failing_rows FOR check_name IN (null_id_review, null_or_empty_log, no_entry, multi_entry, missing_field,
                                         bad_date, unknown_location, repeated_row))
"""

UNMATCHED_LOCATIONS_SQL = f"""
SELECT location, CAST(COUNT(*) AS BIGINT) AS rows
FROM ({REVIEW_LOGS_SQL}) rl
WHERE location IS NOT NULL AND NOT EXISTS (SELECT 1 FROM us_regions r WHERE r.state = rl.location)
GROUP BY location
"""

BROWSER_RULE_DISAGREEMENT_SQL = f"""
SELECT device, os, browser AS browser_by_device, browser_by_os, CAST(COUNT(*) AS BIGINT) AS rows
FROM ({REVIEW_LOGS_SQL}) rl WHERE browser <> browser_by_os
GROUP BY device, os, browser, browser_by_os
"""
