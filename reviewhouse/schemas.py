"""Declared schemas of the landing inputs and of the stored tables.

Declaring every schema avoids an inference scan and pins the types the warehouse relies on:
ids are 64-bit, invoice times are zone-less timestamps and prices stay exact decimals.
"""

from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)


def _struct(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# Landing inputs.
MOVIE_REVIEW = _struct(("id_review", LongType()), ("cid", LongType()), ("review_str", StringType()))

LOG_REVIEWS = _struct(
    ("id_review", LongType()), ("log", StringType()), ("landed_at", TimestampNTZType())
)

USER_PURCHASE = _struct(
    ("invoice_number", StringType()),
    ("stock_code", StringType()),
    ("detail", StringType()),
    ("quantity", IntegerType()),
    ("invoice_date", TimestampNTZType()),
    ("unit_price", DecimalType(8, 3)),
    ("customer_id", LongType()),
    ("country", StringType()),
)

PURCHASE_FIELDS = [f.name for f in USER_PURCHASE.fields]

# A purchase file as a CSV reader returns it: every field as raw text, plus its line number.
PURCHASE_CSV = _struct(("line_no", LongType()), *[(name, StringType()) for name in PURCHASE_FIELDS])

US_REGIONS = _struct(
    ("state", StringType()),
    ("state_code", StringType()),
    ("region", StringType()),
    ("division", StringType()),
)

# Raw-layer tables written by the staging job.
CLASSIFIED_MOVIE_REVIEW = _struct(
    ("review_id", LongType()),
    ("customer_id", LongType()),
    ("inserted_date", TimestampType()),
    ("positive_review", IntegerType()),
)

REVIEW_LOGS = _struct(
    ("log_date", DateType()),
    ("review_id", LongType()),
    ("device", StringType()),
    ("location", StringType()),
    ("os", StringType()),
    ("ip", StringType()),
    ("phone_number", StringType()),
    ("browser", StringType()),
)

REVIEW_LOG_COLUMNS = [f.name for f in REVIEW_LOGS.fields]

# Dated corrections of a state's region.
REGION_CHANGES = _struct(
    ("change_id", LongType()),
    ("state", StringType()),
    ("region", StringType()),
    ("valid_from", DateType()),
)

LANDING_SCHEMAS = {
    "movie_review": MOVIE_REVIEW,
    "log_reviews": LOG_REVIEWS,
    "user_purchase": USER_PURCHASE,
    "purchase_csv": PURCHASE_CSV,
    "us_regions": US_REGIONS,
    "region_changes": REGION_CHANGES,
}
