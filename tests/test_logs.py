"""Flattening the XML review logs: positional zip, per-entry rows, dates, browsers and masking."""

import datetime as dt
import hashlib
import hmac

import pytest
from pyspark.sql import functions as F

from reviewhouse.plans.logs import (
    browser_from_os,
    extract_log_fields,
    flatten_log_entries,
    late_log_rows,
    log_quality_report,
    mask_log_pii,
    parse_review_logs,
)

SCHEMA = "id_review long, log string, landed_at timestamp_ntz"
T0 = dt.datetime(2021, 3, 25, 12, 0)


# Log entries below are made up for the tests (private-range IPs, fictional phone numbers).
def entry(date=None, device=None, location=None, os=None, ip=None, phone=None):
    parts = [("logDate", date), ("device", device), ("location", location), ("os", os),
             ("ipAddress", ip), ("phoneNumber", phone)]
    return "<log>" + "".join(f"<{k}>{v}</{k}>" for k, v in parts if v is not None) + "</log>"


def doc(*entries):
    return "<reviewlog>" + "".join(entries) + "</reviewlog>"


def logs_df(spark, rows):
    return spark.createDataFrame([(i, d, T0) for i, d in rows], SCHEMA)


def test_two_entries_zip_by_position(spark):
    d = doc(entry("03-21-2021", "Linux", "Texas", "Linux", "10.0.0.1", "555-0101"),
            entry("06-22-2021", "Apple iOS", "Ohio", "Apple iOS", "10.0.0.2", "555-0102"))
    rows = parse_review_logs(logs_df(spark, [(1, d)])).collect()
    assert [r["review_id"] for r in rows] == [1, None]
    assert [r["browser"] for r in rows] == ["Mozilla Firefox", "Safari"]
    assert [r["log_date"] for r in rows] == [dt.date(2021, 3, 21), dt.date(2021, 6, 22)]


def test_missing_element_shifts_later_values(spark):
    d = doc(entry("03-21-2021", None, "Texas"), entry("06-22-2021", "Linux", "Ohio"))
    rows = parse_review_logs(logs_df(spark, [(1, d)])).collect()
    assert [r["device"] for r in rows] == ["Linux", None]
    per_entry = flatten_log_entries(logs_df(spark, [(1, d)])).orderBy("entry_no").collect()
    assert [r["device"] for r in per_entry] == [None, "Linux"]
    assert [r["review_id"] for r in per_entry] == [1, 1]


def test_null_empty_and_rootonly_documents(spark):
    rows = parse_review_logs(logs_df(spark, [(1, None), (2, ""), (3, "<reviewlog/>")])).collect()
    assert len(rows) == 1
    assert rows[0]["review_id"] == 3 and rows[0]["browser"] == "Opera" and rows[0]["device"] is None
    arrays = {r["review_id"]: r for r in extract_log_fields(logs_df(spark, [(1, None), (2, ""), (3, "<reviewlog/>")])).collect()}
    assert arrays[1]["device"] is None and arrays[2]["device"] is None and arrays[3]["device"] == []
    assert flatten_log_entries(logs_df(spark, [(1, None), (2, ""), (3, "<reviewlog/>")])).count() == 0


def test_entities_spaces_and_declaration(spark):
    d = '<?xml version="1.0" encoding="UTF-8"?>\n<reviewlog>\n  <log>\n    <device> A &amp; B </device>\n  </log>\n</reviewlog>'
    row = parse_review_logs(logs_df(spark, [(1, d)])).first()
    assert row["device"] == " A & B "


def test_malformed_document_fails(spark):
    with pytest.raises(Exception):
        parse_review_logs(logs_df(spark, [(1, "<reviewlog><log>")])).collect()


@pytest.mark.parametrize("text,expected", [
    ("03-21-2021", dt.date(2021, 3, 21)), ("13-45-2021", None), ("02-30-2021", None), ("4-5-2021", None),
    ("2021-03-21", None), (" 03-21-2021", None), ("02-29-2020", dt.date(2020, 2, 29)),
])
def test_log_dates(spark, text, expected):
    row = parse_review_logs(logs_df(spark, [(1, doc(entry(text)))])).first()
    assert row["log_date"] == expected


def test_browser_rules(spark):
    devices = ["Google Android", "Microsoft Windows", "Linux", "Apple MacOS", "Apple iOS", "apple ios", "Mobile"]
    rows = [(i, doc(entry(device=d, os=d))) for i, d in enumerate(devices)]
    got = {r["device"]: r["browser"] for r in parse_review_logs(logs_df(spark, rows)).collect()}
    assert got == {"Google Android": "Google Chrome", "Microsoft Windows": "Google Chrome", "Linux": "Mozilla Firefox",
                   "Apple MacOS": "Safari", "Apple iOS": "Safari", "apple ios": "Opera", "Mobile": "Opera"}
    by_os = browser_from_os(logs_df(spark, [(1, doc(entry(device="Mobile", os="Linux")))])).first()
    assert by_os["browser"] == "Mozilla Firefox"


def test_mask_log_pii_matches_python_hmac(spark):
    key = "k3y"  # made-up key for the test
    d = doc(entry("03-21-2021", "Linux", "Texas", "Linux", "10.0.0.1", "555-0101"), entry(device="Linux"))
    rows = mask_log_pii(logs_df(spark, [(1, d)]), key).collect()

    def digest(v):
        return hmac.new(key.encode(), v.encode(), hashlib.sha256).hexdigest()

    assert rows[0]["ip"] == digest("10.0.0.1") and rows[0]["phone_number"] == digest("555-0101")
    assert rows[1]["ip"] is None
    long_key = "x" * 100
    masked = mask_log_pii(logs_df(spark, [(1, d)]), long_key).first()
    assert masked["ip"] == hmac.new(long_key.encode(), b"10.0.0.1", hashlib.sha256).hexdigest()


def test_late_rows(spark):
    rows = [(1, doc(entry("03-21-2021"), entry("03-23-2021"), entry("bad")), dt.datetime(2021, 3, 25, 12, 0))]
    df = spark.createDataFrame(rows, SCHEMA)
    late = late_log_rows(df).collect()
    assert [(r["entry_no"], r["days_late"]) for r in late] == [(1, 4)]


def test_quality_report_counts(spark):
    regions = spark.createDataFrame([("Texas", "TX", "South", "WSC")], "state string, state_code string, region string, division string")
    good = doc(entry("03-21-2021", "Linux", "Texas", "Linux", "1", "2"))
    rows = [(1, good), (1, good), (None, ""), (3, "<reviewlog/>"), (4, doc(entry("02-30-2021", "Linux", "Texas"), entry())),
            (5, doc(entry("03-21-2021", "Linux", "Atlantis", "Linux", "1", "2")))]
    report = {r["check_name"]: (r["failing_rows"], r["total_rows"]) for r in log_quality_report(logs_df(spark, rows), regions).collect()}
    assert report == {
        "null_id_review": (1, 6), "null_or_empty_log": (1, 6), "no_entry": (1, 6), "multi_entry": (1, 6),
        "missing_field": (1, 6), "bad_date": (1, 6), "unknown_location": (1, 6), "repeated_row": (1, 6),
    }


def _xpath_arrays(logs):
    from reviewhouse.functions.xml import log_field_arrays_xpath
    arrays = log_field_arrays_xpath(F.col("log"))
    return logs.select(F.col("id_review").alias("review_id"), "log", *[v.alias(k) for k, v in arrays.items()])


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_single_parse_equals_xpath_reading(spark, scale):
    from reviewhouse.sources.files import read_landing
    from .conftest import scale_dir
    logs = read_landing(spark, scale_dir(scale), "log_reviews")
    cols = ["log_date_text", "device", "location", "os", "ip", "phone_number"]
    ours = extract_log_fields(logs.select("id_review", "log", "landed_at")).select("review_id", *cols)
    ref = _xpath_arrays(logs).select("review_id", *cols)
    assert ours.exceptAll(ref).count() == 0 and ref.exceptAll(ours).count() == 0


def test_single_parse_edge_documents(spark):
    docs = [
        "<reviewlog><log><device>a</device><device>b</device></log></reviewlog>",
        "<other><log><device>x</device></log></other>",
        "<!-- c --><reviewlog><log><device> </device><os></os><os/></log><log/></reviewlog>",
        "<reviewlog>\n<log>\n<device>\nLinux\n</device>\n</log>\n</reviewlog>",
    ]
    logs = logs_df(spark, list(enumerate(docs)))
    cols = ["device", "os"]
    ours = {r["review_id"]: tuple(r[c] for c in cols) for r in extract_log_fields(logs).collect()}
    ref = {r["review_id"]: tuple(r[c] for c in cols) for r in _xpath_arrays(logs).collect()}
    assert ours == ref
    assert ours[0] == (["a", "b"], [])
