"""The nightly run from CSV files written by hand, and the lossless CSV format."""

import os
import uuid

import pytest
from reviewhouse.sources.files import read_lossless_csv, write_lossless_csv

# Made-up files of one night. The second review has a line break and quotes; its log is a document with one entry.
ENTRY = "<log><logDate>04-05-2021</logDate><device>Phone</device><location>{}</location><os>Linux</os><ipAddress>10.0.0.1</ipAddress><phoneNumber>5</phoneNumber></log>"
FILES = {
    "movie_review": 'id_review,cid,review_str\n1,7,good\n2,7,"two\nlines, ""good"""\n3,,\n',
    "log_reviews": "id_review,log,landed_at\n1,<reviewlog>" + ENTRY.format("Ohio") + "</reviewlog>,2021-04-06T00:00:00\n"
                   "2,<reviewlog>" + ENTRY.format("Ohio") + "</reviewlog>,2021-04-06T00:00:00\n",
    "purchase_csv": "line_no,invoice_number,stock_code,detail,quantity,invoice_date,unit_price,customer_id,country\n"
                    '1,536365,A1,"lamp, ""big""\nred",6,2021-04-05 10:00:00,2.55,7,France\n'
                    '2,536365,A1,"",-1,2021-04-05 10:00:00,2.55,7,France\n3,536366,,,x,,,,\n4,536366,,,,,,,\n',
    "us_regions": "state,state_code,region,division\nOhio,OH,Midwest,East North Central\n",
}


def write_files(folder, **changes):
    os.makedirs(folder)
    for name, content in {**FILES, **changes}.items():
        with open(f"{folder}/{name}.csv", "w", newline="", encoding="utf-8") as f:
            f.write(content)
    return folder


def test_csv_keeps_every_value(spark, scratch):
    values = [None, "", " ", "a,b", 'q"x"', '"', "l1\nl2", "cr\rx", "crlf\r\nx\r\n", " lead", "trail ", "\t", "#c", "\\", '\\"', "NULL", "\\N", "é　"]
    df = spark.createDataFrame([(i, a, b) for i, a in enumerate(values) for b in (None, "", a)], "i int, a string, b string")
    write_lossless_csv(df, f"{scratch}/values")
    got = read_lossless_csv(spark, f"{scratch}/values", df.schema)
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)
