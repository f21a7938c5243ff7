"""Sources and sinks: CSV reads, replacing Parquet datasets and tables, glob scans and numbered CSV lines."""

import os
import tempfile

import pytest
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from reviewhouse.schemas import US_REGIONS
from reviewhouse.sources.files import overwrite_parquet, replace_table, scan_csv_declared, scan_csv_inferred, scan_parquet_glob


def write_text(folder, name, text):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return path


def test_csv_inferred_and_declared(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    path = write_text(folder, "reviews.csv", "cid,review_str,id_review\n10,A GOOD film,1\n11,dull,2\n")
    df = scan_csv_inferred(spark, path)
    assert dict(df.dtypes) == {"cid": "int", "review_str": "string", "id_review": "int"}
    regions = write_text(folder, "regions.csv", "state,state_code,region,division\nTexas,TX,South,West South Central\n")
    rows = scan_csv_declared(spark, regions, US_REGIONS).collect()
    assert [r["state"] for r in rows] == ["state", "Texas"]
    bad = write_text(folder, "bad.csv", "1,x\nnot-a-number,y\n")
    schema = StructType([StructField("n", IntegerType()), StructField("s", StringType())])
    with pytest.raises(Exception):
        scan_csv_declared(spark, bad, schema).collect()


def test_overwrite_parquet_replaces(spark):
    folder = os.path.join(tempfile.mkdtemp(prefix="pq-"), "ds")
    overwrite_parquet(spark.createDataFrame([(1,), (2,), (3,)], "x int"), folder)
    overwrite_parquet(spark.createDataFrame([(9,)], "x int"), folder)
    assert [r.x for r in spark.read.parquet(folder).collect()] == [9]
    assert [r.x for r in scan_parquet_glob(spark, folder).collect()] == [9]


def test_replace_table_replaces(spark):
    replace_table(spark.createDataFrame([(1,), (2,)], "x int"), "t_sources", "numbers")
    table = replace_table(spark.createDataFrame([(7,)], "x int"), "t_sources", "numbers")
    assert [r.x for r in table.collect()] == [7]
