"""File and catalog sources and sinks.

Landing inputs are read with declared schemas (no inference scan). Staged datasets and warehouse
tables are always replaced whole, which makes every job safe to rerun after a failure: Spark's
commit protocol publishes a dataset only when its write job succeeds, and a rerun overwrites
whatever an interrupted run left behind.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reviewhouse.operators.partitioning import spread_for_cpu
from reviewhouse.schemas import LANDING_SCHEMAS


def landing_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_landing(spark: SparkSession, source_dir: str, name: str, spread: bool = False) -> DataFrame:
    """Read one landing table (``movie_review``, ``log_reviews``, ...) from a folder of Parquet files.

    ``spread=True`` is for jobs whose per-row work is CPU-heavy (XML, long texts): see
    :func:`reviewhouse.operators.partitioning.spread_for_cpu`.
    """
    df = spark.read.schema(LANDING_SCHEMAS[name]).parquet(landing_path(source_dir, name))
    return spread_for_cpu(df) if spread else df


def scan_csv_inferred(spark: SparkSession, path: str, schema: StructType | None = None, **options) -> DataFrame:
    """Read a CSV file with a header line; infer types unless a schema is given.

    Quoting stays at Spark's defaults; pass ``escape='"', multiLine=True`` for RFC 4180 files whose
    fields hold doubled quotes or line breaks (such files cannot be split across tasks).
    """
    reader = spark.read.option("header", True)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    return reader.options(**options).csv(path)


def scan_csv_declared(spark: SparkSession, path: str, schema: StructType, header: bool = False, **options) -> DataFrame:
    """Load a CSV file by position against a declared schema; a malformed line fails the load.

    No header is skipped by default: a header line is data, as in a positional bulk load.
    """
    return (
        spark.read.schema(schema)
        .option("header", header)
        .option("mode", "FAILFAST")
        .options(**options)
        .csv(path)
    )


# CSV that keeps every value: quotes are doubled, line breaks and spaces stay, NULL is an empty field and '' a quoted one.
LOSSLESS_CSV = {
    "header": True, "escape": '"', "lineSep": "\n", "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
}


def write_lossless_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` to a new folder of CSV files from which :func:`read_lossless_csv` gets every value back."""
    df.write.options(**LOSSLESS_CSV).csv(path)


def read_lossless_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV files with a header line, quoted line breaks and doubled quotes; an empty field is NULL, ``""`` is ''.

    A value that doesn't fit ``schema`` fails the read. As quoted values may hold line breaks, each file is read by one
    task: deliver large tables as many files.
    """
    # Spark turns values equal to nullValue into NULL, and its default is ''. No text holds this one.
    return spark.read.schema(schema).options(**LOSSLESS_CSV, multiLine=True, mode="FAILFAST", nullValue="\0null\0").csv(path)


def overwrite_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace a staged Parquet dataset with the rows of ``df``."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def scan_parquet_glob(spark: SparkSession, path: str, pattern: str = "*.parquet") -> DataFrame:
    """Load every part file under ``path`` whose name matches ``pattern`` as one table."""
    return spark.read.option("pathGlobFilter", pattern).parquet(path)


def ensure_database(spark: SparkSession, database: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")


def table_location(spark: SparkSession, database: str, name: str) -> str:
    """Storage folder of a warehouse table: ``<warehouse dir>/<database>.db/<name>``."""
    root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    return f"{root}/{database}.db/{name}"


def replace_table(df: DataFrame, database: str, name: str, location: str | None = None) -> DataFrame:
    """Create the database if needed, replace the table's rows with ``df`` and return the table.

    The table is bound to an explicit folder, so a rerun in a fresh session replaces the files an
    earlier session (or an interrupted run) left there instead of refusing a non-empty location.
    """
    spark = df.sparkSession
    ensure_database(spark, database)
    path = location or table_location(spark, database, name)
    df.write.mode("overwrite").format("parquet").option("path", path).saveAsTable(f"`{database}`.`{name}`")
    return spark.table(f"`{database}`.`{name}`")


def publish_table(spark: SparkSession, database: str, name: str, folder: str) -> None:
    """Point a catalog table at the Parquet files in ``folder``. Files it had before stay where they are."""
    ensure_database(spark, database)
    table, create = f"`{database}`.`{name}`", f"CREATE TABLE IF NOT EXISTS `{database}`.`{name}` USING parquet LOCATION '{folder}'"
    spark.sql(create)
    if spark.table(table).dtypes != spark.read.parquet(folder).dtypes:
        spark.sql(f"DROP TABLE IF EXISTS {table}")
        spark.sql(create)
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{folder}'")
    spark.catalog.refreshTable(table)


def replace_partitioned_table(df: DataFrame, database: str, name: str, partition_by: list[str],
                              location: str | None = None) -> DataFrame:
    """Like :func:`replace_table`, for a table partitioned by ``partition_by`` (stored last).

    Rows are rebalanced on the partition columns first, so each partition is written by few tasks
    (few files) while adaptive execution still splits an oversized partition.
    """
    spark = df.sparkSession
    ensure_database(spark, database)
    path = location or table_location(spark, database, name)
    df.hint("rebalance", *partition_by).write.mode("overwrite").format("parquet").partitionBy(*partition_by).option("path", path) \
        .saveAsTable(f"`{database}`.`{name}`")
    return spark.table(f"`{database}`.`{name}`")


def replace_partitions(df: DataFrame, database: str, name: str) -> None:
    """Overwrite only the partitions of a partitioned table that ``df`` has rows for.

    Other partitions are left as they are (dynamic partition overwrite, switched on for this
    write only).
    """
    spark = df.sparkSession
    full = f"`{database}`.`{name}`"
    columns = spark.table(full).columns
    partition_by = [c.name for c in spark.catalog.listColumns(f"{database}.{name}") if c.isPartition]
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    setting = "spark.sql.sources.partitionOverwriteMode"
    previous = spark.conf.get(setting)
    spark.conf.set(setting, "dynamic")
    try:
        df.select(*columns).write.mode("overwrite").insertInto(full)
    finally:
        spark.conf.set(setting, previous)


def append_to_table(df: DataFrame, database: str, name: str) -> None:
    """Append the rows of ``df`` to an existing table (columns matched by name)."""
    full = f"`{database}`.`{name}`"
    df.select(*df.sparkSession.table(full).columns).write.mode("append").insertInto(full)


def row_count_report(spark: SparkSession, counts: list[tuple[str, int]], name_col: str) -> DataFrame:
    """A small two-column report (name, row_count) of tables a job has written."""
    return spark.createDataFrame(counts, f"{name_col} string, row_count bigint")
