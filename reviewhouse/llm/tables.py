"""Reading the corpus tables the jobs of this package work on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewhouse.session import checkpoint_root


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One landing table; a single Parquet file or a folder of part files."""
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder, for results used several times."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def sent_if_small(df: DataFrame, rows: int = 100_000) -> DataFrame:
    """``df`` marked for broadcast if it has at most ``rows`` rows; beyond that, joins shuffle both sides."""
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df
