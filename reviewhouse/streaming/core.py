"""Streaming sources, sinks and the change-table pattern."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reviewhouse.schemas import LANDING_SCHEMAS
from reviewhouse.session import path_exists


def landing_stream(spark: SparkSession, path: str, table: str, max_files_per_trigger: int | None = None,
                   file_glob: str | None = None) -> DataFrame:
    """A landing table read as a stream of Parquet files arriving in folder ``path`` (oldest first).

    ``file_glob`` restricts the stream to matching file names when the folder holds other files.
    """
    reader = spark.readStream.schema(LANDING_SCHEMAS[table]).option("latestFirst", False)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def run_to_completion(query: StreamingQuery) -> None:
    """Wait for an available-now query and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")


def append_to_files(df: DataFrame, output_dir: str, checkpoint_dir: str, available_now: bool = True,
                    processing_time: str | None = None) -> StreamingQuery:
    """Append a stream to a Parquet dataset with exactly-once commits tracked in ``checkpoint_dir``."""
    writer = df.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")
    return writer.start(output_dir)


def change_table_writer(changes_dir: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch function writing a micro-batch's changed groups to ``changes_dir/batch_id=N``.

    Replaying a batch after a failure overwrites the same folder, so the table never holds a batch
    twice.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{changes_dir.rstrip('/')}/batch_id={batch_id}")

    return write


def emit_changes(df: DataFrame, changes_dir: str, checkpoint_dir: str, available_now: bool = True,
                 processing_time: str | None = None) -> StreamingQuery:
    """Run a streaming aggregation in update mode, recording changed groups per micro-batch."""
    writer = (df.writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir)
              .foreachBatch(change_table_writer(changes_dir)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")
    return writer.start()


def current_from_changes(spark: SparkSession, changes_dir: str, keys: list[str], values: list[str], schema: str) -> DataFrame:
    """The current result of a change table: for each key, the row of its latest batch.

    A stream that has had no batch yet has no change table and gives no rows; an unreadable one is an error.
    """
    if not path_exists(spark, changes_dir):
        return spark.createDataFrame([], schema)
    latest = spark.read.parquet(changes_dir).groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("latest"))
    return latest.select(*keys, *[F.col(f"latest.{v}").alias(v) for v in values])
