"""Session-level helpers: shared folders for checkpoints and intermediate tables.

On a cluster, lineage cuts and streaming progress must live on storage every executor and a
restarted driver can reach. The cluster names that folder in ``spark.checkpoint.dir``; we read it
from the session and only fall back to a folder under the catalog's warehouse directory (also
shared storage) when it is unset.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession


T = TypeVar("T")


def side_by_side(spark: SparkSession, jobs: dict[str, Callable[[], T]]) -> dict[str, T]:
    """Run independent jobs at the same time, so that small ones don't leave the cluster idle; their results by name."""
    with ThreadPoolExecutor(len(jobs)) as pool:
        running = {name: pool.submit(inheritable_thread_target(spark)(job)) for name, job in jobs.items()}
        return {name: job.result() for name, job in running.items()}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session, registered with the SparkContext."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def shared_scratch(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder on shared storage for one run's intermediate data."""
    root = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_root(spark)
    return f"{root.rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """True if a file or folder is at ``path``, on whichever file system it names."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path)


def remove_scratch(spark: SparkSession, path: str) -> None:
    """Delete a scratch folder this run created with :func:`shared_scratch` (recursively)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hadoop_path, True)


@contextmanager
def stored_once(df: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Write ``df`` once to a fresh Parquet folder on shared storage and yield it read back.

    Used when several outputs are built from one expensive intermediate (for example the parsed
    logs behind five dimensions and a fact): later steps read the stored columns instead of
    recomputing the lineage, and a lost executor costs a re-read, not a recomputation. The folder
    is removed when the block ends, so everything built from it must be written inside the block.
    """
    spark = df.sparkSession
    path = shared_scratch(spark, purpose)
    df.write.parquet(path)
    try:
        yield spark.read.parquet(path)
    finally:
        remove_scratch(spark, path)
