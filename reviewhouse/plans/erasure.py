"""Erasing customers from stored reviews, logs, purchases and spend.

The datasets are stored in parts by a hash of the column that an erasure looks for, so only parts that hold a removed row are rewritten, in
place: no earlier file of them remains. Logs carry no customer and are found through the reviews, so the reviews are
rewritten last, and an erasure that was stopped is completed by running it again. Folders of earlier warehouse builds
are not touched; rebuild the warehouse after an erasure and delete them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewhouse.operators.joins import broadcast_if_small
from reviewhouse.plans.warehouse import FACT_CUSTOMER_ANALYTICS_SQL, fact_customer_analytics
from reviewhouse.session import remove_scratch, shared_scratch, stored_once
from reviewhouse.sources.files import read_landing

# Each dataset with the column that its parts are made by, in the order of erasure.
DATASETS = {"log_reviews": "id_review", "user_purchase": "customer_id", "fact_customer_analytics": "customer_id", "movie_review": "id_review"}
PARTS = 64


class ErasureError(RuntimeError):
    """Rows were being replaced when the write failed; the rows to keep are in the folder that the message names."""


def store_in_parts(df: DataFrame, path: str, column: str, parts: int = PARTS) -> None:
    """Replace the dataset at ``path`` with ``df``, divided by a hash of ``column``."""
    placed = df.withColumn("part", F.pmod(F.xxhash64(column), F.lit(parts)).cast("int"))
    placed.hint("rebalance", "part").write.mode("overwrite").partitionBy("part").parquet(path)


def remove_rows(spark: SparkSession, path: str, keys: DataFrame, column: str, also: DataFrame | None = None) -> int:
    """Remove the rows whose ``column`` is among ``keys`` from the dataset at ``path``; how many there were.

    ``also`` has further rows to remove, as keys of the column ``id_review`` on rows without a ``column``. NULL is never among the keys.
    """
    stored = spark.read.parquet(path)
    marked = stored.join(broadcast_if_small(keys.select(column).distinct().withColumn("gone", F.lit(True))), column, "left")
    if also is not None:
        linked = also.select("id_review").distinct().withColumn("linked", F.lit(True))
        marked = marked.join(linked, "id_review", "left").withColumn(
            "gone", F.coalesce("gone", F.col("linked") & F.col(column).isNull())).drop("linked")
    gone = F.coalesce("gone", F.lit(False))
    removed = {r["part"]: r["n"] for r in marked.where(gone).groupBy("part").agg(F.count(F.lit(1)).alias("n")).collect()}  # one row a part
    if not removed:
        return 0
    kept_folder = shared_scratch(spark, "kept-rows")
    marked.where(F.col("part").isin(list(removed)) & ~gone).select(*stored.columns).write.parquet(kept_folder)
    kept = spark.read.schema(stored.schema).parquet(kept_folder)
    emptied = removed.keys() - {r["part"] for r in kept.select("part").distinct().collect()}
    try:
        kept.hint("rebalance", "part").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("part").parquet(path)
        for part in emptied:  # a part without rows isn't replaced by the write above
            kept.drop("part").limit(0).write.mode("overwrite").parquet(f"{path}/part={part}")
    except Exception as error:
        raise ErasureError(f"{path} may lack rows that are in {kept_folder}") from error
    remove_scratch(spark, kept_folder)
    return sum(removed.values())


def erase_customers(spark: SparkSession, root: str, customers: DataFrame) -> DataFrame:
    """Remove ``customers`` (customer_id) from the four datasets below ``root`` and report removed and remaining rows.

    Removed are the customers' reviews, reviews without a customer that share an id with one of those, the logs of all removed
    reviews, and the customers' purchases and spend. Every other row stays as it was. Unknown ids remove nothing.
    """
    root = root.rstrip("/")
    customers = customers.where("customer_id is not null").select(F.col("customer_id").cast("bigint").alias("customer_id"))
    wrote = customers.withColumnRenamed("customer_id", "cid")
    reviews = spark.read.parquet(f"{root}/movie_review")
    theirs = reviews.where("id_review is not null").join(broadcast_if_small(wrote), "cid", "left_semi").select("id_review").distinct()
    removed = {}
    with stored_once(theirs, "erased-reviews") as ids:
        removed["log_reviews"] = remove_rows(spark, f"{root}/log_reviews", ids, "id_review")
        removed["user_purchase"] = remove_rows(spark, f"{root}/user_purchase", customers, "customer_id")
        removed["fact_customer_analytics"] = remove_rows(spark, f"{root}/fact_customer_analytics", customers, "customer_id")
        removed["movie_review"] = remove_rows(spark, f"{root}/movie_review", wrote, "cid", also=ids)
    return spark.createDataFrame([(name, n, spark.read.parquet(f"{root}/{name}").count()) for name, n in removed.items()],
                                 "dataset string, rows_removed bigint, rows_left bigint")


def erase_customer_data_job(spark: SparkSession, source_dir: str, customer_ids: tuple[int, ...] = (12000,),
                            root: str | None = None) -> DataFrame:
    """Store reviews, logs, purchases and spend below ``root`` (by default a new folder) and erase customers from them."""
    root = root or shared_scratch(spark, "customer-data")
    purchases = read_landing(spark, source_dir, "user_purchase")
    sources = {"movie_review": read_landing(spark, source_dir, "movie_review"), "log_reviews": read_landing(spark, source_dir, "log_reviews"),
               "user_purchase": purchases, "fact_customer_analytics": fact_customer_analytics(purchases)}
    for name, column in DATASETS.items():
        store_in_parts(sources[name], f"{root}/{name}", column)
    return erase_customers(spark, root, spark.createDataFrame([(i,) for i in customer_ids], "customer_id bigint"))


# The same result as DuckDB SQL for customer 12000 (checked by the tests).
ERASE_CUSTOMER_DATA_SQL = f"""
WITH theirs AS (SELECT DISTINCT id_review FROM movie_review WHERE cid = 12000 AND id_review IS NOT NULL),
marked AS (
  SELECT 'movie_review' AS dataset, COALESCE(cid = 12000, id_review IN (FROM theirs), false) AS gone FROM movie_review
  UNION ALL SELECT 'log_reviews', COALESCE(id_review IN (FROM theirs), false) FROM log_reviews
  UNION ALL SELECT 'user_purchase', COALESCE(customer_id = 12000, false) FROM user_purchase
  UNION ALL SELECT 'fact_customer_analytics', COALESCE(customer_id = 12000, false) FROM ({FACT_CUSTOMER_ANALYTICS_SQL}) f)
SELECT dataset, CAST(COUNT(*) FILTER (gone) AS BIGINT) AS rows_removed, CAST(COUNT(*) FILTER (NOT gone) AS BIGINT) AS rows_left
FROM marked GROUP BY dataset
"""
