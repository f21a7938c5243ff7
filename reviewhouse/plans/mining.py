"""Basket mining and identity graphs: products bought together and customers linked by shared devices.

Single products and pairs are counted directly, pairs among frequent items only. Larger itemsets come from Spark
MLlib's parallel FP-growth, which grows them from conditional FP-trees sharded by item; it gets only what can be in one. Identity
clusters are connected components of the customer-identifier graph (see
:mod:`reviewhouse.operators.graph`).
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewhouse.operators.graph import connected_components
from reviewhouse.plans.logs import FLATTEN_LOG_ENTRIES_SQL, flatten_log_entries
from reviewhouse.plans.purchases import is_cancellation_expr
from reviewhouse.session import checkpoint_root, stored_once
from reviewhouse.sources.files import read_landing

BASKET_PAIR_SUPPORT = 0.005
ITEMSET_SUPPORT = 0.01


def basket_lines(purchases: DataFrame) -> DataFrame:
    """Distinct (invoice_number, stock_code) pairs of the invoices that aren't cancellations."""
    return (
        purchases.where(F.col("invoice_number").isNotNull() & F.col("stock_code").isNotNull() & ~is_cancellation_expr())
        .select("invoice_number", "stock_code").distinct()
    )


def _min_count(n_baskets: int, fraction: float) -> int:
    """max(2, ceil(fraction x n)) computed exactly (the fraction is taken as its decimal text)."""
    return max(2, math.ceil(Fraction(str(fraction)) * n_baskets))


def frequent_items(lines: DataFrame, min_count: int) -> DataFrame:
    """(stock_code, baskets) of the stock codes in at least ``min_count`` baskets."""
    return lines.groupBy("stock_code").agg(F.count(F.lit(1)).alias("baskets")).where(F.col("baskets") >= min_count)


def pairs_in_baskets(lines: DataFrame, items: DataFrame) -> DataFrame:
    """(invoice_number, item_a, item_b) for each pair of ``items`` in a basket, in code point order."""
    sets = (lines.join(items.select("stock_code"), "stock_code", "left_semi")
            .groupBy("invoice_number").agg(F.array_sort(F.collect_list("stock_code")).alias("items")))
    later = F.slice("items", F.col("at") + 2, F.size("items"))
    return (sets.select("invoice_number", "items", F.posexplode("items").alias("at", "item_a"))
            .select("invoice_number", "item_a", F.explode(later).alias("item_b")))


def frequent_pairs(pairs: DataFrame, min_count: int) -> DataFrame:
    return pairs.groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("baskets")).where(F.col("baskets") >= min_count)


def baskets_of_larger_sets(pairs: DataFrame, frequent: DataFrame) -> DataFrame:
    """(items) of each basket, without those that can't be in a frequent set of three or more.

    All pairs within a frequent set are frequent, so its items have two frequent partners in every basket that holds it.
    """
    linked = pairs.join(frequent, ["item_a", "item_b"], "left_semi")
    items = (linked.select("invoice_number", F.explode(F.array("item_a", "item_b")).alias("item"))
             .groupBy("invoice_number", "item").agg(F.count(F.lit(1)).alias("partners")).where("partners >= 2"))
    return items.groupBy("invoice_number").agg(F.collect_list("item").alias("items")).where(F.size("items") >= 3).select("items")


def frequent_itemsets_of(basket_df: DataFrame, min_count: int, n_baskets: int) -> DataFrame:
    """Every itemset contained in at least ``min_count`` baskets, items in code point order."""
    if n_baskets < min_count:
        return basket_df.sparkSession.createDataFrame([], "items array<string>, baskets bigint")
    # FP-growth keeps itemsets with freq >= ceil(minSupport * n); aim half a basket below min_count.
    model = FPGrowth(itemsCol="items", minSupport=(min_count - 0.5) / n_baskets, minConfidence=1.0).fit(basket_df)
    return model.freqItemsets.select(F.array_sort("items").alias("items"), F.col("freq").alias("baskets"))


def frequent_itemsets(purchases: DataFrame, support: float = ITEMSET_SUPPORT) -> DataFrame:
    """Product sets of any size bought together in at least max(2, ceil(support x N)) baskets."""
    checkpoint_root(purchases.sparkSession)
    with stored_once(basket_lines(purchases), "basket-lines") as lines:
        n = lines.select("invoice_number").distinct().count()
        need = _min_count(n, support)
        # Computed while the stored lines are there.
        items = frequent_items(lines, need).checkpoint()
        together = pairs_in_baskets(lines, items)
        pairs = frequent_pairs(together, need).checkpoint()
        larger = baskets_of_larger_sets(together, pairs).checkpoint()
    return (items.select(F.array("stock_code").alias("items"), "baskets")
            .unionAll(pairs.select(F.array("item_a", "item_b"), "baskets"))
            .unionAll(frequent_itemsets_of(larger, need, larger.count()).where(F.size("items") >= 3)))


def basket_pairs(purchases: DataFrame, support: float = BASKET_PAIR_SUPPORT) -> DataFrame:
    """Pairs of stock codes contained in at least max(2, ceil(support x N)) baskets, with their support."""
    checkpoint_root(purchases.sparkSession)
    lines = basket_lines(purchases).checkpoint()
    n = lines.select("invoice_number").distinct().count()
    need = _min_count(n, support)
    # A frequent pair consists of frequent items, so the others never take part in a pair.
    pairs = frequent_pairs(pairs_in_baskets(lines, frequent_items(lines, need)), need)
    return pairs.withColumn("support", F.col("baskets") / F.lit(float(max(n, 1))))


def identity_clusters(logs: DataFrame, reviews: DataFrame) -> DataFrame:
    """Customers grouped into clusters linked by a shared IP address or phone number in their logs."""
    entries = flatten_log_entries(logs).where(F.col("review_id").isNotNull())
    identifiers = entries.select(
        "review_id",
        F.explode(F.array(
            F.when(F.col("ip").isNotNull(), F.concat(F.lit("ip:"), F.col("ip"))),
            F.when(F.col("phone_number").isNotNull(), F.concat(F.lit("phone:"), F.col("phone_number"))),
        )).alias("identifier"),
    ).where(F.col("identifier").isNotNull()).distinct()
    owners = (reviews.where(F.col("id_review").isNotNull() & F.col("cid").isNotNull())
              .select(F.col("id_review").alias("review_id"), F.col("cid").cast("long").alias("customer_id")).distinct())
    edges = identifiers.join(owners, "review_id").select("customer_id", "identifier")
    components = connected_components(edges, member="customer_id", identifier="identifier")
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return components.join(sizes, "component").select(
        "customer_id", F.col("component").alias("cluster_id"), "cluster_size")


# ---- jobs over a folder of landing tables -------------------------------------------------


def basket_pairs_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return basket_pairs(read_landing(spark, source_dir, "user_purchase"))


def frequent_itemsets_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return frequent_itemsets(read_landing(spark, source_dir, "user_purchase"))


def identity_clusters_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return identity_clusters(read_landing(spark, source_dir, "log_reviews", spread=True),
                             read_landing(spark, source_dir, "movie_review"))


# ---- the same results as DuckDB SQL (checked by the tests) ---------------------------------

BASKET_PAIRS_SQL = """
WITH b AS (SELECT DISTINCT invoice_number, stock_code FROM user_purchase
           WHERE invoice_number IS NOT NULL AND stock_code IS NOT NULL AND NOT starts_with(invoice_number, 'C')),
n AS (SELECT COUNT(DISTINCT invoice_number) AS n FROM b),
p AS (SELECT x.stock_code AS item_a, y.stock_code AS item_b, COUNT(*) AS baskets
      FROM b x JOIN b y ON x.invoice_number = y.invoice_number AND x.stock_code < y.stock_code GROUP BY 1, 2)
SELECT item_a, item_b, CAST(baskets AS BIGINT) AS baskets, CAST(baskets AS DOUBLE) / n AS support
FROM p, n WHERE baskets >= greatest(2, (n + 199) // 200)
"""

IDENTITY_CLUSTERS_SQL = f"""
WITH RECURSIVE e AS (
  SELECT DISTINCT o.cid AS customer_id, i.identifier
  FROM (SELECT review_id, 'ip:' || ip AS identifier FROM ({FLATTEN_LOG_ENTRIES_SQL}) f WHERE ip IS NOT NULL AND review_id IS NOT NULL
        UNION ALL
        SELECT review_id, 'phone:' || phone_number FROM ({FLATTEN_LOG_ENTRIES_SQL}) f
        WHERE phone_number IS NOT NULL AND review_id IS NOT NULL) i
  JOIN (SELECT DISTINCT id_review, CAST(cid AS BIGINT) AS cid FROM movie_review WHERE id_review IS NOT NULL AND cid IS NOT NULL) o
    ON i.review_id = o.id_review),
linked AS (SELECT DISTINCT a.customer_id AS a, b.customer_id AS b FROM e a JOIN e b ON a.identifier = b.identifier),
reach(a, b) AS (
  SELECT a, b FROM linked
  UNION
  SELECT reach.a, linked.b FROM reach JOIN linked ON reach.b = linked.a)
SELECT a AS customer_id, MIN(b) AS cluster_id, CAST(COUNT(DISTINCT b) AS BIGINT) AS cluster_size
FROM reach GROUP BY a
"""
