"""Star schema of the purchases: product, country and sale date dimensions, and a fact of what each customer bought when."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewhouse.functions.dates import add_date_parts, add_season
from reviewhouse.operators.aggregates import distinct_members, line_value_expr
from reviewhouse.operators.joins import lookup_dimension_keys
from reviewhouse.operators.windows import assign_surrogate_keys
from reviewhouse.plans.warehouse import DEFAULT_WAREHOUSE_DB, _SEASON_SQL
from reviewhouse.session import side_by_side
from reviewhouse.sources.files import read_landing, replace_table


def sale_date() -> Column:
    return F.to_date("invoice_date").alias("sale_date")


def dim_products(purchases: DataFrame) -> DataFrame:
    """Distinct stock codes with the detail that most of their rows have (of equally frequent ones the first in order)."""
    texts = purchases.groupBy("stock_code", "detail").agg((-F.count(F.lit(1))).alias("rarity"))
    detail = F.min(F.when(F.col("detail").isNotNull(), F.struct("rarity", "detail")))["detail"]
    return assign_surrogate_keys(texts.groupBy("stock_code").agg(detail.alias("detail")), "id_dim_products", ["stock_code"])


def dim_country(purchases: DataFrame) -> DataFrame:
    return assign_surrogate_keys(distinct_members(purchases, ["country"]), "id_dim_country", ["country"])


def dim_sale_date(purchases: DataFrame) -> DataFrame:
    """Distinct days with sales, described like the log dates of the review warehouse."""
    days = add_season(add_date_parts(purchases.select(sale_date()).distinct(), "sale_date"), "sale_date")
    return assign_surrogate_keys(days, "id_dim_sale_date", ["sale_date"])


def fact_sales(purchases: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Lines, units and exact spend per sale date, product, country and customer.

    Every row counts, repeats and cancellations too. Lines are summed before keys are looked up, so no join sees single
    lines. A NULL attribute has a NULL key, as in the movie fact.
    """
    bought = purchases.groupBy(sale_date(), "stock_code", "country", "customer_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("units"), F.sum(line_value_expr()).alias("amount_spent"))
    keyed = lookup_dimension_keys(bought, [
        (dims["dim_sale_date"], "sale_date", "id_dim_sale_date"), (dims["dim_products"], "stock_code", "id_dim_products"),
        (dims["dim_country"], "country", "id_dim_country")], checked_broadcast=True)
    return keyed.select("id_dim_sale_date", "id_dim_products", "id_dim_country", "customer_id", "lines", "units", "amount_spent")


def build_sales_star_job(spark: SparkSession, source_dir: str, database: str = DEFAULT_WAREHOUSE_DB) -> DataFrame:
    """Replace the three dimension tables, then the fact; returns the fact."""
    purchases = read_landing(spark, source_dir, "user_purchase")
    dims = side_by_side(spark, {build.__name__: lambda build=build: replace_table(build(purchases), database, build.__name__)
                                for build in (dim_products, dim_country, dim_sale_date)})
    return replace_table(fact_sales(purchases, dims), database, "fact_sales")


# ---- the same results as DuckDB SQL (checked by the tests) ---------------------------------

DIM_PRODUCTS_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY stock_code NULLS LAST) AS BIGINT) AS id_dim_products, stock_code, detail
FROM (SELECT stock_code, detail FROM user_purchase GROUP BY stock_code, detail
      QUALIFY ROW_NUMBER() OVER (PARTITION BY stock_code ORDER BY detail IS NULL, COUNT(*) DESC, detail) = 1) p
"""

DIM_SALE_DATE_SQL = f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY sale_date NULLS LAST) AS BIGINT) AS id_dim_sale_date, sale_date, CAST(day(sale_date) AS BIGINT) AS day,
       CAST(month(sale_date) AS BIGINT) AS month, CAST(year(sale_date) AS BIGINT) AS year, {_SEASON_SQL.format(d='sale_date', y='2021')} AS season
FROM (SELECT DISTINCT CAST(invoice_date AS DATE) AS sale_date FROM user_purchase) d
"""

FACT_SALES_SQL = f"""
WITH p AS ({DIM_PRODUCTS_SQL}), d AS ({DIM_SALE_DATE_SQL}),
c AS (SELECT ROW_NUMBER() OVER (ORDER BY country NULLS LAST) AS id_dim_country, country FROM (SELECT DISTINCT country FROM user_purchase) x)
SELECT d.id_dim_sale_date, p.id_dim_products, CAST(c.id_dim_country AS BIGINT) AS id_dim_country, CAST(u.customer_id AS BIGINT) AS customer_id,
       CAST(COUNT(*) AS BIGINT) AS lines, CAST(SUM(u.quantity) AS BIGINT) AS units,
       CAST(SUM(CAST(u.quantity AS DECIMAL(10,0)) * u.unit_price) AS DECIMAL(29,3)) AS amount_spent
FROM user_purchase u LEFT JOIN d ON d.sale_date = CAST(u.invoice_date AS DATE)
LEFT JOIN p ON p.stock_code = u.stock_code LEFT JOIN c ON c.country = u.country
GROUP BY 1, 2, 3, 4
"""
