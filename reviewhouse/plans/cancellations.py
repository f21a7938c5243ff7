"""Tracing cancelled purchase lines to the purchases they reverse.

A cancelled line's origin is the latest earlier purchase of the same customer and product with at least its quantity. Purchases and
cancelled lines are sorted together by customer, product and time. One pass keeps the purchases that can still be an origin: a purchase
makes all earlier ones with no larger quantity useless, so what is left has falling quantities and is searched by halving.

A customer and product with very many lines are spread over several ranges of time. What each range leaves open is a short list (one
purchase for each quantity at most); these lists are handed on from range to range before the pass that answers.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewhouse.functions.dates import micros_between
from reviewhouse.session import checkpoint_root
from reviewhouse.sources.files import read_landing

GROUP = ["customer_id", "stock_code"]
LINE = "invoice_number string, stock_code string, customer_id bigint, quantity int, invoice_date timestamp_ntz"
MICROS_PER_DAY = 86_400_000_000


class OpenPurchases:
    """The purchases of one customer and product that can still be an origin, in order of time, with falling quantities."""

    def __init__(self, entries: tuple[tuple[int, int, str], ...] = ()):
        self.entries = list(entries)  # (minus quantity, time, invoice), so that the first field rises

    def add(self, quantity: int, time: int, invoice: str) -> None:
        while self.entries and self.entries[-1][0] >= -quantity:
            self.entries.pop()
        self.entries.append((-quantity, time, invoice))

    def latest(self, quantity: int) -> tuple[int | None, str | None]:
        """(time, invoice) of the latest purchase with at least ``quantity``."""
        at = bisect_left(self.entries, -quantity + 1, key=lambda e: e[0])
        return self.entries[at - 1][1:] if at else (None, None)


def passes(batches: Iterator[pa.RecordBatch], carried: dict[int, tuple]) -> Iterator[tuple[pa.RecordBatch, list, tuple, OpenPurchases]]:
    """(batch, origin of each row, group of its last row, what is open there) over the sorted lines of one range."""
    group, held = None, OpenPurchases()
    for batch in batches:
        origins = []
        for part, customer, product, time, sold, quantity, invoice in zip(*(
                (c.cast(pa.int64()) if pa.types.is_timestamp(c.type) else c).to_pylist() for c in batch.columns)):
            if (customer, product) != group:
                before, entries = carried.get(part, (None, ())) if group is None else (None, ())
                group = (customer, product)
                held = OpenPurchases(entries if before == group else ())
            if sold:
                held.add(quantity, time, invoice)
                origins.append((None, None))
            else:
                origins.append(held.latest(abs(quantity)))
        yield batch, origins, group, held


def carried_over(ranges: list) -> dict[int, tuple]:
    """What is open at the start of each range: {range: (group, entries)}, from the first and last group of each and what it leaves open."""
    carried, group, entries = {}, None, ()
    for r in sorted(ranges, key=lambda r: r.part):
        first, last = (r.first_customer, r.first_product), (r.last_customer, r.last_product)
        left = tuple(zip(r.quantities, r.times, r.invoices))
        if first == group:
            carried[r.part] = (group, entries)
            if last == group:
                largest = left[0][0] if left else 1
                left = tuple(e for e in entries if e[0] < largest) + left
        group, entries = last, left
    return carried


def cancelled_purchase_origins(purchases: DataFrame) -> DataFrame:
    """Each cancelled line (invoice number starting with ``C``) with the invoice and time of its origin and the whole days between.

    Of several purchases at the latest time the smallest invoice number counts. A line without customer, product, time or
    quantity has no origin, nor has one without a large enough earlier purchase. Repeated lines are kept.
    """
    checkpoint_root(purchases.sparkSession)
    lines = purchases.select("invoice_number", "stock_code", "customer_id", "quantity", "invoice_date")
    whole = F.col("customer_id").isNotNull() & F.col("stock_code").isNotNull() & F.col("invoice_date").isNotNull() & F.col("quantity").isNotNull()
    cancelled = lines.where(F.col("invoice_number").startswith("C"))
    sold = lines.where(whole & ~F.col("invoice_number").startswith("C") & (F.col("quantity") >= 0))
    sold = sold.join(cancelled.where(whole).select(*GROUP).distinct(), GROUP, "left_semi")
    columns = [*GROUP, "invoice_date", "sold", "quantity", "invoice_number"]
    # At one time, cancelled lines come before purchases, and the smallest invoice number last, where it is found first.
    ordered = (
        cancelled.where(whole).withColumn("sold", F.lit(False)).select(*columns)
        .unionByName(sold.withColumn("sold", F.lit(True)).select(*columns))
        .repartitionByRange(*GROUP, "invoice_date").sortWithinPartitions(*GROUP, "invoice_date", "sold", F.desc("invoice_number"))
        .select(F.spark_partition_id().alias("part"), *columns).checkpoint()
    )

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = None
        for batch, _, group, held in passes(batches, {}):
            if batch.num_rows and first is None:
                first = batch.slice(0, 1).to_pylist()[0]
        if first:
            quantities, times, invoices = zip(*held.entries) if held.entries else ((), (), ())
            yield pa.RecordBatch.from_pylist([{
                "part": first["part"], "first_customer": first["customer_id"], "first_product": first["stock_code"],
                "last_customer": group[0], "last_product": group[1],
                "quantities": list(quantities), "times": list(times), "invoices": list(invoices)}], schema=pa.schema([
                    ("part", pa.int32()), ("first_customer", pa.int64()), ("first_product", pa.string()), ("last_customer", pa.int64()),
                    ("last_product", pa.string()), ("quantities", pa.list_(pa.int64())), ("times", pa.list_(pa.int64())),
                    ("invoices", pa.list_(pa.string()))]))

    carried = carried_over(ordered.mapInArrow(
        summarise, "part int, first_customer bigint, first_product string, last_customer bigint, last_product string, "
        "quantities array<bigint>, times array<bigint>, invoices array<string>").collect())

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, origins, *_ in passes(batches, carried):
            times, invoices = zip(*origins) if origins else ((), ())
            found = pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("invoice_number", "stock_code", "customer_id", "quantity", "invoice_date")),
                 pa.array(invoices, pa.string()), pa.array(times, pa.int64()).cast(pa.timestamp("us"))],
                ["invoice_number", "stock_code", "customer_id", "quantity", "invoice_date", "origin_invoice", "origin_date"])
            yield found.filter(pa.compute.invert(batch.column("sold")))

    traced = ordered.mapInArrow(answer, f"{LINE}, origin_invoice string, origin_date timestamp_ntz")
    untraced = cancelled.where(~whole).select("*", F.lit(None).cast("string").alias("origin_invoice"),
                                              F.lit(None).cast("timestamp_ntz").alias("origin_date"))
    days = F.floor(micros_between(F.col("origin_date"), F.col("invoice_date")) / MICROS_PER_DAY).cast("int")
    return traced.unionByName(untraced).withColumn("days_to_cancel", days)


def cancelled_purchase_origins_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return cancelled_purchase_origins(read_landing(spark, source_dir, "user_purchase"))


# The same result as DuckDB SQL, pairing all lines of a customer and product (checked by the tests).
CANCELLED_PURCHASE_ORIGINS_SQL = """
WITH numbered AS (SELECT row_number() OVER () AS line, * FROM user_purchase)
SELECT c.invoice_number, c.stock_code, CAST(c.customer_id AS BIGINT) AS customer_id, c.quantity, c.invoice_date,
       o.invoice_number AS origin_invoice, o.invoice_date AS origin_date,
       CAST((epoch_us(c.invoice_date) - epoch_us(o.invoice_date)) // 86400000000 AS INTEGER) AS days_to_cancel
FROM numbered c LEFT JOIN user_purchase o
  ON o.customer_id = c.customer_id AND o.stock_code = c.stock_code AND o.invoice_date < c.invoice_date
  AND o.quantity >= abs(CAST(c.quantity AS BIGINT)) AND NOT starts_with(o.invoice_number, 'C')
WHERE starts_with(c.invoice_number, 'C')
QUALIFY row_number() OVER (PARTITION BY c.line ORDER BY o.invoice_date DESC NULLS LAST, o.invoice_number) = 1
"""
