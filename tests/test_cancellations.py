"""Origins of cancelled purchase lines, on lines made up for the test."""

import datetime as dt
import random

from reviewhouse.plans.cancellations import cancelled_purchase_origins

SCHEMA = "invoice_number string, stock_code string, customer_id bigint, quantity int, invoice_date timestamp_ntz"


def day(n, hour=12):
    return dt.datetime(2021, 1, 1, hour) + dt.timedelta(n)


def plain(rows):
    found = []
    for c in rows:
        if not (c[0] or "").startswith("C"):
            continue
        fits = [o for o in rows if o[0] and not o[0].startswith("C") and None not in (*c[1:], *o[1:]) and o[1:3] == c[1:3]
                and o[4] < c[4] and o[3] >= abs(c[3])]
        latest = max((o[4] for o in fits), default=None)
        invoice = min((o[0] for o in fits if o[4] == latest), default=None)
        found.append((*c, invoice, latest, (c[4] - latest).days if latest else None))
    return sorted(found, key=repr)


def test_by_hand(spark):
    rows = [("1", "a", 7, 5, day(0)), ("2", "a", 7, 2, day(1)), ("4", "a", 7, 2, day(3)), ("3", "a", 7, 2, day(3)), ("C5", "a", 7, -2, day(4, 11)),
            ("C6", "a", 7, -3, day(4)), ("C7", "a", 7, -6, day(4)), ("C8", "a", 7, -2, day(3)), ("C8", "a", 7, -2, day(3)), (None, "a", 7, 9, day(3)),
            ("C9", None, 7, -1, day(4)), ("C9", "a", None, -1, day(4)), ("C9", "a", 7, None, day(4)), ("C9", "a", 7, -1, None), ("c1", "a", 7, 1, day(4))]
    got = {r.invoice_number: (r.origin_invoice, r.days_to_cancel) for r in cancelled_purchase_origins(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {"C5": ("3", 0), "C6": ("1", 4), "C7": (None, None), "C8": ("2", 2), "C9": (None, None)}


def test_hot_product_over_many_ranges_equals_comparing_all_lines(spark):
    rng = random.Random(4)
    rows = [(("C" if rng.random() < 0.3 else "") + str(rng.randrange(90)), "a" if rng.random() < 0.8 else "b", rng.choice([7, 7, 7, 8]),
             rng.randrange(-3, 40), day(rng.randrange(150))) for _ in range(1500)]
    partitions = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = cancelled_purchase_origins(spark.createDataFrame(rows, SCHEMA)).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", partitions)
    assert sorted(map(tuple, got), key=repr) == plain(rows)
    assert cancelled_purchase_origins(spark.createDataFrame([], SCHEMA)).count() == 0
