"""Basket mining, identity clusters and heavy hitters against brute-force answers."""

import itertools
import math
import random
from collections import Counter

from pyspark.sql import functions as F

from reviewhouse.plans.mining import (basket_pairs, baskets_of_larger_sets, frequent_items, frequent_itemsets, frequent_pairs, identity_clusters,
                                      pairs_in_baskets)
from reviewhouse.plans.reviews import approx_top_review_words, review_words
from reviewhouse.sources.files import read_landing

from .conftest import scale_dir
from .test_logs import SCHEMA, T0, doc, entry

PURCHASE_SCHEMA = ("invoice_number string, stock_code string, detail string, quantity int, invoice_date timestamp_ntz, "
                   "unit_price decimal(8,3), customer_id bigint, country string")


def purchases_from(spark, lines):
    return spark.createDataFrame([(inv, code, None, 1, None, None, None, None) for inv, code in lines], PURCHASE_SCHEMA)


def made_up_lines(seed=7, invoices=120):
    rng = random.Random(seed)
    codes = [f"P{i}" for i in range(12)] + ["p1", "Z"]
    lines = []
    for i in range(invoices):
        inv = f"C{i}" if i % 17 == 0 else str(100 + i)
        for code in rng.sample(codes, rng.randint(1, 6)):
            lines.append((inv, code))
            if rng.random() < 0.1:
                lines.append((inv, code))  # repeated line collapses in the basket
    lines += [(None, "P1"), ("200", None)]
    return lines


def brute_force_itemsets(lines, fraction):
    baskets = {}
    for inv, code in lines:
        if inv is None or code is None or inv.startswith("C"):
            continue
        baskets.setdefault(inv, set()).add(code)
    n = len(baskets)
    need = max(2, math.ceil(n * fraction - 1e-12))
    counts = Counter()
    for items in baskets.values():
        for size in range(1, len(items) + 1):
            for combo in itertools.combinations(sorted(items), size):
                counts[combo] += 1
    return {k: v for k, v in counts.items() if v >= need}, n


def test_frequent_itemsets_brute_force(spark):
    lines = made_up_lines()
    expected, _ = brute_force_itemsets(lines, 0.1)
    got = {tuple(r["items"]): r["baskets"] for r in frequent_itemsets(purchases_from(spark, lines), 0.1).collect()}
    assert got == expected


def test_only_baskets_with_linked_items_are_mined_for_larger_sets(spark):
    lines = [(f"{i}", code) for i in range(4) for code in "ABC"] + [("4", c) for c in "ABD"] + [("5", c) for c in "ABCD"] + [("6", "D")]
    table = spark.createDataFrame(lines, "invoice_number string, stock_code string")
    pairs = pairs_in_baskets(table, frequent_items(table, 3))
    left = baskets_of_larger_sets(pairs, frequent_pairs(pairs, 3)).collect()
    assert sorted("".join(sorted(r["items"])) for r in left) == ["ABC"] * 5


def test_basket_pairs_brute_force(spark):
    lines = made_up_lines(seed=3)
    expected, n = brute_force_itemsets(lines, 0.05)
    pairs = {k: v for k, v in expected.items() if len(k) == 2}
    rows = basket_pairs(purchases_from(spark, lines), 0.05).collect()
    assert {(r["item_a"], r["item_b"]): r["baskets"] for r in rows} == pairs
    assert all(abs(r["support"] - r["baskets"] / n) < 1e-12 for r in rows)


def test_identity_clusters_union_find(spark):
    # Made-up IPs and phone numbers linking customers 1-2-3 (chain), 4 alone, 5-6 by phone.
    reviews = spark.createDataFrame(
        [(1, 1, "a"), (2, 2, "b"), (3, 3, "c"), (4, 4, "d"), (5, 5, "e"), (6, 6, "f"), (7, 6, "g"), (8, None, "h")],
        "id_review long, cid long, review_str string")
    logs = spark.createDataFrame([
        (1, doc(entry(ip="10.0.0.1")), T0), (2, doc(entry(ip="10.0.0.1", phone="555-01")), T0),
        (3, doc(entry(phone="555-01")), T0), (4, doc(entry(ip="10.0.0.9")), T0),
        (5, doc(entry(phone="555-02")), T0), (7, doc(entry(phone="555-02")), T0), (8, doc(entry(ip="10.0.0.9")), T0),
        (None, doc(entry(ip="10.0.0.1")), T0), (6, doc(entry(device="x")), T0),
    ], SCHEMA)
    got = {r["customer_id"]: (r["cluster_id"], r["cluster_size"]) for r in identity_clusters(logs, reviews).collect()}
    assert got == {1: (1, 3), 2: (1, 3), 3: (1, 3), 4: (4, 1), 5: (5, 2), 6: (5, 2)}


def test_approx_top_words_error_bounds(spark):
    reviews = read_landing(spark, scale_dir("sf0.01"), "movie_review")
    exact = Counter({r["word"]: r["c"] for r in review_words(reviews).groupBy("word").agg(F.count("*").alias("c")).collect()})
    n = sum(exact.values())
    c100 = sorted(exact.values(), reverse=True)[99]
    rows = approx_top_review_words(reviews, capacity=200).collect()
    words = [r["word"] for r in rows]
    assert len(words) == len(set(words)) <= 100
    assert all(abs(r["est"] - exact[r["word"]]) <= 0.001 * n or abs(r["est"] - exact[r["word"]]) <= n / 201 for r in rows)
    must = {w for w, c in exact.items() if c > c100 + 0.002 * n}
    assert must <= set(words)
    full = approx_top_review_words(reviews).collect()
    assert all(abs(r["est"] - exact[r["word"]]) <= 0.001 * n for r in full)


def test_connected_components_long_chain(spark):
    from reviewhouse.operators.graph import connected_components

    # A chain of 200 members, each linked to the next by one identifier, plus a separate pair.
    edges = [(i, f"id{i}") for i in range(1, 201)] + [(i + 1, f"id{i}") for i in range(1, 200)]
    edges += [(500, "x"), (501, "x")]
    df = spark.createDataFrame(edges, "member long, identifier string")
    got = {r["member"]: r["component"] for r in connected_components(df).collect()}
    assert all(got[i] == 1 for i in range(1, 201))
    assert got[500] == got[501] == 500
