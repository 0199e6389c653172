"""Brands in descriptions, mistyped barcodes and prices per dozen, against plain comparisons of everything with everything.

Products, brands and prices are made up for the tests.
"""

from __future__ import annotations

import random
from statistics import median

import pytest
import regex
from pyspark.sql import functions as F

from offersieve.plans.barcode_repair import repair_barcodes
from offersieve.plans.brand_mentions import brand_mentions, brands_in_descriptions
from offersieve.plans.pipeline import Screening
from offersieve.plans.price_units import price_units, usual_prices

from .conftest import data_dir

SIGN = r"[\p{L}\p{M}\p{Nd}]"


def plain(text):
    return regex.sub(r"\s+", " ", text.lower()).strip()


def plain_mentions(text, brands):
    """Brands by searching the text for each, without places inside a longer one's."""
    text = plain(text or "")
    places = [
        (m.start(), m.end(), b)
        for b in {plain(b) for b in brands} - {""}
        for m in regex.finditer(rf"(?<!{SIGN}){regex.escape(b)}(?!{SIGN})", text, overlapped=True)
    ]
    inside = lambda p, q: q[0] <= p[0] and p[1] <= q[1] and q[1] - q[0] > p[1] - p[0]
    return {p[2] for p in places if not any(inside(p, q) for q in places)}


BRANDS = ["Nami", " NAMI  Blu ", "blu sera", "l'amour", "Dr. K", "& co", "4711", "a b a", "été", "", None, "nami", "b!"]
TEXTS = [
    "Nami blu sera 50ml", "NAMI  BLU", "naminami blu", "x nami-blu, nami", "L'Amour & Co.", "dr. k", "dr. kim dr.k", "a & co x&co & cola",
    "47114711 4711!", "a b a b a", "éte ÉTÉ été́", None, "", " ", "word " * 3000 + "nami", "ab! b! b!b", "nami blu nami",
]


def test_named_brands_equal_a_search_for_each(spark):
    lines = spark.createDataFrame([(1, i, t) for i, t in enumerate(TEXTS)], "offer_id long, row_no long, description string")
    brands = spark.createDataFrame([(b,) for b in BRANDS], "brand string")
    got = {(r.row_no, r.brand) for r in brand_mentions(lines, brands).collect()}
    assert got == {(i, b) for i, t in enumerate(TEXTS) for b in plain_mentions(t, [b for b in BRANDS if b])}


def test_brands_in_sample_descriptions(spark):
    folder = data_dir("odd")
    s = Screening.read(spark, folder)
    brands = [r.brand for r in s.inputs.brand_restrictions.collect()]
    denied = {plain(b) for b in brands}
    lines = s.typed.select("offer_id", "row_no", "description", "brand").collect()
    found = {text: plain_mentions(text, brands) for text in {r.description for r in lines}}
    want = {(r.offer_id, r.row_no, b, r.brand not in denied) for r in lines for b in found[r.description]}
    assert {tuple(r) for r in brands_in_descriptions(spark, folder).collect()} == want and len(want) > 100


def checked(code):
    return sum(int(d) * (3 if i % 2 else 1) for i, d in enumerate(reversed(str(code)))) % 10 == 0


def one_error(a, b):
    digits = "0123456789"
    cuts = [(a[:i], a[i:]) for i in range(len(a) + 1)]
    near = {x + y[1:] for x, y in cuts if y} | {x + d + y for x, y in cuts for d in digits}
    near |= {x + d + y[1:] for x, y in cuts if y for d in digits} | {x + y[1] + y[0] + y[2:] for x, y in cuts if len(y) > 1}
    return a != b and b in near


def test_repaired_barcodes_equal_comparison_of_all_pairs(spark):
    rng = random.Random(5)
    known = [n for n in (rng.randrange(10 ** rng.choice([3, 4, 13])) for _ in range(400)) if n]
    codes = [int(str(n)[:i] + str(rng.randrange(10)) + str(n)[i + rng.randrange(3) :]) for n in known for i in [rng.randrange(len(str(n)))]]
    codes += [int(t[:i] + t[i + 1] + t[i] + t[i + 2 :]) for t in map(str, known) for i in [len(t) - 2]] + known[:20] + [0, -5, 7, 7]
    catalog = [(f" {n}.0", "L", None, None, *[None] * 5) for n in known] + [("n/a", "L", None, None, *[None] * 5)]
    entries = spark.createDataFrame(catalog, Screening.read(spark, data_dir("odd")).inputs.catalog_entries.schema)
    got = repair_barcodes(spark.createDataFrame([(c,) for c in [*codes, None]], "barcode long"), entries)
    wrong = {c for c in codes if c > 0 and not checked(c) and c not in known}
    pairs = {(c, k) for c in wrong for k in set(known) if checked(k) and one_error(str(c), str(k))}
    n_candidates = {c: sum(p[0] == c for p in pairs) for c in wrong}
    assert {tuple(r) for r in got.collect()} == {(c, k, codes.count(c), n_candidates[c]) for c, k in pairs} and len(pairs) > 100


def test_keys_of_repaired_barcodes_are_not_broadcast(spark):
    """Each barcode has a key for every digit, too many to pass through one process."""
    entries = spark.createDataFrame([("4006381333931", "L", None, None, *[None] * 5)], Screening.read(spark, data_dir("odd")).inputs.catalog_entries.schema)
    got = repair_barcodes(spark.createDataFrame([(4006381333932,)], "barcode long"), entries)
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin [key" in plan and "BroadcastHashJoin [key" not in plan
    assert [tuple(r) for r in got.collect()] == [(4006381333932, 4006381333931, 1, 1)]


@pytest.mark.parametrize("seed", [1, 2])
def test_usual_price_is_the_median_over_other_suppliers(spark, seed):
    rng = random.Random(seed)
    rows = [(o, o % 5, b, float(rng.randrange(1, 12))) for o in range(40) for b in range(6) if rng.random() < 0.15 * b]
    prices = spark.createDataFrame(rows, "offer_id long, supplier_id long, barcode long, market_price double")
    want = {}
    for _, supplier, barcode, _ in rows:
        others = [p for _, s, b, p in rows if b == barcode and s != supplier]
        if others:
            want[barcode, supplier] = median(others)
    assert {(r.barcode, r.supplier_id): r.usual_price for r in usual_prices(prices).collect()} == want


def test_lists_per_dozen_are_told_from_dear_ones(spark):
    factor = {1: 1, 2: 1.3, 3: 12, 4: 3, 5: 0.9, 6: 12}
    clean = spark.createDataFrame(
        [(o, o, b, f"{(b + 10) * f:.2f}") for o, f in factor.items() for b in range(1, 8)] + [(7, 7, 99, "5"), (8, 1, 1, "0"), (1, 1, 1, None)],
        "offer_id long, supplier_id long, barcode long, price string",
    ).withColumn("price", F.col("price").cast("decimal(18,4)"))
    rates = spark.createDataFrame([(o, None if o == 6 else 0.5) for o in range(1, 9)], "offer_id long, rate double")
    rows = {r.offer_id: r for r in price_units(clean, rates).collect()}
    assert {o: r.per_dozen for o, r in rows.items()} == {1: False, 2: False, 3: True, 4: False, 5: False}
    assert rows[3].n_products == 7 and rows[3].price_factor == pytest.approx(12 / 1.15, rel=0.01)
