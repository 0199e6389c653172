"""Currencies, supplier prices, list changes and bottle sizes on small tables with known answers.

All suppliers, products and prices are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from offersieve.plans import price_lists
from offersieve.plans.pipeline import Screening
from offersieve.sources.tables import SCHEMAS, Inputs

from .conftest import data_dir


def day(n: int, hour: int = 12) -> dt.datetime:
    return dt.datetime(2025, 3, n, hour)


def tables(spark, **rows) -> Inputs:
    rows = {name: rows.get(name, []) for name in SCHEMAS} | {
        "header_aliases": [("ean", "barcode"), ("text", "description"), ("preis eur", "price"), ("price $", "price"), ("stock", "qty")]
    }
    return Inputs(**{name: spark.createDataFrame(values, SCHEMAS[name]) for name, values in rows.items()})


def offer(offer_id, supplier_id, received, price="price"):
    return (offer_id, supplier_id, f"{offer_id}.xlsx", received, None, ["ean", "text", price, "stock"])


def line(offer_id, row_no, *cells):
    return (offer_id, row_no, 1, list(cells), day(20))


def test_currency_from_header_or_supplier(spark):
    files = [
        offer(1, 1, day(5), "Preis EUR"), offer(2, 1, day(5)), offer(3, 1, day(2)), offer(4, 2, day(5)),
        offer(5, 1, day(9)), offer(6, 3, day(30), "Price $"), offer(2, 1, day(5)),
    ]
    agreed = [(1, " usd ", day(3)), (1, " usd ", day(3)), (1, "ILS", day(8)), (2, " ", day(1))]
    rates = [("EUR", day(4), 1.1), ("EUR", day(5, 13), 1.2), ("USD", day(5), 1.0), ("USD", day(5), 1.0), ("ILS", day(10), 0.3)]
    t = tables(spark, offer_files=files, supplier_currencies=agreed, exchange_rates=rates)
    assert sorted(map(tuple, price_lists.offer_currencies(t).collect())) == [
        (1, "EUR", "header", 1.1), (2, "USD", "supplier", 1.0), (3, None, None, None), (4, None, None, None),
        (5, "ILS", "supplier", None), (6, "USD", "header", 1.0),
    ]


@pytest.mark.parametrize(
    "header,want",
    [("preis €", ["EUR"]), ("neuro price", []), ("price eur/usd", ["EUR", "USD"]), ("EUROS", ["EUR"]), ("aed2", ["AED"]), ("מחיר ₪", ["ILS"])],
)
def test_currencies_that_a_header_names(spark, header, want):
    named = price_lists._named_currencies(F.col("h")).alias("x")
    assert spark.createDataFrame([(header,)], "h string").select(named).first().x == want


def test_current_prices_of_suppliers(spark):
    files = [offer(1, 1, day(4), "Price $"), offer(2, 1, day(5), "Price $"), offer(3, 2, day(5), "Preis EUR"), offer(4, 3, day(5))]
    lines = [
        line(1, 1, "100", "a", "1", "50"), line(2, 1, "100", "a", "6", "50"), line(2, 2, "100", "a", "5.5", "50"),
        line(3, 1, "100", "a", "2.5", "50"), line(3, 2, "200", "b", "4", None), line(4, 1, "100", "a", "1", "50"),
    ]
    t = tables(spark, offer_files=files, offer_lines=lines, exchange_rates=[("USD", day(1), 1.0), ("EUR", day(1), 2.0)])
    assert sorted(map(tuple, price_lists.supplier_prices(t).collect())) == [
        (100, 1, 2, Decimal("5.5"), "USD", 5.5, 5.0, pytest.approx(0.1), 2),
        (100, 2, 3, Decimal("2.5"), "EUR", 5.0, 5.0, 0.0, 2),
        (200, 2, 3, Decimal("4"), "EUR", 8.0, 8.0, 0.0, 1),
    ]


def test_changes_between_price_lists(spark):
    files = [offer(7, 1, day(1)), offer(5, 1, day(2)), offer(6, 1, day(3)), offer(8, 2, day(3))]
    lines = [
        line(7, 1, "100", "a", "9", "50"), line(7, 2, "200", "b", None, None), line(5, 1, "100", "a", "8", "60"),
        line(5, 2, "200", "b", "3", "1"), line(5, 3, "300", "c", "2", None), line(8, 1, "100", "a", "1", "50"),
    ]
    changes = price_lists.list_changes(Screening(tables(spark, offer_files=files, offer_lines=lines)))
    assert sorted((tuple(r) for r in changes.collect()), key=lambda r: (r[1], r[3])) == [
        (1, 5, 7, 100, "kept", Decimal("8"), Decimal("9"), 60, 50),
        (1, 5, 7, 200, "gone", None, None, None, None),
        (1, 5, 7, 300, "new", Decimal("2"), None, None, None),
        (1, 6, 5, 100, "gone", None, Decimal("8"), None, 60),
        (1, 6, 5, 300, "gone", None, Decimal("2"), None, None),
    ]


@pytest.mark.parametrize(
    "text,want",
    [("Rose 7,5 ML and 7.50ml", [7.5]), ("100 ml + 50ml", [50.0, 100.0]), ('30 מ"ל', [30.0]), ("30מ״ל", [30.0]),
     ("5 mls, ml 7", []), (None, [])],
)
def test_sizes_in_texts(spark, text, want):
    assert spark.createDataFrame([(text,)], "t string").select(price_lists.sizes_ml(F.col("t")).alias("x")).first().x == want


def test_listings_of_another_size(spark):
    catalog = [(code, listing, None, 0, None, None, None, None, None) for code, listing in [("100", "L1"), ("100", " L2"), ("200", "L3")]]
    market = [(listing, title, *[None] * 6, day(1)) for listing, title in [("L1 ", "Rose 50ml"), ("L1", "Rose 30 ml"), ("L2", "Rose 100ml"), ("L3", "Iris")]]
    lines = [line(1, 1, "100", "rose 100 ml", "9", "50"), line(1, 2, "200", "iris 5ml", "9", "50")]
    t = tables(spark, offer_files=[offer(1, 1, day(1))], offer_lines=lines, catalog_entries=catalog, market_stats=market)
    assert [tuple(r) for r in price_lists.mismatched_sizes(Screening(t)).collect()] == [(1, 1, 100, "L1", [100.0], [30.0, 50.0])]


@pytest.mark.parametrize(
    "job,key",
    [
        (price_lists.supplier_currency, ["offer_id"]),
        (price_lists.compare_supplier_prices, ["barcode", "supplier_id"]),
        (price_lists.price_list_changes, ["offer_id", "barcode"]),
        (price_lists.size_mismatches, ["offer_id", "first_row_no", "barcode", "listing_id"]),
    ],
)
def test_one_row_per_key_on_odd_tables(spark, job, key):
    rows = job(spark, data_dir("odd"))
    assert rows.groupBy(*key).count().where("count > 1").isEmpty()
    assert not rows.isEmpty()
