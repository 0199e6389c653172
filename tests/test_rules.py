"""Screening rules on small tables built here, one rule per test.

All rows are made up for the tests: barcodes, brands and listing ids are
invented and carry no meaning.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from offersieve.functions import cells as C
from offersieve.plans.pipeline import Params, Screening
from offersieve.sources.tables import SCHEMAS, Inputs

from .conftest import data_dir

T0 = dt.datetime(2025, 1, 1)
ALIASES = [("ean", "barcode"), ("bezeichnung", "description"), ("preis eur", "price"), ("menge", "qty"), ("marke", "brand")]


def inputs(spark, files, lines, catalog=(), lookups=(), market=(), deny=()):
    def frame(name, rows):
        return spark.createDataFrame(list(rows), SCHEMAS[name])

    return Inputs(
        offer_files=frame("offer_files", [(o, 1, f"f{o}.xlsx", T0, mode, h) for o, mode, h in files]),
        offer_lines=frame("offer_lines", [(o, r, 1, cells, T0) for o, r, cells in lines]),
        catalog_entries=frame(
            "catalog_entries", [(b, l, sku, p, None, None, None, None, None) for b, l, sku, p in catalog]
        ),
        code_lookups=frame("code_lookups", [(l, "t", e, u, T0) for l, e, u in lookups]),
        market_stats=frame("market_stats", [(l, "t", r, r30, a, b, c, fee, T0) for l, r, r30, a, b, c, fee in market]),
        brand_restrictions=frame("brand_restrictions", [(b, None) for b in deny]),
        header_aliases=frame("header_aliases", ALIASES),
    )


def one(spark, expr, value):
    return spark.createDataFrame([(value,)], "v string").select(expr(F.col("v")).alias("x")).first().x


@pytest.mark.parametrize(
    "text,want",
    [("0012", 12), ("12.0", 12), ("3.614272E12", 3614272000000), ("-5", -5), (" 7 ", 7),
     ("n/a", None), ("", None), ("12.5", None), ("NaN", None), (None, None)],
)
def test_barcode_cells(spark, text, want):
    assert one(spark, C.parse_barcode, text) == want


@pytest.mark.parametrize(
    "text,want",
    [("12,5", Decimal("12.5")), ("\u200f12,50\u00a0\u20aa", Decimal("12.5")), ("12,50 \u20aa", None), ("1,234", Decimal("1.234")),
     ("1,234.50", None), ("1.234,56", None), ("POA", None), ("", None), ("2.00005", Decimal("2.0001"))],
)
def test_price_cells(spark, text, want):
    assert one(spark, C.parse_price, text) == want


@pytest.mark.parametrize(
    "text,qty,plus",
    [("20", 20, False), ("100+", 100, True), (" 12.0 ", 12, False), ("-1", None, False), ("ask", None, False),
     ("", None, False), (None, None, False), ("+5+", 5, True)],
)
def test_quantity_cells(spark, text, qty, plus):
    assert one(spark, C.parse_qty, text) == qty
    assert one(spark, C.qty_plus, text) == plus


@pytest.mark.parametrize(
    "text,first,dash",
    [("Acme Paris EDT", "acme", "acme paris edt"), ("Acme Paris - EDT", "acme", "acme paris"),
     ("בושם - Acme Paris", "בושם", "acme paris"), ("Acme", "acme", "acme"), ("  ", None, None),
     (" ÉCLAT x", "éclat", "éclat x")],
)
def test_brand_from_description(spark, text, first, dash):
    assert one(spark, C.brand_first_token, text) == first
    assert one(spark, C.brand_dash, text) == dash


def test_header_roles_leftmost_wins_and_repeated_extras_are_ignored(spark):
    t = inputs(spark, [(1, None, [" EAN ", "Bezeichnung", "Preis  EUR", "price", "Colour", "colour "])], [])
    roles = {r.col_no: r.role for r in Screening(t).header_roles.collect()}
    assert roles == {1: "barcode", 2: "description", 3: "price", 4: "extra", 5: "extra", 6: "ignored"}


def test_deny_list_matches_exactly_after_folding_case_and_padding(spark):
    files = [(1, None, ["ean", "bezeichnung", "preis eur", "marke"])]
    lines = [(1, 1, ["11", "x", "5", " ACME "]), (1, 2, ["12", "y", "5", "Bolt"]), (1, 3, ["13", "z", "5", None])]
    t = inputs(spark, files, lines, deny=["acme", "bolt"])
    kept = Screening(t, Params(allowed_brands=("Bolt",))).clean.select("barcode").collect()
    assert sorted(r.barcode for r in kept) == [12, 13]


def test_stock_filter_applies_per_line_before_merging(spark):
    files = [(1, None, ["ean", "bezeichnung", "preis eur", "menge"])]
    lines = [(1, i + 1, ["1" + str(i), "d", "5", q]) for i, q in enumerate(["19", "20", "10+", "100+", None])]
    lines += [(1, 10, ["99", "d", "5", "15"]), (1, 11, ["99", "d", "5", "15"])]
    kept = Screening(inputs(spark, files, lines)).clean.collect()
    assert sorted((r.barcode, r.qty, r.qty_plus) for r in kept) == [
        (11, 20, False), (13, 100, True), (14, None, False)
    ]


def test_merging_a_barcode_takes_first_description_least_price_summed_stock(spark):
    files = [(1, None, ["ean", "bezeichnung", "preis eur", "menge", "colour"])]
    lines = [(1, 1, ["5", None, "9.0", "30", None]), (1, 2, ["5", "X", "8.0", "100+", "red"]), (1, 3, ["6", "a", "1", "30", "x"]),
             (1, 4, ["6", "b", None, None, "y"])]
    rows = {r.barcode: r for r in Screening(inputs(spark, files, lines)).clean.collect()}
    assert (rows[5].description, rows[5].price, rows[5].qty, rows[5].qty_plus) == ("X", Decimal("8.0"), 130, True)
    assert rows[5].extras == {"colour": None}
    assert (rows[6].qty, rows[6].price) == (30, Decimal("1"))


def _market(listing, rank=1000, rank30=1000, now=50.0, d30=None, d90=None, fee=3.0):
    return (listing, rank, rank30, now, d30, d90, fee)


def test_report_rules_on_listings_and_market(spark):
    files = [(1, None, ["ean", "bezeichnung", "preis eur"])]
    lines = [(1, 1, ["100", "Offer B", "5"]), (1, 2, ["100", "Offer B2", "6"]), (1, 3, ["200", "P", "5"]),
             (1, 4, ["300", "Q", "5"]), (1, 5, ["400", "R", None])]
    catalog = [("100", " L1 ", None, 0), ("200", "L2", "SKU2", 1), ("300", "L3", "SKU3", 1), ("300", "L3", "SKU3", 0),
               ("400", "L4", "A", None)]
    market = [_market("L1", now=None, d30=30.0, d90=25.0), _market("L1 "), _market("L4", rank=250000),
              _market("L4"), _market("L2")]
    s = Screening(inputs(spark, files, lines, catalog=catalog, market=market))
    rows = sorted((r.first_row_no, r.listing_id, r.description, r.buy_box, r.price) for r in s.report.collect())
    assert rows == [
        (1, "L1", "Offer B", Decimal("25.0000"), Decimal("5")),
        (1, "L1", "Offer B", Decimal("50.0000"), Decimal("5")),
        (2, "L1", "Offer B", Decimal("25.0000"), Decimal("6")),
        (2, "L1", "Offer B", Decimal("50.0000"), Decimal("6")),
        (5, "L4", "A", Decimal("50.0000"), None),
    ]
    assert {r.barcode for r in s.missing.collect()} == set()


def test_market_rank_bounds_and_missing_prices(spark):
    market = [_market("A", 249999, 249999), _market("B", 250000, 1), _market("C", None, 1),
              _market("D", now=None), _market("E", fee=None), _market("F", now=float("nan"), d30=40.0)]
    t = inputs(spark, [], [], market=market)
    kept = {r.listing_id: r.buy_box for r in Screening(t).market.collect()}
    assert kept == {"A": Decimal("50.0000"), "F": Decimal("40.0000")}


def test_lookup_prefers_ean_codes_and_only_fills_missing_barcodes(spark):
    files = [(1, None, ["ean", "bezeichnung", "preis eur"])]
    lines = [(1, 1, ["1", "a", "5"]), (1, 2, ["2", "b", "5"]), (1, 3, ["3", "c", "5"]), (1, 4, ["7", "d", "5"])]
    catalog = [("7", "K7", "S", 1)]
    lookups = [("X1", "1, 2,n/a,0", "3"), ("X2", None, "003"), ("X3", "7", None)]
    s = Screening(inputs(spark, files, lines, catalog=catalog, lookups=lookups))
    pairs = sorted((r.barcode, r.listing_id, r.source) for r in s.listings.collect())
    assert pairs == [(1, "X1", "lookup"), (2, "X1", "lookup"), (3, "X2", "lookup")]
    assert sorted(r.barcode for r in s.missing.collect()) == [1, 2, 3]


def test_file_without_quantity_column_keeps_one_row_per_line(spark):
    files = [(1, "dash", ["ean", "bezeichnung", "preis eur"])]
    lines = [(1, 1, ["100", "Acme - EDT", "5"]), (1, 2, ["100", "Acme - EDP", "4"])]
    catalog = [("100", "L1", None, 0)]
    s = Screening(inputs(spark, files, lines, catalog=catalog, market=[_market("L1")]))
    rows = sorted((r.first_row_no, r.description, r.qty) for r in s.report.collect())
    assert rows == [(1, "Acme - EDT", None), (2, "Acme - EDT", None)]


def test_numbers_are_read_exactly(spark):
    texts = ["12.00000000001", "12.0000000000000", "1.00004999999", "1.00005"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select(C.parse_whole_number(F.col("t")).alias("n"), C.parse_price(F.col("t")).alias("p")).collect()
    assert [r.n for r in rows] == [None, 12, None, None]
    powers = ["1.000000000001E1", "1.000000000001e12", "1000000000000E-12", "5E-11", "1.20E1", "4.01E12", "0.0E-20", "12E", "0.000000000001E12"]
    df = spark.createDataFrame(enumerate(powers), "i int, t string")
    found = {r.t: r.n for r in df.select("t", C.parse_whole_number(F.col("t")).alias("n")).collect()}
    assert [found[t] for t in powers] == [None, 1000000000001, 1, None, 12, 4010000000000, 0, None, 1]
    assert [str(r.p) for r in rows[2:]] == ["1.0000", "1.0001"]


def test_restricted_brands_can_be_kept(spark):
    folder = data_dir("odd")
    kept = Screening.read(spark, folder, Params(drop_restricted=False)).flagged
    assert kept.where("denied").count() == 0 < Screening.read(spark, folder).flagged.where("denied").count()
