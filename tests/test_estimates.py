"""Estimates and samples checked against exact answers computed by brute force."""

from __future__ import annotations

import math

import pytest

from offersieve.operators.lines import typed_lines
from offersieve.plans import approximate, screening
from offersieve.plans import screening_sql as S

from .conftest import data_dir, duck

FOLDERS = ["odd", "sf0.01"]


def _exact_distinct(con):
    sql = "WITH " + S.TYPED_OFFER_LINES_SQL.removeprefix("WITH ").split("\nSELECT offer_id, row_no, supplier_id")[0]
    return dict(
        con.execute(
            sql + " SELECT supplier_id, count(DISTINCT barcode) FROM typed"
            " WHERE barcode IS NOT NULL AND barcode <> 0 GROUP BY supplier_id"
        ).fetchall()
    )


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_barcodes_per_supplier_within_bounds(spark, folder):
    path = data_dir(folder)
    exact = _exact_distinct(duck(path))
    got = {r.supplier_id: r.est_barcodes for r in approximate.approx_distinct_barcodes_by_supplier(spark, path).collect()}
    assert set(got) == set(exact)
    for supplier, n in exact.items():
        if n <= 1000:
            assert got[supplier] == n
        else:
            assert abs(got[supplier] - n) <= 0.15 * n


@pytest.mark.parametrize("folder", FOLDERS)
def test_top_barcodes_hold_every_heavy_barcode(spark, folder):
    path = data_dir(folder)
    lines = screening.load_offer_lines(spark, path).where("barcode IS NOT NULL AND barcode <> 0")
    counts = {r.barcode: r["count"] for r in lines.groupBy("barcode").count().collect()}
    total = sum(counts.values())
    got = {r.barcode: r.est_lines for r in approximate.approx_top_barcodes(spark, path).collect()}
    for barcode, n in counts.items():
        if n >= 0.005 * total:
            assert barcode in got
    for barcode, est in got.items():
        assert counts[barcode] >= 0.004 * total
        assert abs(est - counts[barcode]) <= 0.0005 * total


@pytest.mark.parametrize("folder", FOLDERS)
def test_buy_box_quantiles_rank_within_tolerance(spark, folder):
    path = data_dir(folder)
    values = sorted(r.buy_box for r in screening.screen_market(spark, path).collect())
    n = len(values)
    for row in approximate.approx_buy_box_quantiles(spark, path).collect():
        target = math.ceil(row.p * n)
        ranks = [i + 1 for i, v in enumerate(values) if v == row.value]
        assert ranks, row
        assert min(abs(r - target) for r in ranks) <= 0.01 * n


@pytest.mark.parametrize("folder", FOLDERS)
def test_sample_takes_min_n_lines_per_offer_and_repeats_with_seed(spark, folder):
    path = data_dir(folder)
    lines = screening.load_offer_lines(spark, path)
    sizes = {r.offer_id: r["count"] for r in lines.groupBy("offer_id").count().collect()}
    first = approximate.sample_offer_lines(spark, path, n=5, seed=7).collect()
    again = approximate.sample_offer_lines(spark, path, n=5, seed=7).collect()
    other = approximate.sample_offer_lines(spark, path, n=5, seed=8).collect()
    per_offer = {}
    for r in first:
        per_offer[r.offer_id] = per_offer.get(r.offer_id, 0) + 1
    assert per_offer == {o: min(5, n) for o, n in sizes.items()}
    assert sorted(first) == sorted(again)
    assert sorted(first) != sorted(other)
    keys = {(r.offer_id, r.row_no) for r in lines.select("offer_id", "row_no").collect()}
    assert {(r.offer_id, r.row_no) for r in first} <= keys


def test_sample_reads_the_cells_of_drawn_lines_only(spark, monkeypatch):
    path, read = data_dir("sf0.01"), []
    monkeypatch.setattr(approximate, "typed_lines", lambda lines, *layouts: read.append(lines) or typed_lines(lines, *layouts))
    sample = approximate.sample_offer_lines(spark, path, n=5)
    assert read[0].select("offer_id", "row_no").distinct().count() == sample.count()
