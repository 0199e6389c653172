"""Properties of the screening that must hold for any input."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from offersieve.plans.pipeline import Screening
from offersieve.sources.tables import Inputs

from .conftest import data_dir, spark_rows


@pytest.fixture(scope="module")
def odd(spark):
    return Inputs.read(spark, data_dir("odd"))


def test_offers_screened_together_equal_offers_screened_alone(spark, odd):
    offer_ids = [r.offer_id for r in odd.offer_files.select("offer_id").distinct().orderBy("offer_id").limit(4).collect()]
    together = Screening(odd).report.where(F.col("offer_id").isin(offer_ids))
    alone = None
    for offer_id in offer_ids:
        one = odd.replace(
            offer_files=odd.offer_files.where(F.col("offer_id") == offer_id),
            offer_lines=odd.offer_lines.where(F.col("offer_id") == offer_id),
        )
        part = Screening(one).report
        alone = part if alone is None else alone.unionByName(part)
    assert spark_rows(together) == spark_rows(alone)


def test_result_does_not_depend_on_partitioning(spark, odd):
    shuffled = odd.replace(offer_lines=odd.offer_lines.repartition(13, "row_no"))
    assert spark_rows(Screening(shuffled).report) == spark_rows(Screening(odd).report)


def test_matched_and_missing_barcodes_partition_the_clean_barcodes(spark, odd):
    s = Screening(odd)
    clean = {r.barcode for r in s.clean_barcodes.collect()}
    missing = {r.barcode for r in s.missing.collect()}
    known = {r.barcode for r in s.catalog.select("barcode").distinct().collect()}
    assert missing <= clean
    assert clean - missing == clean & known


def test_merging_keeps_the_known_stock_of_kept_lines(spark, odd):
    s = Screening(odd)
    kept = s.flagged.where(F.col("kept") & F.col("has_qty")).agg(F.sum("qty")).first()[0]
    merged = s.clean.where(F.col("has_qty")).agg(F.sum("qty")).first()[0]
    assert kept == merged


def test_a_hot_barcode_on_a_third_of_all_lines_screens_like_the_rest(spark, odd):
    """One barcode copied onto many new lines of one offer: merged once, stock added up."""
    s = Screening(odd)
    row = s.clean.where(F.col("has_qty") & F.col("qty").isNotNull()).orderBy("offer_id", "barcode").first()
    template = (
        s.flagged.where(
            (F.col("offer_id") == row.offer_id) & (F.col("barcode") == row.barcode) & F.col("kept")
            & F.col("qty").isNotNull()
        )
        .orderBy("row_no")
        .first()
    )
    raw = odd.offer_lines.where((F.col("offer_id") == row.offer_id) & (F.col("row_no") == template.row_no)).first()
    n_lines = odd.offer_lines.count()
    hot = spark.range(n_lines // 2).select(
        F.lit(row.offer_id).alias("offer_id"),
        (F.lit(10_000_000) + F.col("id")).alias("row_no"),
        F.lit(raw.supplier_id).alias("supplier_id"),
        F.lit(raw.cells).alias("cells"),
        F.lit(raw.loaded_at).alias("loaded_at"),
    )
    skewed = Screening(odd.replace(offer_lines=odd.offer_lines.unionByName(hot)))
    got = skewed.clean.where((F.col("offer_id") == row.offer_id) & (F.col("barcode") == row.barcode)).collect()
    assert len(got) == 1
    assert got[0].first_row_no == row.first_row_no
    assert got[0].qty == row.qty + (n_lines // 2) * template.qty
