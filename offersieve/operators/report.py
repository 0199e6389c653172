"""Assemble the screening report from clean offers, listings and market rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import cells as C

REPORT_SCHEMA = (
    "offer_id long, first_row_no long, barcode long, listing_id string, description string, qty string, "
    "price decimal(18,4), fee decimal(18,4), buy_box decimal(18,4), target decimal(18,4), cost decimal(18,4), "
    "extras map<string,string>"
)
REPORT_COLUMNS = [
    "offer_id",
    "first_row_no",
    "barcode",
    "listing_id",
    "description",
    "qty",
    "price",
    "fee",
    "buy_box",
    "target",
    "cost",
    "extras",
]


def report_rows(
    clean: DataFrame,
    listings: DataFrame,
    market: DataFrame,
    valid: Column | None = None,
    also: tuple[str, ...] = (),
) -> DataFrame:
    """Report rows with ``supplier_id`` and the pair's ``source`` kept for summaries.

    One row per clean row, sellable pair of its barcode and kept market row
    of the pair's listing; repeated market rows multiply. The pairs get their market rows
    first, so that the clean rows, by far the most and widest, are joined only once, by barcode.
    AQE picks broadcast or sort-merge per side at run time and splits skewed keys. ``valid`` is a further
    condition on the joined rows, ``also`` names further columns to keep.
    """
    priced = listings.where(F.col("listing_id").isNotNull()).join(market, "listing_id")
    joined = clean.join(priced, "barcode")
    return _laid_out(joined if valid is None else joined.where(valid), also)


def _laid_out(joined: DataFrame, also: tuple[str, ...] = ()) -> DataFrame:
    """The description is the catalog sku, else the first one of the barcode among all of the offer's lines."""
    return joined.select(
        "offer_id",
        "first_row_no",
        "barcode",
        "listing_id",
        F.coalesce(F.col("sku"), F.col("all_description")).alias("description"),
        F.when(F.col("has_qty"), C.display_qty(F.col("qty"), F.col("qty_plus"))).alias("qty"),
        "price",
        "fee",
        "buy_box",
        F.lit(None).cast("decimal(18,4)").alias("target"),
        F.lit(None).cast("decimal(18,4)").alias("cost"),
        "extras",
        "supplier_id",
        "source",
        *also,
    )


def offered_listings(clean: DataFrame, listings: DataFrame) -> DataFrame:
    """Report rows as far as they don't depend on market data: ``fee`` and ``buy_box`` are missing."""
    pairs = listings.where(F.col("listing_id").isNotNull())
    joined = clean.join(pairs, "barcode")
    unpriced = F.lit(None).cast("decimal(18,4)")
    return _laid_out(joined.withColumns({"fee": unpriced, "buy_box": unpriced})).drop("fee", "buy_box")


def screen_offers(rows: DataFrame) -> DataFrame:
    """The published report layout."""
    return rows.select(*REPORT_COLUMNS)
