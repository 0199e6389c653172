"""Data-quality reports a buyer reads before trusting a screening.

All of them are aggregations over the typed lines, the raw lines or the
catalog; grouping keys are offers, texts or barcodes, and every aggregate
is partial, so hot keys are combined on the map side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import cells as C
from ..operators import catalog as cat
from ..operators.headers import distinct_files
from ..operators.market import clean_market, market_tests
from ..operators.offers import mark_lines
from ..session import stored
from ..sources.tables import Inputs
from .pipeline import Screening


def _count(cond: F.Column) -> F.Column:
    return F.count_if(cond).cast("long")


def count_duplicate_barcodes(spark: SparkSession, folder: str) -> DataFrame:
    """Per offer: surviving lines, their distinct barcodes and barcodes on two or more lines."""
    s = Screening.read(spark, folder)
    per_barcode = s.summary.where(F.col("n_kept") > 0)
    return per_barcode.groupBy("offer_id").agg(
        F.sum("n_kept").cast("long").alias("n_lines"),
        F.count("*").cast("long").alias("n_barcodes"),
        _count(F.col("n_kept") >= 2).alias("n_repeated"),
        F.bool_or("has_qty").alias("has_qty"),
    )


def offer_quality_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per offer file: short rows, bad and blank barcodes and prices, unknown stock, odd descriptions."""
    s = Screening.read(spark, folder)
    t = s.typed
    barcode_blank = C.is_blank(F.col("barcode_cell"))
    price_blank = C.is_blank(F.col("price_cell"))
    per_offer = t.groupBy("offer_id").agg(
        _count(F.col("n_cells") < F.col("n_columns")).alias("short_rows"),
        _count(~barcode_blank & ~C.usable_barcode(F.col("barcode"))).alias("bad_barcode"),
        _count(barcode_blank).alias("blank_barcode"),
        _count(~price_blank & F.col("price").isNull()).alias("bad_price"),
        _count(price_blank).alias("blank_price"),
        _count(F.col("has_qty") & F.col("qty").isNull()).alias("unknown_qty"),
        _count(C.is_blank(F.col("description"))).alias("null_description"),
        _count(F.length("description") > 500).alias("long_description"),
    )
    metrics = [c for c in per_offer.columns if c != "offer_id"]
    files = distinct_files(s.inputs.offer_files).select("offer_id")
    return files.join(per_offer, "offer_id", "left").fillna(0, subset=metrics)


def unmapped_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Header names no alias maps, with the files and suppliers using them."""
    s = Screening.read(spark, folder)
    suppliers = distinct_files(s.inputs.offer_files).select("offer_id", "supplier_id")
    extras = s.header_roles.where(F.col("role").isin("extra", "ignored")).join(
        suppliers, "offer_id"
    )
    return extras.groupBy("name").agg(
        F.count_distinct("offer_id").alias("n_files"),
        F.count_distinct("supplier_id").alias("n_suppliers"),
        F.min("header").alias("example_header"),
    )


def _bad_values(t: DataFrame, cell: str, bad: F.Column) -> DataFrame:
    return (
        t.where(bad)
        .groupBy(C.utrim(F.col(cell)).alias("value"))
        .agg(F.count("*").alias("n_lines"), F.count_distinct("offer_id").alias("n_offers"))
    )


def bad_barcode_values(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct barcode texts that give no usable barcode, with their frequency."""
    t = Screening.read(spark, folder).typed
    bad = F.col("barcode_cell").isNotNull() & ~C.usable_barcode(F.col("barcode"))
    return _bad_values(t, "barcode_cell", bad)


def bad_price_values(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct non-blank price texts that cannot be read as a price."""
    t = Screening.read(spark, folder).typed
    bad = ~C.is_blank(F.col("price_cell")) & F.col("price").isNull()
    return _bad_values(t, "price_cell", bad)


def late_offer_lines(spark: SparkSession, folder: str, max_delay_hours: int = 24) -> DataFrame:
    """Per offer, lines whose first landing came more than ``max_delay_hours`` after the file."""
    t = Screening.read(spark, folder).typed
    delay_us = F.unix_micros("first_loaded_at") - F.unix_micros("received_at")
    late = t.where(delay_us > F.lit(max_delay_hours * 3_600_000_000))
    return late.groupBy("offer_id").agg(
        F.count("*").alias("n_late"),
        F.floor(F.max(delay_us) / F.lit(3_600_000_000)).cast("long").alias("max_delay_hours"),
    )


def repeated_offer_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Per offer, rows that landed more than once: identical copies and re-deliveries."""
    raw = Inputs.read(spark, folder).offer_lines
    identical = raw.groupBy("offer_id", "row_no", "supplier_id", "cells", "loaded_at").agg(
        F.count("*").alias("n_same")
    )
    per_line = identical.groupBy("offer_id", "row_no").agg(
        F.sum("n_same").alias("n_rows"),
        (F.sum("n_same") - F.count("*")).alias("exact"),
        (F.count_distinct("loaded_at") - 1).alias("redelivered"),
    )
    return (
        per_line.where(F.col("n_rows") > 1)
        .groupBy("offer_id")
        .agg(
            F.sum("exact").cast("long").alias("exact_copies"),
            F.sum("redelivered").cast("long").alias("redelivered"),
            F.count("*").alias("lines_affected"),
        )
    )


def catalog_quality(spark: SparkSession, folder: str) -> DataFrame:
    """One row of catalog problems: bad barcodes, missing or padded ids, repeats, many-to-many links.

    Each part is one aggregate; the two link counts are scalar subqueries
    over their own aggregations, so nothing is cross-joined.
    """
    raw = Inputs.read(spark, folder).catalog_entries
    typed = cat.load_catalog(raw)
    per_row = raw.groupBy(*raw.columns).agg(F.count("*").alias("n_same"))
    listing_raw = F.col("listing_id")
    weighted = per_row.select(
        "n_same",
        (~C.usable_barcode(C.parse_barcode(F.col("barcode")))).alias("bad_barcode"),
        C.is_blank(listing_raw).alias("null_listing"),
        (listing_raw != C.utrim(listing_raw)).alias("padded_listing"),
        F.col("sku").isNull().alias("null_sku"),
        (F.col("prohibited") == 1).alias("prohibited"),
    )
    flags = ["bad_barcode", "null_listing", "padded_listing", "null_sku", "prohibited"]
    linked = typed.where(F.col("barcode").isNotNull() & F.col("listing_id").isNotNull())
    multi_listing = (
        linked.groupBy("barcode")
        .agg(F.count_distinct("listing_id").alias("n"))
        .where(F.col("n") >= 2)
        .select(F.count("*"))
    )
    multi_barcode = (
        linked.groupBy("listing_id")
        .agg(F.count_distinct("barcode").alias("n"))
        .where(F.col("n") >= 2)
        .select(F.count("*"))
    )
    return weighted.agg(
        F.coalesce(F.sum("n_same"), F.lit(0)).cast("long").alias("rows"),
        *[
            F.coalesce(F.sum(F.when(F.col(f), F.col("n_same"))), F.lit(0)).cast("long").alias(f)
            for f in flags
        ],
        F.coalesce(F.sum(F.col("n_same") - 1), F.lit(0)).cast("long").alias("repeated_rows"),
    ).select(
        "*",
        multi_listing.scalar().alias("multi_listing_barcodes"),
        multi_barcode.scalar().alias("multi_barcode_listings"),
    )


def offer_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Per offer, how many rows survive each screening stage, from raw rows to report rows.

    The funnel is also written for monitoring.
    """
    s = Screening.read(spark, folder)
    files = distinct_files(s.inputs.offer_files).select("offer_id")
    raw = s.inputs.offer_lines.groupBy("offer_id").agg(F.count("*").alias("raw_rows"))
    stages = s.groups.groupBy("offer_id").agg(
        F.sum("n_lines").alias("lines"),
        F.sum(F.when(F.col("barcode").isNotNull(), F.col("n_lines"))).alias("with_barcode"),
        F.sum("n_allowed").alias("after_brand"),
        F.sum("n_kept").alias("after_stock"),
        F.count_if(F.col("n_kept") > 0).alias("merged"),
    )
    missing = (
        s.clean.select("offer_id", "barcode")
        .distinct()
        .join(s.missing, "barcode", "left_semi")
        .groupBy("offer_id")
        .agg(F.count("*").alias("missing"))
    )
    reported = s.report.groupBy("offer_id").agg(F.count("*").alias("report_rows"))
    out = files
    for part in (raw, stages, missing, reported):
        out = out.join(part, "offer_id", "left")
    counts = [c for c in out.columns if c != "offer_id"]
    funnel = out.select(
        "offer_id", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts]
    )
    return stored(funnel, "offer_funnel")


def explain_offer_lines(spark: SparkSession, folder: str) -> DataFrame:
    """For every line whether its product reached the report and, if not, what stopped it first."""
    s = Screening.read(spark, folder)
    tests = market_tests(clean_market(s.inputs.market_stats), s.params.max_rank)
    market = tests.groupBy("listing_id").agg(
        F.bool_or("rank_ok").alias("ranked"), F.bool_or(F.col("rank_ok") & F.col("priced")).alias("kept_row")
    )
    pairs = s.merged_pairs.where("listing_id != ''").withColumn("sellable", ~F.col("prohibited").eqNullSafe(1))
    sellable = lambda test: F.bool_or(F.col("sellable") & F.coalesce(test, F.lit(False)))
    products = pairs.join(market, "listing_id", "left").groupBy("barcode").agg(
        F.bool_or("sellable").alias("any_sellable"),
        sellable(F.col("ranked").isNotNull()).alias("any_market"),
        sellable(F.col("ranked")).alias("any_ranked"),
        sellable(F.col("kept_row")).alias("any_kept"),
    )
    outcome = (
        F.when(~F.col("barcoded"), "no_barcode")
        .when(F.col("denied"), "restricted_brand")
        .when(~F.col("stocked"), "low_stock")
        .when(F.col("any_sellable").isNull(), "no_listing")
        .when(~F.col("any_sellable"), "prohibited")
        .when(~F.col("any_market"), "no_market_data")
        .when(~F.col("any_ranked"), "rank")
        .when(~F.col("any_kept"), "price_or_fee")
        .otherwise("reported")
    )
    lines = mark_lines(s.typed, s.deny, s.params.min_qty)
    return lines.join(products, "barcode", "left").select("offer_id", "row_no", "barcode", outcome.alias("outcome"))
