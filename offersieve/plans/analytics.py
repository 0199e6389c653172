"""Buying analytics over the screened offers, listings and market rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.cells import utrim
from ..operators import catalog as cat
from ..operators.market import clean_market, market_tests
from ..operators.headers import distinct_files
from ..operators.ranking import global_rank
from ..sources.tables import Inputs
from .pipeline import Screening


def _barcode_counts(s: Screening) -> DataFrame:
    return s.clean.groupBy("barcode").agg(
        F.count_distinct("supplier_id").alias("n_suppliers"),
        F.count_distinct("offer_id").alias("n_offers"),
        F.sum("qty").cast("long").alias("known_stock"),
        F.bool_or("qty_plus").alias("any_plus"),
    )


def barcode_supplier_count(spark: SparkSession, folder: str) -> DataFrame:
    """Per offered barcode: suppliers and offers carrying it and the stock they state."""
    return _barcode_counts(Screening.read(spark, folder))


def top_offered_barcodes(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """The ``k`` barcodes offered by the most suppliers (then most offers, then smallest code).

    ``orderBy().limit()`` runs as a per-partition top-k merged once, so only
    ``k`` rows per partition ever move.
    """
    order = [F.col("n_suppliers").desc(), F.col("n_offers").desc(), F.col("barcode").asc()]
    top = _barcode_counts(Screening.read(spark, folder)).orderBy(*order).limit(k)
    # at most k rows: a single ordered window over them is bounded
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank_no"),
        "barcode",
        "n_suppliers",
        "n_offers",
    )


def brand_offer_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per brand after screening: offers, suppliers, barcodes and known stock."""
    kept = Screening.read(spark, folder).flagged.where(F.col("kept"))
    return kept.groupBy("brand").agg(
        F.count_distinct("offer_id").alias("n_offers"),
        F.count_distinct("file_supplier_id").alias("n_suppliers"),
        F.count_distinct("barcode").alias("n_barcodes"),
        F.sum("qty").cast("long").alias("known_stock"),
    )


def restricted_brand_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Per deny-list entry: the lines, offers and suppliers it removes."""
    denied = Screening.read(spark, folder).flagged.where(F.col("denied"))
    return denied.groupBy("brand").agg(
        F.count("*").alias("n_lines"),
        F.count_distinct("offer_id").alias("n_offers"),
        F.count_distinct("file_supplier_id").alias("n_suppliers"),
    )


def _missing_with_lookup(s: Screening) -> DataFrame:
    found = s.looked_up.select("barcode").distinct().withColumn("found", F.lit(True))
    return s.missing.join(found, "barcode", "left").select(
        "barcode", F.coalesce(F.col("found"), F.lit(False)).alias("found")
    )


def catalog_match_rate_by_supplier(spark: SparkSession, folder: str) -> DataFrame:
    """Per supplier: offered barcodes known to the catalog, found by the lookup, still unknown."""
    s = Screening.read(spark, folder)
    pairs = s.clean.select("supplier_id", "barcode").distinct()
    flagged = pairs.join(_missing_with_lookup(s).withColumn("missing", F.lit(True)), "barcode", "left")
    missing = F.coalesce(F.col("missing"), F.lit(False))
    return flagged.groupBy("supplier_id").agg(
        F.count("*").alias("n_barcodes"),
        F.count_if(~missing).cast("long").alias("in_catalog"),
        F.count_if(missing & F.col("found")).cast("long").alias("looked_up"),
        F.count_if(missing & ~F.col("found")).cast("long").alias("still_missing"),
    )


def missing_barcode_priority(spark: SparkSession, folder: str) -> DataFrame:
    """Barcodes missing from catalog and lookup, ranked by how widely they are offered."""
    s = Screening.read(spark, folder)
    products = s.products  # first, so that the missing barcodes come from them too
    unfound = _missing_with_lookup(s).where(~F.col("found")).select("barcode")
    stats = products.join(unfound, "barcode", "left_semi").groupBy("barcode").agg(
        F.count_distinct("supplier_id").alias("n_suppliers"),
        F.count_distinct("offer_id").alias("n_offers"),
        F.sum("qty").cast("long").alias("known_stock"),
    )
    order = [
        F.col("n_offers").desc(),
        F.col("known_stock").desc_nulls_last(),
        F.col("barcode").asc(),
    ]
    return global_rank(stats, order, "priority")


def listing_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Barcodes with two or more sellable listings, which multiply report rows."""
    s = Screening.read(spark, folder)
    offered = s.clean_barcodes.withColumn("offered", F.lit(True))
    pairs = s.listings.where(F.col("listing_id").isNotNull())
    return (
        pairs.groupBy("barcode")
        .agg(
            F.count("*").alias("n_listings"),
            F.array_sort(F.collect_list("listing_id")).alias("listing_ids"),
        )
        .where(F.col("n_listings") >= 2)
        .join(offered, "barcode", "left")
        .withColumn("offered", F.coalesce(F.col("offered"), F.lit(False)))
    )


def shared_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Listings reached from two or more barcodes, and how many of those are offered."""
    s = Screening.read(spark, folder)
    offered = s.clean_barcodes.withColumn("offered", F.lit(True))
    pairs = s.listings.where(F.col("listing_id").isNotNull()).join(offered, "barcode", "left")
    return (
        pairs.groupBy("listing_id")
        .agg(
            F.count("*").alias("n_barcodes"),
            F.array_sort(F.collect_list("barcode")).alias("barcodes"),
            F.count_if(F.col("offered")).cast("long").alias("offered_barcodes"),
        )
        .where(F.col("n_barcodes") >= 2)
    )


def prohibited_only_barcodes(spark: SparkSession, folder: str) -> DataFrame:
    """Offered barcodes known to the catalog only through prohibited listings."""
    s = Screening.read(spark, folder)
    pairs = cat.merge_pairs(s.catalog, None)
    per_barcode = (
        pairs.groupBy("barcode")
        .agg(
            F.count("*").alias("n_pairs"),
            F.bool_and(F.coalesce(F.col("prohibited") == 1, F.lit(False))).alias("all_prohibited"),
        )
        .where(F.col("all_prohibited"))
    )
    offers = s.clean.groupBy("barcode").agg(F.count_distinct("offer_id").alias("n_offers"))
    return per_barcode.join(offers, "barcode").select("barcode", "n_pairs", "n_offers")


def stale_catalog_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Sellable catalog listings that no market export covers."""
    t = Inputs.read(spark, folder)
    pairs = cat.build_listings(cat.catalog_pairs(t.catalog_entries), None).where(
        F.col("listing_id").isNotNull()
    )
    covered = t.market_stats.select(utrim(F.col("listing_id")).alias("listing_id"))
    return (
        pairs.join(covered, "listing_id", "left_anti")
        .groupBy("listing_id")
        .agg(F.count_distinct("barcode").alias("n_barcodes"))
    )


def _utc(ts: F.Column, spark: SparkSession) -> F.Column:
    return F.to_utc_timestamp(ts, spark.conf.get("spark.sql.session.timeZone"))


def stock_by_barcode_month(spark: SparkSession, folder: str) -> DataFrame:
    """Known stock offered per barcode and calendar month (UTC) of the file's arrival."""
    s = Screening.read(spark, folder)
    files = distinct_files(s.inputs.offer_files).select("offer_id", "received_at")
    dated = s.clean.where(F.col("qty").isNotNull()).join(files, "offer_id")
    month = F.trunc(F.to_date(_utc(F.col("received_at"), spark)), "month")
    return dated.groupBy("barcode", month.alias("month")).agg(
        F.sum("qty").cast("long").alias("known_stock"),
        F.count_distinct("offer_id").alias("n_offers"),
        F.count_distinct("supplier_id").alias("n_suppliers"),
    )


def supplier_price_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Each supplier's price for a barcode from one of its files to the next priced one.

    The window is per (supplier, barcode): a product's history across one
    supplier's files, bounded by that supplier's number of files.
    """
    s = Screening.read(spark, folder)
    files = distinct_files(s.inputs.offer_files).select("offer_id", "received_at")
    priced = (
        s.clean.where(F.col("price").isNotNull())
        .groupBy("supplier_id", "barcode", "offer_id")
        .agg(F.min("price").alias("price"))
        .join(files, "offer_id")
    )
    history = Window.partitionBy("supplier_id", "barcode").orderBy("received_at", "offer_id")
    with_prev = priced.select(
        "*",
        F.lag("offer_id").over(history).alias("prev_offer_id"),
        F.lag("price").over(history).alias("prev_price"),
    ).where(F.col("prev_offer_id").isNotNull())
    change = F.when(
        F.col("prev_price") != 0,
        F.col("price").cast("double") / F.col("prev_price").cast("double") - 1,
    )
    return with_prev.select(
        "supplier_id",
        "barcode",
        "offer_id",
        "received_at",
        "price",
        "prev_offer_id",
        "prev_price",
        change.alias("change"),
    )


def latest_offers(offer_files: DataFrame) -> DataFrame:
    """Per supplier, its most recent file (ties broken by the larger offer_id)."""
    files = distinct_files(offer_files)
    latest = F.max_by(
        F.struct("offer_id", "received_at", "file_name"), F.struct("received_at", "offer_id")
    )
    return files.groupBy("supplier_id").agg(
        latest.alias("l"), F.count("*").alias("n_files")
    ).select(
        "supplier_id",
        F.col("l.offer_id").alias("offer_id"),
        F.col("l.received_at").alias("received_at"),
        F.col("l.file_name").alias("file_name"),
        "n_files",
    )


def latest_supplier_offers(spark: SparkSession, folder: str) -> DataFrame:
    """Each supplier's most recent price list."""
    return latest_offers(Inputs.read(spark, folder).offer_files)


def screen_latest_offers(spark: SparkSession, folder: str) -> DataFrame:
    """The screening report restricted to each supplier's latest file.

    Missing barcodes and looked-up pairs still come from all offers.
    """
    s = Screening.read(spark, folder)
    latest = latest_offers(s.inputs.offer_files).select("offer_id", "supplier_id")
    return s.report.join(latest, "offer_id").select("supplier_id", *s.report.columns)


def report_summary_by_offer(spark: SparkSession, folder: str) -> DataFrame:
    """Per offer: report size, distinct barcodes and listings, unpriced rows, buy-box range."""
    rep = Screening.read(spark, folder).report
    return rep.groupBy("offer_id").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("barcode").alias("n_barcodes"),
        F.count_distinct("listing_id").alias("n_listings"),
        F.count_if(F.col("price").isNull()).cast("long").alias("no_price"),
        F.min("buy_box").alias("min_buy_box"),
        F.max("buy_box").alias("max_buy_box"),
        # the lower median: the value at position ceil(n / 2) in ascending order
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY buy_box)")
        .cast("decimal(18,4)")
        .alias("median_buy_box"),
    )


def report_by_brand(spark: SparkSession, folder: str) -> DataFrame:
    """Per brand: screened report rows, offers, listings, mean buy box and fee."""
    s = Screening.read(spark, folder)
    brands = s.groups.where("n_kept > 0").select("offer_id", "first_row_no", "brand")
    rows = s.report.join(brands, ["offer_id", "first_row_no"], "left")
    return rows.groupBy("brand").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("offer_id").alias("n_offers"),
        F.count_distinct("listing_id").alias("n_listings"),
        # sums of decimals are exact, so the means do not depend on the order of rows
        (F.sum("buy_box").cast("double") / F.count("buy_box")).alias("avg_buy_box"),
        (F.sum("fee").cast("double") / F.count("fee")).alias("avg_fee"),
    )


def backfill_descriptions(spark: SparkSession, folder: str) -> DataFrame:
    """A description for every offered catalog pair: its sku, else the offer's first line text."""
    s = Screening.read(spark, folder)
    offered = s.summary.where(F.col("n_kept") > 0).select("offer_id", "barcode", "all_description")
    return offered.join(s.listings, "barcode").select(
        "offer_id",
        "barcode",
        "listing_id",
        F.coalesce(F.col("sku"), F.col("all_description")).alias("description"),
        F.col("sku").isNotNull().alias("from_catalog"),
    )


def market_rejections(spark: SparkSession, folder: str) -> DataFrame:
    """For each requested listing: whether market data kept it, else the first test it failed."""
    s = Screening.read(spark, folder)
    tests = market_tests(clean_market(s.inputs.market_stats), s.params.max_rank)
    per_listing = tests.groupBy("listing_id").agg(
        F.count("*").alias("n_rows"),
        F.count_if(F.col("rank_ok") & F.col("priced")).cast("long").alias("n_kept"),
        F.bool_or("rank_ok").alias("any_rank_ok"),
    )
    joined = s.requested_listings.join(per_listing, "listing_id", "left")
    n_rows = F.coalesce(F.col("n_rows"), F.lit(0)).cast("long")
    n_kept = F.coalesce(F.col("n_kept"), F.lit(0)).cast("long")
    reason = (
        F.when(n_kept > 0, "kept")
        .when(n_rows == 0, "absent")
        .when(~F.col("any_rank_ok"), "rank")
        .otherwise("price_or_fee")
    )
    return joined.select("listing_id", n_rows.alias("n_rows"), n_kept.alias("n_kept"), reason.alias("reason"))
