"""Catalog, deny list and code lookups: the barcode-to-listing side of screening."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import cells as C


def load_catalog(catalog_entries: DataFrame) -> DataFrame:
    """Typed catalog rows: barcode as long, listing id trimmed (empty is null).

    Repeated rows stay; the stale working columns are not read at all.
    """
    return catalog_entries.select(
        C.parse_barcode(F.col("barcode")).alias("barcode"),
        C.listing_id(F.col("listing_id")).alias("listing_id"),
        "sku",
        "prohibited",
    )


def catalog_pairs(catalog_entries: DataFrame) -> DataFrame:
    """Catalog rows with a usable barcode, prohibited ones included."""
    return load_catalog(catalog_entries).where(C.usable_barcode(F.col("barcode")))


def load_restrictions(brand_restrictions: DataFrame) -> DataFrame:
    """Deny list lowercased and trimmed, one row per distinct brand, blanks left out."""
    return (
        brand_restrictions.select(C.brand_from_column(F.col("brand")).alias("brand"))
        .where(F.col("brand").isNotNull())
        .distinct()
    )


def deny_list(brand_restrictions: DataFrame, allowed_brands: Iterable[str] = ()) -> DataFrame:
    """Restricted brands minus the exceptions, normalized alike.

    No broadcast hint: the deny list is joined as any other side, so Spark
    broadcasts it only while its estimated (and, under AQE, measured) size
    stays below the broadcast threshold, and shuffles otherwise.
    """
    deny = load_restrictions(brand_restrictions)
    allowed = sorted({b.strip().lower() for b in allowed_brands if b and b.strip()})
    if allowed:
        deny = deny.where(~F.col("brand").isin(*allowed))
    return deny


def load_code_lookups(code_lookups: DataFrame) -> DataFrame:
    """Lookup export as distinct (listing_id, barcode) pairs, one per code.

    EAN codes are used, UPC codes only when the EAN list is null. A 12-digit
    UPC and the same code with a leading zero read as the same long.
    """
    return dated_lookups(code_lookups).select("listing_id", "barcode")


def dated_lookups(code_lookups: DataFrame) -> DataFrame:
    """The pairs of the lookup export with the time of the first export that named them."""
    codes = F.coalesce(F.col("ean_codes"), F.col("upc_codes"))
    pairs = code_lookups.select(
        C.utrim(F.col("listing_id")).alias("listing_id"),
        F.explode(C.codes_to_barcodes(codes)).alias("barcode"),
        "exported_at",
    )
    return pairs.groupBy("listing_id", "barcode").agg(F.min("exported_at").alias("first_exported_at"))


def missing_barcodes(clean_barcodes: DataFrame, catalog: DataFrame) -> DataFrame:
    """Offered barcodes in no catalog pair, whatever its prohibited flag or listing."""
    return clean_barcodes.join(catalog.select("barcode"), "barcode", "left_anti")


def lookup_pairs(code_lookups: DataFrame, missing: DataFrame) -> DataFrame:
    """Looked-up pairs for barcodes the catalog lacks."""
    return load_code_lookups(code_lookups).join(missing, "barcode", "left_semi")


def merge_pairs(catalog: DataFrame, looked_up: DataFrame | None) -> DataFrame:
    """One row per (barcode, listing_id) with its source, prohibited flag and sku.

    ``prohibited`` is 1 if any catalog row has 1, else the smallest non-null
    flag. Looked-up pairs carry no flag and no sku.
    """
    rows = catalog.select(
        "barcode", "listing_id", "sku", "prohibited", F.lit(True).alias("in_catalog")
    )
    if looked_up is not None:
        rows = rows.unionByName(
            looked_up.select(
                "barcode",
                "listing_id",
                F.lit(None).cast("string").alias("sku"),
                F.lit(None).cast("int").alias("prohibited"),
                F.lit(False).alias("in_catalog"),
            )
        )
    return rows.groupBy("barcode", "listing_id").agg(
        F.when(F.bool_or("in_catalog"), F.lit("catalog"))
        .otherwise(F.lit("lookup"))
        .alias("source"),
        F.when(F.bool_or(F.col("prohibited") == 1), F.lit(1))
        .otherwise(F.min("prohibited"))
        .alias("prohibited"),
        F.min("sku").alias("sku"),
    )


def build_listings(
    catalog: DataFrame, looked_up: DataFrame | None
) -> DataFrame:
    """Sellable barcode-to-listing pairs: catalog pairs plus looked-up pairs.

    A pair is dropped when any of its catalog rows is prohibited (1); 0, 2
    and null do not exclude.
    """
    merged = merge_pairs(catalog, looked_up)
    return merged.where(~F.col("prohibited").eqNullSafe(1)).select(
        "barcode", "listing_id", "source", "sku"
    )


def upsert_catalog_discoveries(catalog_entries: DataFrame, looked_up: DataFrame) -> DataFrame:
    """The catalog after merging looked-up pairs into it.

    Every distinct (barcode, listing_id) of the typed catalog with a barcode,
    prohibited pairs included, plus looked-up pairs not already there.
    """
    typed = load_catalog(catalog_entries).where(F.col("barcode").isNotNull())
    return merge_pairs(typed, looked_up).select(
        "barcode", "listing_id", "source", "prohibited", "sku"
    )
