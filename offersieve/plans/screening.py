"""Screening jobs: each takes a session and the folder of input tables.

These are the entry points a data team schedules. Every function reads the
tables it needs with declared schemas, builds one lazy plan and returns the
result. What a job publishes (lines, quarantine, counts of bad cells, listings,
reports, exports) it also writes into a fresh folder under the session's work
folder, and the result is read from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import catalog as cat
from ..operators import headers, lines, market, offers
from ..operators.ranking import batches
from ..operators.report import REPORT_COLUMNS
from ..session import run_dir, stored
from ..sources.tables import Inputs
from .pipeline import Params, Screening


def normalize_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Role of every header position of every registered offer file."""
    return Screening.read(spark, folder).header_roles


def register_offer_files(spark: SparkSession, folder: str) -> DataFrame:
    """The file register: layout flags, line counts and whether a file can be screened.

    Written as ``file_register``; files that cannot be screened also as ``unusable_files``.
    """
    t = Inputs.read(spark, folder)
    files = headers.register_offer_files(
        t.offer_files, t.header_aliases, lines.distinct_lines(t.offer_lines)
    )
    register = stored(files, "file_register")
    stored(register.where("NOT usable"), "unusable_files")
    return register


def _quarantine(t: Inputs) -> DataFrame:
    return stored(lines.orphan_lines(t.offer_lines, t.offer_files), "quarantined_lines")


def load_offer_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Typed offer lines of registered files, one per (offer_id, row_no).

    Written as ``typed_lines``, partitioned by offer. Rows of unregistered files go
    to ``quarantined_lines``, counts of unparseable cells to ``unparseable_cells``.
    """
    s = Screening.read(spark, folder)
    bad = [f"bad_{f}" for f in lines.PARSED_FIELDS]
    typed = stored(s.typed.select(*lines.OFFER_LINE_COLUMNS, *bad), "typed_lines", ("offer_id",))
    stored(lines.unparseable_cells(typed), "unparseable_cells")
    _quarantine(s.inputs)
    return lines.load_offer_lines(typed)


def derive_brands(spark: SparkSession, folder: str) -> DataFrame:
    """The brand each line is checked against, and whether its description is Hebrew."""
    return lines.derive_brands(Screening.read(spark, folder).typed)


def orphan_offer_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine: rows of files that were never registered, copies included."""
    return _quarantine(Inputs.read(spark, folder))


def load_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Typed catalog rows without the stale working columns.

    The number of rows whose barcode does not parse is written as ``unparseable_catalog_rows``.
    """
    catalog = cat.load_catalog(Inputs.read(spark, folder).catalog_entries)
    stored(catalog.agg(F.count_if(F.col("barcode").isNull()).alias("bad_barcode")), "unparseable_catalog_rows")
    return catalog


def load_restrictions(spark: SparkSession, folder: str) -> DataFrame:
    """The brand deny list, normalized for exact matching."""
    return cat.load_restrictions(Inputs.read(spark, folder).brand_restrictions)


def load_code_lookups(spark: SparkSession, folder: str) -> DataFrame:
    """Barcode-to-listing pairs from the lookup export, one per code."""
    return cat.load_code_lookups(Inputs.read(spark, folder).code_lookups)


def clean_offers(spark: SparkSession, folder: str) -> DataFrame:
    """Allowed, stocked lines with a usable barcode, repeated barcodes merged; written by offer."""
    return stored(offers.clean_offers(Screening.read(spark, folder).clean), "clean_offers", ("offer_id",))


def build_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Sellable barcode-to-listing pairs from the catalog and the lookup; written as ``listings``."""
    return stored(Screening.read(spark, folder).listings, "listings")


def screen_market(spark: SparkSession, folder: str) -> DataFrame:
    """Market rows that rank well enough and carry a buy box and a fee."""
    return Screening.read(spark, folder).market


def _saved_report(s: Screening) -> DataFrame:
    """The report, written partitioned by run date and offer, with what could not be read beside it."""
    report = s.report.withColumn("run_date", F.current_date())
    saved = stored(report, "screening_report", ("run_date", "offer_id")).select(*REPORT_COLUMNS)
    bad = [F.sum(f"bad_{f}").alias(f"bad_{f}") for f in lines.PARSED_FIELDS]
    stored(s.groups.groupBy("offer_id").agg(*bad), "unparseable_cells")
    _quarantine(s.inputs)
    return saved


def screen_offers(spark: SparkSession, folder: str, params: Params | None = None) -> DataFrame:
    """The screening report for every offer file (barcode lookup on).

    Written as ``screening_report`` by run date and offer; rows of unregistered files
    go to ``quarantined_lines``, counts of unparseable cells to ``unparseable_cells``.
    """
    return _saved_report(Screening.read(spark, folder, params, count_bad=True))


def screen_offers_catalog_only(spark: SparkSession, folder: str) -> DataFrame:
    """The screening report using catalog pairs only; the lookup export is not read."""
    return screen_offers(spark, folder, Params(use_lookup=False))


def missing_barcode_batches(s: Screening, batch_size: int = 1000) -> DataFrame:
    return batches(s.missing, "barcode", [F.col("barcode")], batch_size, "n_codes", "codes")


def listing_request_batches(s: Screening, batch_size: int = 1000) -> DataFrame:
    return batches(
        s.requested_listings, "listing_id", [F.col("listing_id")], batch_size, "n_ids", "ids"
    )


def _write_text_batches(df: DataFrame, column: str, path: str) -> None:
    df.orderBy("batch_no").select(column).write.mode("errorifexists").text(path)


def export_missing_barcodes(spark: SparkSession, folder: str, batch_size: int = 1000) -> DataFrame:
    """Barcodes the catalog lacks, as space-separated request batches.

    Each batch is also written as one line of a text output for the outside
    market-data lookup.
    """
    out = missing_barcode_batches(Screening.read(spark, folder), batch_size).checkpoint()
    _write_text_batches(out, "codes", run_dir(spark, "missing_barcodes"))
    return out


def export_listing_requests(spark: SparkSession, folder: str, batch_size: int = 1000) -> DataFrame:
    """Listing ids whose market data must be requested, as space-separated batches."""
    out = listing_request_batches(Screening.read(spark, folder), batch_size).checkpoint()
    _write_text_batches(out, "ids", run_dir(spark, "listing_requests"))
    return out


def upsert_catalog_discoveries(spark: SparkSession, folder: str) -> DataFrame:
    """The catalog after merging in the pairs the lookup discovered."""
    s = Screening.read(spark, folder)
    return cat.upsert_catalog_discoveries(s.inputs.catalog_entries, s.looked_up)


def merge_market_exports(spark: SparkSession, folder: str) -> DataFrame:
    """One current market row per listing (latest export wins)."""
    return market.merge_market_exports(Inputs.read(spark, folder).market_stats)


def market_history_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Rank and buy-box change from each market export of a listing to the next."""
    return market.market_history_changes(Inputs.read(spark, folder).market_stats)

