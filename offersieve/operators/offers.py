"""Screen typed offer lines: usable barcode, allowed brand, enough stock, merged.

The three filters are evaluated as flags on every line. One aggregation keyed by ``(offer_id, barcode, line_key)`` then
yields the clean rows of both kinds of file: ``line_key`` is null in files
with a quantity column, so all lines of a barcode merge into one row, and
it is the row number in files without one, so each line stays its own row.
An offer's lines without a usable barcode form one group with a null barcode,
which gives no clean row and serves the counts per offer.
The same groups carry the first description over all lines (kept or not),
which the report falls back to; a window over the groups of a barcode combines it. Every aggregate
is partial, so a barcode offered on very many lines is combined on the map
side before it is shuffled, and the parsed lines are computed once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import cells as C
from .lines import PARSED_FIELDS


def mark_lines(typed: DataFrame, deny: DataFrame, min_qty: int) -> DataFrame:
    """All lines, flagged ``barcoded``, ``denied``, ``stocked`` and, if they pass all three, ``kept``.

    ``denied``: the brand equals a deny-list entry (null brands never match).
    ``stocked``: known quantity at least ``min_qty`` or unknown, per line,
    before any merging (only files with a quantity column can fail it).
    """
    marked = deny.select(F.col("brand"), F.lit(True).alias("denied"))
    return (
        typed.join(marked, "brand", "left")
        .withColumn("barcoded", F.coalesce(C.usable_barcode(F.col("barcode")), F.lit(False)))
        .withColumn("denied", F.coalesce(F.col("denied"), F.lit(False)))
        .withColumn(
            "stocked",
            ~F.col("has_qty") | F.col("qty").isNull() | (F.col("qty") >= F.lit(min_qty)),
        )
        .withColumn("kept", F.col("barcoded") & ~F.col("denied") & F.col("stocked"))
    )


def flag_lines(typed: DataFrame, deny: DataFrame, min_qty: int) -> DataFrame:
    """The marked lines that have a usable barcode."""
    return mark_lines(typed, deny, min_qty).where("barcoded")


def _first_by_row(value: str, condition: F.Column) -> F.Column:
    return F.min_by(F.col(value), F.when(condition, F.col("row_no")))


def offer_groups(marked: DataFrame) -> DataFrame:
    """One row per clean-row candidate: (offer_id, barcode, line_key).

    Kept-line aggregates give the clean row (``n_kept`` > 0 means it
    exists). ``any_description`` / ``any_description_row`` are the first
    non-null description over all of the group's lines, kept or not.
    """
    kept = F.col("kept")
    has_desc = F.col("description").isNotNull()
    barcode = F.when(F.col("barcoded"), F.col("barcode")).alias("barcode")
    line_key = F.when(F.col("barcoded") & ~F.col("has_qty"), F.col("row_no")).alias("line_key")
    return marked.groupBy("offer_id", barcode, line_key).agg(
        F.bool_or("has_qty").alias("has_qty"),
        F.max("file_supplier_id").alias("supplier_id"),
        F.count("*").alias("n_lines"),
        F.count_if(F.col("barcoded") & ~F.col("denied")).alias("n_allowed"),
        F.count_if(kept).alias("n_kept"),
        *[F.count_if(f"bad_{f}").alias(f"bad_{f}") for f in PARSED_FIELDS],
        _first_by_row("brand", kept).alias("brand"),
        F.min(F.when(kept, F.col("row_no"))).alias("first_row_no"),
        _first_by_row("description", kept & has_desc).alias("description"),
        F.min(F.when(has_desc, F.col("row_no"))).alias("any_description_row"),
        _first_by_row("description", has_desc).alias("any_description"),
        F.sum(F.when(kept, F.col("qty"))).alias("qty"),
        F.coalesce(F.bool_or(kept & F.col("qty_plus")), F.lit(False)).alias("qty_plus"),
        F.min(F.when(kept, F.col("price"))).alias("price"),
        _first_by_row("extras", kept).alias("extras"),
    )


def with_first_descriptions(groups: DataFrame) -> DataFrame:
    """Add ``all_description``, the first description over all of the offer's lines with the group's barcode.

    The groups of an offer are together already, so this takes no further shuffle.
    """
    of_barcode = Window.partitionBy("offer_id", "barcode")
    first = F.min_by("any_description", "any_description_row").over(of_barcode)
    return groups.withColumn("all_description", first)


def barcode_summary(groups: DataFrame) -> DataFrame:
    """Per (offer_id, barcode): its lines, kept lines and first description over all lines."""
    return groups.where("barcode IS NOT NULL").groupBy("offer_id", "barcode").agg(
        F.bool_or("has_qty").alias("has_qty"),
        F.max("supplier_id").alias("supplier_id"),
        F.sum("n_lines").alias("n_lines"),
        F.sum("n_kept").alias("n_kept"),
        F.min_by(F.col("any_description"), F.col("any_description_row")).alias(
            "all_description"
        ),
    )


CLEAN_COLUMNS = [
    "offer_id",
    "first_row_no",
    "barcode",
    "description",
    "qty",
    "qty_plus",
    "price",
    "has_qty",
    "extras",
]


def clean_rows(groups: DataFrame, *also: str) -> DataFrame:
    """Clean offer rows, with ``supplier_id`` kept for grouping by supplier, and the columns ``also``.

    Files with a quantity column give one merged row per barcode; files
    without one keep one row per line, as the supplier listed them.
    """
    return groups.where(F.col("n_kept") > 0).select(*CLEAN_COLUMNS, "supplier_id", *also)


def clean_offers(clean: DataFrame) -> DataFrame:
    """The published clean-offer table."""
    return clean.select(*CLEAN_COLUMNS)
