"""Turn raw sheet rows into typed offer lines.

A raw row is ``(offer_id, row_no, cells)``; what each cell means depends on
its file's header layout. Typing joins every row with the one-row layout of
its file and reads cells by position with built-in expressions, so no
Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import cells as C
from .headers import file_layouts


def distinct_lines(offer_lines: DataFrame) -> DataFrame:
    """One row per (offer_id, row_no); of differing copies the latest ``loaded_at`` wins.

    ``first_loaded_at`` keeps the first landing of the line and ``n_copies``
    how many rows carried it. ``max_by`` is a partial aggregate, so copies
    are collapsed on the map side before the one shuffle by line key.
    """
    latest = F.max_by(F.struct("supplier_id", "cells", "loaded_at"), F.col("loaded_at"))
    return (
        offer_lines.groupBy("offer_id", "row_no")
        .agg(
            latest.alias("latest"),
            F.min("loaded_at").alias("first_loaded_at"),
            F.count("*").alias("n_copies"),
        )
        .select(
            "offer_id",
            "row_no",
            F.col("latest.supplier_id").alias("supplier_id"),
            F.col("latest.cells").alias("cells"),
            F.col("latest.loaded_at").alias("loaded_at"),
            "first_loaded_at",
            "n_copies",
        )
    )


def orphan_lines(offer_lines: DataFrame, offer_files: DataFrame) -> DataFrame:
    """Rows, copies included, whose offer_id was never registered (the quarantine)."""
    registered = offer_files.select("offer_id").distinct()
    return offer_lines.join(registered, "offer_id", "left_anti").select(
        "offer_id", "row_no", "supplier_id", "cells", "loaded_at"
    )


#: Fields read from text; ``bad_<field>`` marks a cell with text that gives no value.
PARSED_FIELDS = ("barcode", "price", "qty")


def unparseable_cells(lines: DataFrame) -> DataFrame:
    """Per offer, the cells with text that give no barcode, price or known quantity."""
    return lines.groupBy("offer_id").agg(*[F.count_if(f"bad_{f}").alias(f"bad_{f}") for f in PARSED_FIELDS])


def _cell(pos: str) -> F.Column:
    return F.try_element_at(F.col("cells"), F.col(pos))


def typed_lines(
    offer_lines: DataFrame, offer_files: DataFrame, header_aliases: DataFrame
) -> DataFrame:
    """Typed lines of registered files, with the raw cells kept for diagnostics.

    Columns beyond the published ones (``*_cell``, ``file_supplier_id``,
    ``received_at``, ``n_cells``, ``n_columns``, ``hebrew``) feed quality
    reports; Catalyst prunes them from plans that do not use them.
    """
    return type_lines(distinct_lines(offer_lines), offer_files, header_aliases)


def line_versions(offer_lines: DataFrame) -> DataFrame:
    """Every version of a line once, in the layout of ``distinct_lines``: re-delivered lines keep their earlier ones."""
    return single_lines(offer_lines.dropDuplicates(["offer_id", "row_no", "loaded_at"]))


def single_lines(offer_lines: DataFrame) -> DataFrame:
    """Lines of which none has a copy, in the layout of ``distinct_lines``."""
    return offer_lines.select("*", F.col("loaded_at").alias("first_loaded_at"), F.lit(1).cast("long").alias("n_copies"))


def type_lines(lines: DataFrame, offer_files: DataFrame, header_aliases: DataFrame) -> DataFrame:
    """Read the cells of lines from ``distinct_lines`` or ``line_versions`` by the layout of their file."""
    layouts = file_layouts(offer_files, header_aliases)
    lines = lines.join(
        layouts.withColumnRenamed("supplier_id", "file_supplier_id"), "offer_id", "inner"
    )
    description = _cell("description_pos")
    extras = F.map_from_entries(
        F.transform(
            F.coalesce(F.col("extras"), F.array()),
            lambda e: F.struct(
                e["name"].alias("key"),
                F.try_element_at(F.col("cells"), e["col_no"]).alias("value"),
            ),
        )
    )
    brand_text = (
        F.when(F.col("brand_pos").isNotNull(), _cell("brand_pos"))
        .when(F.col("brand_mode") == "dash", C.part_at_dash(description))
        .otherwise(C.first_word(description))
    )
    return lines.select(
        "offer_id",
        "row_no",
        "supplier_id",
        "file_supplier_id",
        "received_at",
        "loaded_at",
        "first_loaded_at",
        "n_copies",
        C.parse_barcode(_cell("barcode_pos")).alias("barcode"),
        description.alias("description"),
        C.parse_price(_cell("price_pos")).alias("price"),
        C.parse_qty(_cell("qty_pos")).alias("qty"),
        C.qty_plus(_cell("qty_pos")).alias("qty_plus"),
        F.col("qty_pos").isNotNull().alias("has_qty"),
        C.brand_from_column(brand_text).alias("brand"),
        C.first_char_is_hebrew(description).alias("hebrew"),
        extras.alias("extras"),
        _cell("barcode_pos").alias("barcode_cell"),
        _cell("price_pos").alias("price_cell"),
        _cell("qty_pos").alias("qty_cell"),
        F.size("cells").alias("n_cells"),
        "n_columns",
    ).withColumns({f"bad_{f}": F.col(f).isNull() & ~C.is_blank(F.col(f"{f}_cell")) for f in PARSED_FIELDS})


OFFER_LINE_COLUMNS = [
    "offer_id",
    "row_no",
    "supplier_id",
    "barcode",
    "description",
    "price",
    "qty",
    "qty_plus",
    "has_qty",
    "brand",
    "extras",
]


def load_offer_lines(typed: DataFrame) -> DataFrame:
    """The published typed-line table (one row per registered line)."""
    return typed.select(*OFFER_LINE_COLUMNS)


def derive_brands(typed: DataFrame) -> DataFrame:
    """Brand used by the restriction check, and whether the description is Hebrew."""
    return typed.select("offer_id", "row_no", "brand", "hebrew")
