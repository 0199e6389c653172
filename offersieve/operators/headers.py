"""Map every supplier header onto the five screening fields.

Supplier sheets name their columns in many languages and spellings. Each
header position of each registered file gets a role: one of ``barcode``,
``description``, ``price``, ``qty``, ``brand``, or ``extra`` for a column that
passes through to the report, or ``ignored`` for a repeated extra name.

A file's header row is one array, so roles are computed per file with array
expressions in a single projection: no shuffle, no window. The alias table
is small fixed configuration; it becomes one map value through a scalar
subquery and is looked up per header.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.cells import FIELDS, normalize_name


def distinct_files(offer_files: DataFrame) -> DataFrame:
    """One row per offer_id; repeated registrations are identical copies."""
    return offer_files.dropDuplicates(["offer_id"])


def normalized_aliases(header_aliases: DataFrame) -> DataFrame:
    """Aliases keyed by their normalized spelling, one target each."""
    return (
        header_aliases.select(
            normalize_name(F.col("alias")).alias("name"),
            F.lower(F.col("target")).alias("alias_target"),
        )
        .where(F.col("name").isNotNull())
        .dropDuplicates(["name"])
    )


def alias_map(header_aliases: DataFrame) -> Column:
    """The alias table as a map<normalized alias, field>, as a scalar subquery."""
    entries = normalized_aliases(header_aliases).agg(
        F.map_from_entries(F.collect_list(F.struct("name", "alias_target"))).alias("m")
    )
    return entries.scalar()


def _roles(names: Column, aliases: Column) -> Column:
    fields = F.transform(
        names,
        lambda n: F.coalesce(
            F.try_element_at(aliases, n), F.when(n.isin(*FIELDS), n)
        ),
    )
    # the leftmost position naming a field keeps it; the others become extras
    first = F.transform(
        fields,
        lambda f, i: F.when(
            f.isNotNull() & (F.array_position(fields, f) == i + 1), f
        ).otherwise(F.lit("extra")),
    )
    extra_names = F.transform(
        first, lambda r, i: F.when(r == "extra", F.element_at(names, i + 1))
    )
    # of extras sharing a name, the leftmost stays and the rest are ignored
    return F.transform(
        first,
        lambda r, i: F.when(
            (r == "extra") & (F.array_position(extra_names, F.element_at(names, i + 1)) < i + 1),
            F.lit("ignored"),
        ).otherwise(r),
    )


def file_headers(offer_files: DataFrame, header_aliases: DataFrame) -> DataFrame:
    """One row per registered file with its header ``names`` and ``roles`` arrays."""
    files = distinct_files(offer_files)
    names = F.transform(F.col("headers"), normalize_name)
    return (
        files.withColumn("names", names)
        .withColumn("_aliases", alias_map(header_aliases))
        .withColumn("roles", _roles(F.col("names"), F.col("_aliases")))
        .drop("_aliases")
    )


def normalize_headers(offer_files: DataFrame, header_aliases: DataFrame) -> DataFrame:
    """One row per (offer_id, col_no) with the raw header, its normalized name and role.

    A position takes the field its alias (or the field name itself) names;
    when several positions of a file name one field, the leftmost keeps it
    and the others become extras. Of extras sharing a name, the leftmost
    stays and the rest are ignored.
    """
    per_file = file_headers(offer_files, header_aliases)
    zipped = F.arrays_zip(
        F.col("headers").alias("header"), F.col("names").alias("name"), F.col("roles").alias("role")
    )
    return per_file.select("offer_id", F.posexplode(zipped).alias("pos", "h")).select(
        "offer_id",
        (F.col("pos") + 1).cast("int").alias("col_no"),
        F.col("h.header").alias("header"),
        F.col("h.name").alias("name"),
        F.col("h.role").alias("role"),
    )


def file_layouts(offer_files: DataFrame, header_aliases: DataFrame) -> DataFrame:
    """One row per registered file with the position of each field and its extras.

    ``*_pos`` columns are 1-based cell positions (null when the file has no
    such column); ``extras`` is the list of (col_no, name) pairs that pass
    through, left to right. This is the only per-file input that typing a
    line needs.
    """
    per_file = file_headers(offer_files, header_aliases)
    positions = [
        F.when(F.array_position("roles", f) > 0, F.array_position("roles", f))
        .cast("int")
        .alias(f"{f}_pos")
        for f in FIELDS
    ]
    indexed = F.transform(
        F.col("roles"),
        lambda r, i: F.struct(
            (i + 1).cast("int").alias("col_no"),
            F.element_at(F.col("names"), i + 1).alias("name"),
            r.alias("role"),
        ),
    )
    extras = F.transform(
        F.filter(indexed, lambda e: (e["role"] == "extra") & e["name"].isNotNull()),
        lambda e: F.struct(e["col_no"].alias("col_no"), e["name"].alias("name")),
    )
    return per_file.select(
        "offer_id",
        "supplier_id",
        "file_name",
        "received_at",
        F.coalesce(F.col("brand_mode"), F.lit("first_token")).alias("brand_mode"),
        F.size("headers").cast("int").alias("n_columns"),
        *positions,
        extras.alias("extras"),
    )


def register_offer_files(
    offer_files: DataFrame, header_aliases: DataFrame, distinct_lines: DataFrame
) -> DataFrame:
    """Validate registered files: one row per file with its roles and line count.

    ``usable`` is true when the file has a barcode, a description and a price
    column, the minimum a screening needs.
    """
    layouts = file_layouts(offer_files, header_aliases)
    n_lines = distinct_lines.groupBy("offer_id").agg(F.count("*").alias("n_lines"))
    has = {f: F.col(f"{f}_pos").isNotNull().alias(f"has_{f}") for f in FIELDS}
    return (
        layouts.join(n_lines, "offer_id", "left")
        .select(
            "offer_id",
            "supplier_id",
            "file_name",
            "received_at",
            "brand_mode",
            "n_columns",
            *has.values(),
            F.coalesce(F.col("n_lines"), F.lit(0)).cast("long").alias("n_lines"),
        )
        .withColumn(
            "usable", F.col("has_barcode") & F.col("has_description") & F.col("has_price")
        )
    )
