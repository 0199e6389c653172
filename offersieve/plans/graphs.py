"""Queries over the barcode-listing graph and the supplier-barcode matrix."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import catalog as cat
from ..operators.components import connected_components
from ..operators.ranking import global_rank
from ..session import materialize, ship_package
from .pipeline import Screening


def connected_barcodes(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every barcode with the smallest barcode reachable through shared listings.

    Each listing links its barcodes to the smallest of them, so a listing of
    many barcodes gives one link for each, not one for each pair.
    """
    lowest = edges.groupBy("listing_id").agg(F.min("barcode").alias("lowest"))
    groups = connected_components(edges.join(lowest, "listing_id"), "barcode", "lowest")
    return nodes.join(groups, nodes["barcode"] == groups["node"], "left").select(
        "barcode", F.coalesce("component", "barcode").alias("label")
    )


def product_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Barcodes joined through shared listings, with each group's size and listings."""
    s = Screening.read(spark, folder)
    merged = cat.upsert_catalog_discoveries(s.inputs.catalog_entries, s.looked_up)
    nodes = merged.select("barcode").distinct()
    edges = merged.where(F.col("listing_id").isNotNull()).select("barcode", "listing_id").distinct()
    labels = connected_barcodes(nodes, edges)
    sizes = labels.groupBy("label").agg(F.count("*").alias("group_size"))
    listings = (
        edges.join(labels, "barcode")
        .groupBy("label")
        .agg(F.count_distinct("listing_id").alias("n_listings"))
    )
    return (
        labels.join(sizes, "label")
        .join(listings, "label", "left")
        .select(
            "barcode",
            F.col("label").alias("group_id"),
            "group_size",
            F.coalesce(F.col("n_listings"), F.lit(0)).cast("long").alias("n_listings"),
        )
    )


# Suppliers per block of the overlap matrix and barcodes per bucket (targets).
SUPPLIER_BLOCK = 512
PAIRS_PER_BUCKET = 50_000

_OVERLAP_SCHEMA = T.StructType(
    [
        T.StructField("a", T.LongType()),
        T.StructField("b", T.LongType()),
        T.StructField("shared", T.LongType()),
    ]
)


def _block_product(rows: pd.DataFrame) -> pd.DataFrame:
    """Shared-barcode counts between two blocks of suppliers over one bucket of barcodes.

    ``rows`` holds (barcode, idx, side) for suppliers of the left block
    (side 0) and the right block (side 1); on the diagonal both sides are
    the same block. The count matrix is ``X_leftᵀ · X_right`` of the 0/1
    barcode-by-supplier matrices, so a barcode offered by every supplier
    costs one matrix row, not one output row per supplier pair.
    """
    is_left = (rows["side"] == 0).to_numpy()
    if is_left.all() or not is_left.any():
        return pd.DataFrame({"a": [], "b": [], "shared": []})
    _, barcode_row = np.unique(rows["barcode"].to_numpy(), return_inverse=True)
    idx = rows["idx"].to_numpy()
    la, la_col = np.unique(idx[is_left], return_inverse=True)
    ra, ra_col = np.unique(idx[~is_left], return_inverse=True)
    n_rows = int(barcode_row.max()) + 1
    x_left = np.zeros((n_rows, len(la)), dtype=np.float32)
    x_right = np.zeros((n_rows, len(ra)), dtype=np.float32)
    x_left[barcode_row[is_left], la_col] = 1.0
    x_right[barcode_row[~is_left], ra_col] = 1.0
    counts = x_left.T @ x_right
    ia, ib = np.nonzero(counts)
    a, b = la[ia], ra[ib]
    keep = a < b
    return pd.DataFrame(
        {"a": a[keep], "b": b[keep], "shared": counts[ia[keep], ib[keep]].astype(np.int64)}
    )


def supplier_overlap(spark: SparkSession, folder: str, min_shared: int = 10) -> DataFrame:
    """Supplier pairs sharing at least ``min_shared`` distinct offered barcodes.

    Suppliers get dense indices and are cut into blocks; barcodes are hashed
    into buckets sized to the data. Every (bucket, block pair) is one
    ``applyInPandas`` group computing a small dense matrix product, and the
    partial counts are summed per supplier pair.
    """
    ship_package(spark)
    s = Screening.read(spark, folder)
    pairs = materialize(s.clean.select("supplier_id", "barcode").distinct())
    sizes = pairs.groupBy("supplier_id").agg(F.count("*").alias("n_barcodes"))
    index = materialize(
        global_rank(sizes.select("supplier_id"), [F.col("supplier_id")], "rank_no").select(
            "supplier_id", (F.col("rank_no") - 1).alias("idx")
        )
    )
    n_suppliers = index.count()
    n_blocks = max(1, math.ceil(n_suppliers / SUPPLIER_BLOCK))
    n_buckets = max(1, math.ceil(pairs.count() / PAIRS_PER_BUCKET))
    cells = pairs.join(index, "supplier_id").select(
        "barcode",
        "idx",
        (F.col("idx") / F.lit(SUPPLIER_BLOCK)).cast("int").alias("block"),
        F.pmod(F.xxhash64("barcode"), F.lit(n_buckets)).alias("bucket"),
    )
    other = F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))).alias("other")
    spread = cells.select("*", other)
    routed = spread.select(
        "barcode",
        "idx",
        "bucket",
        F.least("block", "other").alias("lo"),
        F.greatest("block", "other").alias("hi"),
        F.when(F.col("block") <= F.col("other"), F.lit(0)).otherwise(F.lit(1)).alias("side"),
    )
    # on the diagonal a block meets itself: send its rows to both sides
    diagonal = routed.where(F.col("lo") == F.col("hi")).withColumn("side", F.lit(1))
    blocks = routed.unionByName(diagonal)
    partial = blocks.groupBy("bucket", "lo", "hi").applyInPandas(
        lambda pdf: _block_product(pdf[["barcode", "idx", "side"]]),
        _OVERLAP_SCHEMA,
    )
    shared = (
        partial.groupBy("a", "b")
        .agg(F.sum("shared").alias("shared"))
        .where(F.col("shared") >= min_shared)
    )
    ids_a = index.select(F.col("idx").alias("a"), F.col("supplier_id").alias("supplier_a"))
    ids_b = index.select(F.col("idx").alias("b"), F.col("supplier_id").alias("supplier_b"))
    size_a = sizes.select(F.col("supplier_id").alias("supplier_a"), F.col("n_barcodes").alias("n_a"))
    size_b = sizes.select(F.col("supplier_id").alias("supplier_b"), F.col("n_barcodes").alias("n_b"))
    return (
        shared.join(ids_a, "a")
        .join(ids_b, "b")
        .join(size_a, "supplier_a")
        .join(size_b, "supplier_b")
        .select(
            "supplier_a",
            "supplier_b",
            F.col("shared").cast("long").alias("shared"),
            (F.col("n_a") - F.col("shared")).alias("only_a"),
            (F.col("n_b") - F.col("shared")).alias("only_b"),
            (F.col("shared") / (F.col("n_a") + F.col("n_b") - F.col("shared"))).alias("jaccard"),
        )
    )
