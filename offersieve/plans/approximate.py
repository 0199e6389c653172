"""Cheap estimates and samples over the offer lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import cells as C
from ..operators.lines import typed_lines
from ..session import stored
from ..sources.tables import Inputs
from .pipeline import Screening

QUANTILES = (0.1, 0.25, 0.5, 0.75, 0.9, 0.99)


def _barcoded_lines(s: Screening) -> DataFrame:
    return s.typed.where(C.usable_barcode(F.col("barcode")))


def approx_distinct_barcodes_by_supplier(
    spark: SparkSession, folder: str, exact_below: int = 2_000, rsd: float = 0.01
) -> DataFrame:
    """Distinct barcodes per supplier: a HyperLogLog++ estimate, exact for small suppliers.

    The estimate is one partial aggregate of fixed-size sketches. Suppliers
    whose estimate is below ``exact_below`` (well above the point where an
    exact count is expected) are then counted exactly, which touches at most
    ``exact_below`` distinct pairs per supplier per partition.
    """
    lines = _barcoded_lines(Screening.read(spark, folder))
    pairs = stored(lines.select("supplier_id", "barcode").distinct(), "supplier_barcodes")
    estimate = pairs.groupBy("supplier_id").agg(
        F.approx_count_distinct("barcode", rsd).alias("est")
    )
    small = estimate.where(F.col("est") < exact_below).select("supplier_id")
    exact = (
        pairs.join(small, "supplier_id", "left_semi")
        .groupBy("supplier_id")
        .agg(F.count("*").alias("exact"))
    )
    return estimate.join(exact, "supplier_id", "left").select(
        "supplier_id", F.coalesce(F.col("exact"), F.col("est")).cast("long").alias("est_barcodes")
    )


def approx_buy_box_quantiles(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of the cautious selling price over kept market rows.

    ``percentile_approx`` merges fixed-size summaries; with ``accuracy``
    10,000 a returned value's rank is within 0.01% of the row count of the
    exact one.
    """
    market = Screening.read(spark, folder).market
    values = market.agg(
        F.percentile_approx("buy_box", list(QUANTILES), accuracy).alias("v")
    )
    pairs = F.arrays_zip(F.array(*[F.lit(p) for p in QUANTILES]).alias("p"), F.col("v").alias("value"))
    return values.select(F.explode(pairs).alias("q")).select(
        F.col("q.p").cast("double").alias("p"), F.col("q.value").cast("decimal(18,4)").alias("value")
    )


def approx_top_barcodes(spark: SparkSession, folder: str, share: float = 0.005) -> DataFrame:
    """Barcodes filling at least ``share`` of the lines that carry a barcode.

    One scan of the lines: counts per barcode are combined on the map side,
    and the total is a scalar subquery over the same counts, so Spark
    reuses their exchange instead of reading the lines again.
    """
    counts = (
        _barcoded_lines(Screening.read(spark, folder))
        .groupBy("barcode")
        .agg(F.count("*").alias("est_lines"))
    )
    total = counts.agg(F.sum("est_lines")).scalar()
    return counts.where(F.col("est_lines") >= F.lit(share) * total)


def sample_offer_lines(spark: SparkSession, folder: str, n: int = 20, seed: int = 0) -> DataFrame:
    """``min(n, lines)`` lines of every offer, uniformly at random without replacement.

    Each line gets a seeded 64-bit hash key; an offer's sample is its ``n``
    smallest keys, which is a uniform sample and the same for the same seed.
    To avoid sorting whole offers, only lines whose key falls below a
    per-offer threshold (expected ~``2n + 10√n + 20`` of them) are ranked.
    An offer left with fewer candidates than it needs, which is very
    unlikely, is ranked over all its lines, so the result is always exact.
    Drawing needs only the lines' numbers; the cells of the drawn lines alone are read.
    """
    inputs = Inputs.read(spark, folder)
    numbers = inputs.offer_lines.select("offer_id", "row_no").distinct()
    registered = inputs.offer_files.select("offer_id").distinct()
    drawn = stored(_draw(stored(numbers.join(registered, "offer_id", "left_semi"), "line_numbers"), n, seed), "drawn_lines")
    picked = drawn.select(F.col("offer_id").alias("_offer"), F.col("row_no").alias("_row"))
    is_drawn = (F.col("offer_id") == F.col("_offer")) & F.col("row_no").eqNullSafe(F.col("_row"))
    lines = inputs.offer_lines.join(picked, is_drawn, "left_semi")
    return typed_lines(lines, inputs.offer_files, inputs.header_aliases).select(
        "offer_id", "row_no", "barcode", "description", "price", "qty", "brand"
    )


def _draw(numbers: DataFrame, n: int, seed: int) -> DataFrame:
    keyed = numbers.withColumn("key", F.xxhash64(F.lit(seed), "offer_id", "row_no"))
    # the hash as a fraction of its range, in [0, 1)
    keyed = keyed.withColumn("u", F.col("key").cast("double") / F.lit(2.0**64) + F.lit(0.5))
    sizes = numbers.groupBy("offer_id").agg(F.count("*").alias("n_lines"))
    margin = 2 * n + 10 * n**0.5 + 20
    with_size = keyed.join(sizes, "offer_id")
    threshold = F.least(F.lit(1.0), F.lit(margin) / F.col("n_lines"))
    candidates = with_size.where(F.col("u") < threshold)
    found = candidates.groupBy("offer_id").agg(F.count("*").alias("n_found"))
    short = (
        sizes.join(found, "offer_id", "left")
        .where(F.coalesce(F.col("n_found"), F.lit(0)) < F.least(F.lit(n), F.col("n_lines")))
        .select("offer_id")
    )
    pool = candidates.join(short, "offer_id", "left_anti").unionByName(
        with_size.join(short, "offer_id", "left_semi")
    )
    # a window per offer over its candidates only: bounded by the threshold
    order = Window.partitionBy("offer_id").orderBy("key", "row_no")
    return pool.withColumn("pick", F.row_number().over(order)).where(F.col("pick") <= n).select("offer_id", "row_no")
