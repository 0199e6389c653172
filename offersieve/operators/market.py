"""Market-data exports: ranks, buy-box prices and fulfilment fees per listing."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import cells as C

PRICE_COLUMNS = ("buy_box_now", "buy_box_30d", "buy_box_90d", "fba_fee")


def clean_market(market_stats: DataFrame) -> DataFrame:
    """Market rows with the listing id trimmed and NaN prices read as missing."""
    cols = [c for c in market_stats.columns if c not in PRICE_COLUMNS and c != "listing_id"]
    return market_stats.select(
        C.utrim(F.col("listing_id")).alias("listing_id"),
        *cols,
        *[F.nanvl(F.col(c), F.lit(None).cast("double")).alias(c) for c in PRICE_COLUMNS],
    )


def _money(c: F.Column) -> F.Column:
    return F.round(c.try_cast("decimal(38,10)"), 4).try_cast("decimal(18,4)")


def market_tests(market: DataFrame, max_rank: int) -> DataFrame:
    """Every market row with the outcome of each screening test."""
    buy_box = F.least("buy_box_now", "buy_box_30d", "buy_box_90d")
    return market.select(
        "*",
        ((F.col("rank_now") < max_rank) & (F.col("rank_30d") < max_rank)).alias("rank_ok"),
        (buy_box.isNotNull() & F.col("fba_fee").isNotNull()).alias("priced"),
        _money(buy_box).alias("buy_box"),
        _money(F.col("fba_fee")).alias("fee"),
    ).fillna(False, subset=["rank_ok"])


def screen_market(market_stats: DataFrame, max_rank: int = 250_000) -> DataFrame:
    """Market rows of listings that sell well enough and carry a price and a fee.

    Both the current and the 30-day rank must be below ``max_rank`` (a null
    rank fails); the cautious selling price ``buy_box`` is the least of the
    current, 30-day and 90-day prices. Repeated rows stay and each counts.
    """
    # rank bounds on the raw columns first, so the Parquet scan can skip row groups
    ranked = market_stats.where((F.col("rank_now") < max_rank) & (F.col("rank_30d") < max_rank))
    return (
        market_tests(clean_market(ranked), max_rank)
        .where(F.col("priced"))
        .select("listing_id", "rank_now", "rank_30d", "buy_box", "fee", "captured_at")
    )


MARKET_COLUMNS = [
    "listing_id",
    "title",
    "rank_now",
    "rank_30d",
    "buy_box_now",
    "buy_box_30d",
    "buy_box_90d",
    "fba_fee",
    "captured_at",
]


def merge_market_exports(market_stats: DataFrame) -> DataFrame:
    """One current row per listing: the row with the latest ``captured_at``.

    The maximum of (captured_at, row) structs is a partial aggregate, so the
    merge is one shuffle whatever the number of exports; replaying an export
    or reading exports in another order gives the same table. Among
    differing rows that tie on the latest time the greatest row wins, so the
    choice is deterministic.
    """
    market = clean_market(market_stats)
    value = F.struct(*[F.col(c) for c in MARKET_COLUMNS])
    latest = F.max(F.struct(F.col("captured_at").alias("k"), value.alias("v")))
    return market.groupBy("listing_id").agg(
        latest.alias("latest"),
        F.count_distinct("captured_at").alias("n_exports"),
    ).select(*[F.col(f"latest.v.{c}").alias(c) for c in MARKET_COLUMNS], "n_exports")


def market_history_changes(market_stats: DataFrame) -> DataFrame:
    """Change in rank and buy box from each export of a listing to the next.

    Exact repeats count once; listings with two differing rows at one
    ``captured_at`` have no defined order and are left out. The window is
    per listing, whose history is a handful of exports.
    """
    market = clean_market(market_stats).dropDuplicates()
    per_time = Window.partitionBy("listing_id", "captured_at")
    ordered = Window.partitionBy("listing_id").orderBy("captured_at")
    listing = Window.partitionBy("listing_id")
    with_prev = (
        market.withColumn("n_at_time", F.count("*").over(per_time))
        .withColumn("ambiguous", F.max(F.col("n_at_time") > 1).over(listing))
        .where(~F.col("ambiguous"))
        .withColumn("prev_captured_at", F.lag("captured_at").over(ordered))
        .withColumn("prev_rank", F.lag("rank_now").over(ordered))
        .withColumn("prev_buy_box", F.lag("buy_box_now").over(ordered))
    )
    return with_prev.where(F.col("prev_captured_at").isNotNull()).select(
        "listing_id",
        "captured_at",
        "prev_captured_at",
        (F.col("rank_now") - F.col("prev_rank")).alias("rank_change"),
        (F.col("buy_box_now") - F.col("prev_buy_box")).alias("buy_box_change"),
    )


def last_of_day(market_stats: DataFrame) -> DataFrame:
    """The rows of each listing's last export of every UTC date, repeats included.

    They are the listing's market data from ``current_from``, the date of the export,
    until ``current_until``, the date of the next one (null if there is none).
    """
    market = clean_market(market_stats).withColumn("current_from", F.to_date("captured_at"))
    days = market.groupBy("listing_id", "current_from").agg(F.max("captured_at").alias("captured_at"))
    # a window holds at most one row per date of a listing
    following = F.lead("current_from").over(Window.partitionBy("listing_id").orderBy("current_from"))
    return market.join(days.withColumn("current_until", following), ["listing_id", "current_from", "captured_at"])
