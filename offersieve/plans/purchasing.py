"""What to buy and from whom: the cheapest supplier of every profitable listing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import report as rep
from ..operators.market import screen_market
from ..sources.tables import Inputs
from .analytics import latest_offers
from .market_refresh import latest_rows
from .pipeline import Params, Screening
from .price_lists import offer_currencies


def cheapest_sources(t: Inputs, params: Params | None = None) -> DataFrame:
    """Per profitable listing, the cheapest offer among the suppliers' latest price lists.

    Costs are in the currency of the market data; files without a known rate are left out. Only a
    listing's last market export counts: if it fails the market screen, older ones don't
    bring the listing back. Of equal costs the smallest supplier_id wins, then barcode and row.
    """
    params = params or Params()
    latest = latest_offers(t.offer_files).select("offer_id", "supplier_id")
    current = Screening(t.replace(offer_lines=t.offer_lines.join(latest, "offer_id", "left_semi")), params)
    rates = offer_currencies(t).where("rate IS NOT NULL").select("offer_id", "rate")
    sold = (
        screen_market(latest_rows(t.market_stats), params.max_rank)
        .groupBy("listing_id")
        .agg(F.min(F.struct((F.col("buy_box") - F.col("fee")).alias("left"), "buy_box", "fee")).alias("sold"))
        .select("listing_id", "sold.buy_box", "sold.fee")
    )
    cost = F.col("price").cast("double") * F.col("rate")
    candidates = (
        rep.offered_listings(current.clean, current.listings)
        .where("price > 0")
        .select("offer_id", "first_row_no", "barcode", "listing_id", "qty", "price")
        .join(latest.join(rates, "offer_id"), "offer_id")
        .join(sold, "listing_id")
        .withColumn("cost", cost)
        .withColumn("profit", (F.col("buy_box") - F.col("fee")).cast("double") - F.col("cost"))
        .where("profit > 0")
    )
    order = ["cost", "supplier_id", "barcode", "first_row_no"]
    best = F.struct(*order, "offer_id", "qty", "price", "buy_box", "fee", "profit")
    # first per supplier, then per listing: both steps combine rows before the shuffle
    return (
        candidates.groupBy("listing_id", "supplier_id")
        .agg(F.min(best).alias("best"))
        .groupBy("listing_id")
        .agg(F.min("best").alias("best"), F.count("*").alias("n_suppliers"))
        .select(
            "listing_id",
            *[f"best.{c}" for c in ("supplier_id", "offer_id", "first_row_no", "barcode", "qty", "price", "cost", "buy_box", "fee", "profit")],
            "n_suppliers",
        )
    )


def purchase_plan(spark: SparkSession, folder: str) -> DataFrame:
    """For each listing that leaves a profit, the supplier whose current price list is cheapest."""
    return cheapest_sources(Inputs.read(spark, folder))
