"""Price lists that quote another unit, such as a dozen, found by comparison with other suppliers' lists."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.ranking import medians, places_in_groups
from ..session import stored

DOZEN = 12


def usual_prices(prices: DataFrame) -> DataFrame:
    """(barcode, supplier_id, usual_price): the median ``market_price`` of a product over all other suppliers' files.

    ``prices`` has one row per file and product. Which place the median takes among all prices of a
    product follows from the places of the supplier's own, so the prices of a product are never gathered.
    Products that no other supplier has are left out.
    """
    placed = stored(places_in_groups(prices.select("barcode", "supplier_id", "market_price"), ["barcode"], "market_price"), "price_places")
    own = Window.partitionBy("barcode", "supplier_id")
    n_others = F.col("n") - F.count("*").over(own)
    # others' prices that stand before each of the supplier's own
    before = F.col("place") - F.row_number().over(own.orderBy("place"))
    suppliers = placed.select("barcode", "supplier_id", n_others.alias("n_others"), before.alias("before")).where("n_others > 0")
    wanted = {"low": F.floor((F.col("n_others") + 1) / 2), "high": F.floor(F.col("n_others") / 2) + 1}
    middle = suppliers.groupBy("barcode", "supplier_id").agg(
        F.array(*[F.first(k) + F.count_if(F.col("before") < k) for k in wanted.values()]).alias("places")
    )
    found = middle.select("barcode", "supplier_id", F.explode("places").alias("place")).join(
        placed.select("barcode", "place", "market_price"), ["barcode", "place"]
    )
    return found.groupBy("barcode", "supplier_id").agg(F.avg("market_price").alias("usual_price"))


def price_units(clean: DataFrame, rates: DataFrame) -> DataFrame:
    """How each price list's prices compare with the usual ones: (offer_id, n_products, price_factor, per_dozen).

    ``clean`` has the clean rows of price lists, ``rates`` what a unit of each list's currency is worth. A
    list whose prices are typically nearer to twelve times the usual ones than to the
    usual ones, in proportion, is taken to quote them per dozen.
    """
    products = clean.groupBy("offer_id", "barcode").agg(F.max("supplier_id").alias("supplier_id"), F.min("price").alias("price"))
    priced = products.where("price > 0").join(rates.where("rate IS NOT NULL").select("offer_id", "rate"), "offer_id")
    prices = stored(priced.withColumn("market_price", F.col("price").cast("double") * F.col("rate")), "market_prices")
    compared = prices.join(usual_prices(prices), ["barcode", "supplier_id"])
    factors = medians(compared.withColumn("factor", F.col("market_price") / F.col("usual_price")), "offer_id", "factor")
    return factors.select(
        "offer_id",
        F.col("n").alias("n_products"),
        F.col("median").alias("price_factor"),
        (F.col("median") > math.sqrt(DOZEN)).alias("per_dozen"),
    )
