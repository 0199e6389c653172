"""Price lists compared: currencies, prices between suppliers, changes and bottle sizes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.cells import utrim
from ..operators.headers import distinct_files, file_headers
from ..sources.tables import Inputs
from .analytics import latest_offers
from .pipeline import Screening

#: How a price header names a currency: a sign anywhere, or a whole word.
CURRENCY_NAMES = {
    "EUR": ("€", "eur|euro|euros"),
    "USD": (r"\$", "usd"),
    "AED": (None, "aed"),
    "ILS": ("₪", None),
}

_SIZE = r"""(?<![0-9])([0-9]+(?:[.,][0-9]+)?)[\s\p{Z}]*(?:[mM][lL]|מ["״]ל)(?!\p{L})"""


def _named_currencies(header: Column) -> Column:
    """The distinct currencies that a header names."""

    def pattern(sign: str | None, words: str | None) -> str:
        return "|".join(filter(None, [sign, words and rf"(?<!\p{{L}})(?:{words})(?!\p{{L}})"]))

    return F.array_compact(
        F.array(*[F.when(F.lower(header).rlike(pattern(*how)), code) for code, how in CURRENCY_NAMES.items()])
    )


def _spans(table: DataFrame, key: str, since: str) -> DataFrame:
    """Each row of a history with ``until``, when the next row of its key takes over."""
    history = Window.partitionBy(key).orderBy(since)
    return table.dropDuplicates([key, since]).withColumn("until", F.lead(since).over(history))


def _holds(since: str) -> Column:
    """Whether a row with a span held when the file was received."""
    return (F.col(since) <= F.col("received_at")) & (F.col("until").isNull() | (F.col("received_at") < F.col("until")))


def offer_currencies(t: Inputs) -> DataFrame:
    """(offer_id, currency, source, rate) of every registered file.

    The price header decides if it names exactly one currency, otherwise what
    was agreed with the supplier when the file arrived. ``rate`` is the last
    quote until then. Quotes are joined by day, so a file meets only those
    that held on the day it was received.
    """
    at_price = F.nullif(F.array_position("roles", "price"), F.lit(0)).cast("int")
    files = file_headers(t.offer_files, t.header_aliases).select(
        "offer_id", "supplier_id", "received_at", _named_currencies(F.try_element_at("names", at_price)).alias("named")
    )
    agreed = _spans(t.supplier_currencies, "supplier_id", "valid_from").select(
        F.col("supplier_id").alias("agreed_with"),
        "valid_from",
        "until",
        F.nullif(F.upper(utrim(F.col("currency"))), F.lit("")).alias("agreed"),
    )
    header = F.when(F.size("named") == 1, F.element_at("named", 1))
    known = files.join(agreed, (F.col("supplier_id") == F.col("agreed_with")) & _holds("valid_from"), "left").select(
        "offer_id",
        "received_at",
        F.coalesce(header, "agreed").alias("currency"),
        F.when(header.isNotNull(), "header").when(F.col("agreed").isNotNull(), "supplier").alias("source"),
    )
    last = t.offer_files.agg(F.max("received_at")).scalar()
    quotes = _spans(t.exchange_rates, "currency", "quoted_at").select(
        F.col("currency").alias("quoted"),
        "quoted_at",
        "until",
        "rate",
        F.explode(
            F.sequence(F.to_date("quoted_at"), F.to_date(F.greatest("quoted_at", F.coalesce("until", last))))
        ).alias("day"),
    )
    same_day = (F.col("currency") == F.col("quoted")) & (F.to_date("received_at") == F.col("day"))
    return known.join(quotes, same_day & _holds("quoted_at"), "left").select("offer_id", "currency", "source", "rate")


def supplier_currency(spark: SparkSession, folder: str) -> DataFrame:
    """The currency of each file's prices, where it is known from, and what it was worth."""
    return offer_currencies(Inputs.read(spark, folder))


def supplier_prices(t: Inputs) -> DataFrame:
    """What each supplier's latest price list asks for a product, in the market's currency.

    Only lines of the latest files are read. Files without a known rate are left out.
    """
    latest = latest_offers(t.offer_files).select("offer_id", "supplier_id")
    current = Screening(t.replace(offer_lines=t.offer_lines.join(latest, "offer_id", "left_semi")))
    rates = offer_currencies(t).where("rate IS NOT NULL").select("offer_id", "currency", "rate")
    asked = (
        current.clean.where("price IS NOT NULL")
        .groupBy("offer_id", "barcode")
        .agg(F.min("price").alias("price"))
        .join(latest.join(rates, "offer_id"), "offer_id")
        .withColumn("market_price", F.col("price").cast("double") * F.col("rate"))
    )
    suppliers = Window.partitionBy("barcode")  # one row per supplier
    best = F.col("best_price")
    return asked.withColumns(
        {"best_price": F.min("market_price").over(suppliers), "n_suppliers": F.count("*").over(suppliers)}
    ).select(
        "barcode",
        "supplier_id",
        "offer_id",
        "price",
        "currency",
        "market_price",
        "best_price",
        F.when(best > 0, F.col("market_price") / best - 1).alias("above_best"),
        "n_suppliers",
    )


def compare_supplier_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Per product, every supplier's current price against the best one."""
    return supplier_prices(Inputs.read(spark, folder))


def list_changes(s: Screening) -> DataFrame:
    """Products that are new, gone or kept in each price list against the supplier's one before."""
    in_order = Window.partitionBy("supplier_id").orderBy("received_at", "offer_id")
    lists = (
        distinct_files(s.inputs.offer_files)
        .select("supplier_id", "offer_id", F.lag("offer_id").over(in_order).alias("prev_offer_id"))
        .where("prev_offer_id IS NOT NULL")
    )
    products = s.clean.groupBy(F.col("offer_id").alias("listed_in"), "barcode").agg(
        F.min("price").alias("price"), F.sum("qty").cast("long").alias("qty")
    )
    keys = ["supplier_id", "offer_id", "prev_offer_id", "barcode"]

    def side(file: str, is_new: bool) -> DataFrame:
        return products.join(lists, F.col("listed_in") == F.col(file)).select(*keys, F.lit(is_new).alias("now"), "price", "qty")

    # each side has one row per product, so a maximum only picks it
    of = lambda column, now: F.max(F.when(F.col("now") == now, F.col(column)))
    return (
        side("offer_id", True)
        .unionByName(side("prev_offer_id", False))
        .groupBy(*keys)
        .agg(
            F.when(F.bool_and("now"), "new").when(~F.bool_or("now"), "gone").otherwise("kept").alias("change"),
            of("price", True).alias("price"),
            of("price", False).alias("prev_price"),
            of("qty", True).alias("qty"),
            of("qty", False).alias("prev_qty"),
        )
    )


def price_list_changes(spark: SparkSession, folder: str) -> DataFrame:
    """What each price list adds, drops and keeps against the supplier's previous one."""
    return list_changes(Screening.read(spark, folder))


def sizes_ml(text: Column) -> Column:
    """The distinct sizes in millilitres that a text names, ascending; none for a null text."""
    numbers = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(_SIZE), F.lit(1))
    return F.array_sort(F.array_distinct(F.transform(numbers, lambda n: F.translate(n, ",", ".").cast("double"))))


def mismatched_sizes(s: Screening) -> DataFrame:
    """Offered products and listings whose known bottle sizes have none in common."""
    listed = (
        s.inputs.market_stats.select(
            utrim(F.col("listing_id")).alias("listing_id"), F.explode(sizes_ml(F.col("title"))).alias("ml")
        )
        .groupBy("listing_id")
        .agg(F.array_sort(F.collect_set("ml")).alias("listed_ml"))
    )
    offered = s.clean.select(
        "offer_id", "first_row_no", "barcode", sizes_ml(F.col("description")).alias("offered_ml")
    ).where(F.size("offered_ml") > 0)
    return (
        offered.join(s.listings.select("barcode", "listing_id").join(listed, "listing_id"), "barcode")
        .where(~F.arrays_overlap("offered_ml", "listed_ml"))
        .select("offer_id", "first_row_no", "barcode", "listing_id", "offered_ml", "listed_ml")
    )


def size_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Offers matched to a listing of another bottle size, whose prices can't be compared."""
    return mismatched_sizes(Screening.read(spark, folder))
