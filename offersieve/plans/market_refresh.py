"""Stored reports that follow the market: exports arrive as a stream, reports of affected offers are renewed.

The offered products with their listings are stored apart from market data. That table is the
index from a listing to the offers that use it: a batch of exports finds
the offers whose report it changes, and their reports are replaced as a whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import report as rep
from ..operators.headers import distinct_files
from ..operators.market import last_of_day, market_tests, screen_market
from ..session import run_dir, stored
from ..sources.tables import MARKET_STATS, Inputs
from ..streaming.keyed_store import KeyedStore, read_or_empty
from ..streaming.offer_stream import landing_glob
from .pipeline import Params, Screening

_UNPRICED = "fee decimal(18,4), buy_box decimal(18,4), "


class MarketReports:
    """Reports under ``root`` that are kept current as market exports arrive or the catalog changes."""

    def __init__(self, spark: SparkSession, root: str, params: Params | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.params = params or Params()
        offered = {"rows": rep.REPORT_SCHEMA.replace(_UNPRICED, "")}
        self._offered = KeyedStore(spark, f"{self.root}/offered", "offer_id", "long", offered)
        self._reports = KeyedStore(spark, f"{self.root}/reports", "offer_id", "long", {"rows": rep.REPORT_SCHEMA})

    def report(self) -> DataFrame:
        return self._reports.current("rows")

    def exports(self) -> DataFrame:
        """All market rows received so far, repeats included."""
        return read_or_empty(self.spark, f"{self.root}/exports", MARKET_STATS)

    def set_offers(self, inputs: Inputs) -> None:
        """Take in the offers and the catalog as they are now, and renew the reports that this changes.

        Called at the start, and again when catalog pairs were added or became prohibited.
        """
        s = Screening(inputs, self.params)
        columns = self._offered.current("rows").columns
        new = stored(rep.offered_listings(s.clean, s.listings).select(columns), "offered_listings")
        # rows hold a map, which can't be compared; their digest stands for them
        digest = F.sha2(F.to_json(F.struct(*columns)), 256).alias("digest")
        counts = [
            rows.groupBy("offer_id", digest).agg(F.count("*").alias(name))
            for name, rows in (("n_new", new), ("n_old", self._offered.current("rows")))
        ]
        differing = counts[0].join(counts[1], ["offer_id", "digest"], "full").where("NOT n_new <=> n_old")
        changed = stored(differing.select("offer_id").distinct(), "changed_offers")
        new = new.join(changed, "offer_id", "left_semi")
        # reports first: if this stops between the two, the next call finds the same changes again
        self._renew(changed, new)
        self._offered.replace(changed, rows=new)

    def add_exports(self, batch: DataFrame, batch_id: int) -> None:
        """Take in a batch of market rows and renew the reports of offers for whose listings it has the latest data.

        Applying a batch again, or batches in another order, leads to the same reports.
        """
        path = f"{self.root}/exports/batch_id={batch_id}"
        batch.select(*MARKET_STATS.names).write.mode("overwrite").parquet(path)
        received = latest_rows(self.spark.read.schema(MARKET_STATS).parquet(path)).select("listing_id", "captured_at").distinct()
        latest = latest_rows(self.exports()).select("listing_id", "captured_at")
        renewed = received.join(latest, ["listing_id", "captured_at"], "left_semi")
        offered = self._offered.current("rows")
        affected = offered.join(renewed, "listing_id", "left_semi").select("offer_id").distinct()
        affected = stored(affected, "affected_offers")
        self._renew(affected, offered.join(affected, "offer_id", "left_semi"))

    def _renew(self, offers: DataFrame, offered: DataFrame) -> None:
        market = screen_market(latest_rows(self.exports()), self.params.max_rank).select("listing_id", "buy_box", "fee")
        self._reports.replace(offers, rows=offered.join(market, "listing_id").select(*rep.REPORT_COLUMNS))

    def changes(self, offer_files: DataFrame) -> DataFrame:
        """Offered listings whose selling price at the end of a date differs from that of the day before.

        A listing's selling price is the least buy box among the rows of its last export that pass the market
        screen; without one it has left the market. Only offers received on earlier dates count.
        """
        tested = market_tests(last_of_day(self.exports()), self.params.max_rank)
        price = F.min(F.when(F.col("rank_ok") & F.col("priced"), F.col("buy_box"))).alias("buy_box")
        days = tested.groupBy("listing_id", F.col("current_from").alias("changed_on")).agg(price)
        before = F.lag("buy_box").over(Window.partitionBy("listing_id").orderBy("changed_on"))
        moved = days.withColumn("prev_buy_box", before).where("NOT buy_box <=> prev_buy_box")
        received = distinct_files(offer_files).select("offer_id", F.to_date("received_at").alias("received_on"))
        using = self._offered.current("rows").select("offer_id", "listing_id").distinct().join(received, "offer_id")
        change = F.when(F.col("prev_buy_box").isNull(), "entered").when(F.col("buy_box").isNull(), "left").otherwise("repriced")
        return (
            moved.join(using, "listing_id")
            .where("received_on < changed_on")
            .select("changed_on", "offer_id", "listing_id", change.alias("change"), "prev_buy_box", "buy_box")
        )


def latest_rows(market_stats: DataFrame) -> DataFrame:
    """Each listing's rows of its latest export, repeats included."""
    return last_of_day(market_stats).where("current_until IS NULL").select(*MARKET_STATS.names)


def follow_market_exports(spark: SparkSession, source: str, reports: MarketReports, files_per_batch: int = 1000) -> None:
    """Take in every landed export file not yet taken in, then stop.

    Progress is kept beside the reports, so a later call, or one after a crash, goes on from there.
    """
    exports = spark.readStream.schema(MARKET_STATS).option("maxFilesPerTrigger", files_per_batch).parquet(source)
    query = (
        exports.writeStream.foreachBatch(reports.add_exports)
        .option("checkpointLocation", f"{reports.root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def refresh_reports_on_market_exports(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Follow the market exports of ``folder`` and tell which offered listings entered, left or changed price."""
    inputs = Inputs.read(spark, folder)
    reports = MarketReports(spark, root or run_dir(spark, "market_reports"))
    reports.set_offers(inputs)
    follow_market_exports(spark, landing_glob(folder, "market_stats"), reports)
    return stored(reports.changes(inputs.offer_files), "market_changes")
