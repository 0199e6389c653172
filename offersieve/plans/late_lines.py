"""Merged price lists that stay current as late or re-delivered lines land.

Every version of a line is stored, typed, when it arrives. A batch touches the products
of its lines and, where a line was delivered before with another barcode, the product it
then stood for. Only these products are merged again and replaced in the stored lists, so
what a batch writes grows with the batch and not with the offers it belongs to.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import catalog as cat
from ..operators import lines as L
from ..operators import offers
from ..operators.headers import distinct_files
from ..session import run_dir, stored
from ..sources.tables import Inputs
from ..streaming.keyed_store import KeyedStore, read_or_empty
from ..streaming.offer_stream import landing_glob, read_line_stream
from .pipeline import Params

_LINE = ["offer_id", "row_no"]
_PRODUCT = ["offer_id", "barcode"]
_VERSIONS = (
    "offer_id long, row_no long, loaded_at timestamp, file_supplier_id long, barcode long, description string, "
    "price decimal(18,4), qty long, qty_plus boolean, has_qty boolean, brand string, extras map<string,string>, "
    "bad_barcode boolean, bad_price boolean, bad_qty boolean"
)
_VERSION_COLUMNS = [column.split()[0] for column in _VERSIONS.split(", ")]
_CLEAN = (
    "product string, offer_id long, first_row_no long, barcode long, description string, qty long, qty_plus boolean, "
    "price decimal(18,4), has_qty boolean, extras map<string,string>"
)


def _product() -> Column:
    return F.concat_ws(":", *_PRODUCT).alias("product")


class MergedLists:
    """The clean rows of all offers under ``root``, kept current as their lines land."""

    def __init__(self, spark: SparkSession, root: str, inputs: Inputs, params: Params | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.inputs = inputs
        self.params = params or Params()
        self._lists = KeyedStore(spark, f"{self.root}/lists", "product", "string", {"rows": _CLEAN})

    def rows(self) -> DataFrame:
        """The merged lists as they are now, in the layout of ``clean_offers``."""
        return offers.clean_offers(self._lists.current("rows"))

    def versions(self) -> DataFrame:
        """All versions of typed lines received so far; one delivered in two batches is there twice."""
        return read_or_empty(self.spark, f"{self.root}/versions", _VERSIONS).select(_VERSION_COLUMNS)

    def _marked(self, typed: DataFrame) -> DataFrame:
        return offers.mark_lines(typed, cat.deny_list(self.inputs.brand_restrictions, self.params.allowed_brands), self.params.min_qty)

    def add_lines(self, batch: DataFrame, batch_id: int) -> None:
        """Take in a batch of raw lines and merge the products anew that it touches.

        Lines of unregistered files are left out. Applying a batch again, or
        batches in another order, leads to the same lists.
        """
        path = f"{self.root}/versions/batch_id={batch_id}"
        typed = L.type_lines(L.line_versions(batch), self.inputs.offer_files, self.inputs.header_aliases)
        typed.select(_VERSION_COLUMNS).write.mode("overwrite").parquet(path, compression="zstd")

        known = self.versions()
        landed = self.spark.read.schema(_VERSIONS).parquet(path).select(_LINE).distinct()
        barcoded = known.where("barcode != 0")
        touched = stored(barcoded.join(landed, _LINE, "left_semi").select(_PRODUCT).distinct(), "touched_products")
        # a line counts for the product of its latest version, which needn't be the touched one
        lines = barcoded.join(touched, _PRODUCT, "left_semi").select(_LINE).distinct()
        value = F.struct(*[c for c in _VERSION_COLUMNS if c not in _LINE])
        # versions and the lines sought are dealt out by offer together: one shuffle serves picking, ordering and merging.
        # The touched offers are one number for each price list, few enough to be sent to every task.
        in_touched = known.join(F.broadcast(touched.select("offer_id").distinct()), "offer_id", "left_semi")
        latest = (
            in_touched.unionByName(lines.withColumn("sought", F.lit(True)), allowMissingColumns=True)
            .repartition("offer_id")
            .groupBy(_LINE)
            .agg(F.max_by(value, "loaded_at").alias("latest"), F.max("sought").alias("sought"))
            .where("sought")
            .select(*_LINE, "latest.*")
        )
        merged = offers.clean_rows(offers.offer_groups(self._marked(latest))).join(touched, _PRODUCT, "left_semi")
        self._lists.replace(touched.select(_product()), rows=merged.select(_product(), *offers.CLEAN_COLUMNS))

    def changes(self) -> DataFrame:
        """Products that lines landing after the day of their price list added, removed or changed, per UTC date."""
        # the last version of a line on a date holds until the date of the next one
        value = F.struct("barcode", "price", "qty", "has_qty", "brand")
        versions = self.versions().repartition("offer_id")
        by_day = versions.groupBy(*_LINE, F.to_date("loaded_at").alias("since")).agg(F.max_by(value, "loaded_at").alias("last"))
        following = F.lead("since").over(Window.partitionBy(_LINE).orderBy("since"))
        held = self._marked(by_day.withColumn("until", following).select(*_LINE, "since", "until", "last.*")).where("kept")
        # spans of equal dates are summed up first: a product has no more of them than pairs of dates, however many lines
        spans = stored(
            held.groupBy(*_PRODUCT, "since", "until").agg(F.min("price").alias("price"), F.sum("qty").alias("qty")), "product_spans"
        )
        days = spans.select(*_PRODUCT, F.explode(F.array_compact(F.array("since", "until"))).alias("changed_on")).distinct()
        covers = (F.col("changed_on") >= F.col("since")) & (F.col("until").isNull() | (F.col("changed_on") < F.col("until")))
        found = F.when(covers, True)
        states = (
            days.join(spans, _PRODUCT)
            .groupBy(*_PRODUCT, "changed_on")
            .agg(
                F.count(found).alias("n"),
                F.min(F.when(covers, F.col("price"))).alias("price"),
                F.sum(F.when(covers, F.col("qty"))).alias("qty"),
            )
        )
        in_order = Window.partitionBy(_PRODUCT).orderBy("changed_on")
        before = {f"prev_{c}": F.lag(c).over(in_order) for c in ("n", "price", "qty")}
        is_in, was_in = F.col("n") > 0, F.coalesce(F.col("prev_n"), F.lit(0)) > 0
        change = F.when(is_in & ~was_in, "added").when(was_in & ~is_in, "removed").when(
            is_in & ~(F.col("price").eqNullSafe(F.col("prev_price")) & F.col("qty").eqNullSafe(F.col("prev_qty"))), "changed"
        )
        received = distinct_files(self.inputs.offer_files).select("offer_id", F.to_date("received_at").alias("received_on"))
        return (
            states.withColumns(before)
            .withColumn("change", change)
            .where("change IS NOT NULL")
            .join(received, "offer_id")
            .where("changed_on > received_on")
            .select("changed_on", "offer_id", "barcode", "change", "prev_price", "price", "prev_qty", "qty")
        )


def follow_offer_lines(spark: SparkSession, source: str, lists: MergedLists, files_per_batch: int = 1000) -> None:
    """Take in every landed file of offer lines not yet taken in, then stop.

    Progress is kept beside the lists, so a later call, or one after a crash, goes on from there.
    """
    query = (
        read_line_stream(spark, source, files_per_batch)
        .writeStream.foreachBatch(lists.add_lines)
        .option("checkpointLocation", f"{lists.root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def merge_late_lines(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Follow the offer lines of ``folder`` and tell which products late ones added, removed or changed."""
    lists = MergedLists(spark, root or run_dir(spark, "merged_lists"), Inputs.read(spark, folder))
    follow_offer_lines(spark, landing_glob(folder), lists)
    return stored(lists.changes(), "late_changes")
