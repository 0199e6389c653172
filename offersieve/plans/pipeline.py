"""The screening pipeline as a set of lazily built, shared DataFrames.

``Screening`` holds the inputs and parameters of one run and exposes each
stage as a property. Stages are built once per object, so a query that
needs several of them (the report and its funnel, say) shares one logical
plan and Spark reuses the exchanges they have in common.

    offers -> headers -> typed lines -> flags -> clean offers
    catalog + (lookup ANTI catalog) -> sellable listings
    clean JOIN listings JOIN screened market -> report
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import catalog as cat
from ..operators import headers, lines, market, offers, report
from ..session import stored
from ..sources.tables import Inputs


@dataclass(frozen=True)
class Params:
    """Screening parameters.

    ``min_qty``: least stock a line must state (inclusive); unknown stock passes.
    ``max_rank``: sales rank bound (exclusive) for both current and 30-day rank.
    ``allowed_brands``: restricted brands sold anyway.
    ``drop_restricted``: leave out restricted brands at all.
    ``use_lookup``: add looked-up pairs for barcodes the catalog lacks.
    """

    min_qty: int = 20
    max_rank: int = 250_000
    allowed_brands: tuple[str, ...] = field(default_factory=tuple)
    use_lookup: bool = True
    drop_restricted: bool = True


class Screening:
    """One screening run.

    ``single``: the offer lines are known to hold no copies, so none are looked for.
    ``count_bad``: the groups also count their unparseable cells, which makes them half as slow again.
    """

    def __init__(self, inputs: Inputs, params: Params | None = None, single: bool = False, count_bad: bool = False):
        self.inputs = inputs
        self.params = params or Params()
        self.single = single
        self.count_bad = count_bad

    @classmethod
    def read(
        cls, spark: SparkSession, folder: str, params: Params | None = None, count_bad: bool = False
    ) -> "Screening":
        return cls(Inputs.read(spark, folder), params, count_bad=count_bad)

    # -- offer side -------------------------------------------------------
    @cached_property
    def header_roles(self) -> DataFrame:
        return headers.normalize_headers(self.inputs.offer_files, self.inputs.header_aliases)

    @cached_property
    def layouts(self) -> DataFrame:
        return headers.file_layouts(self.inputs.offer_files, self.inputs.header_aliases)

    @cached_property
    def typed(self) -> DataFrame:
        """The typed lines.

        The lines are dealt out by offer first: a price list has no more lines than a sheet holds, and
        removing copies, finding the layouts and merging barcodes need no further shuffle then.
        """
        layouts = self.inputs.offer_files, self.inputs.header_aliases
        if self.single:
            return lines.type_lines(lines.single_lines(self.inputs.offer_lines), *layouts)
        return lines.typed_lines(self.inputs.offer_lines.repartition("offer_id"), *layouts)

    @cached_property
    def deny(self) -> DataFrame:
        deny = cat.deny_list(self.inputs.brand_restrictions, self.params.allowed_brands)
        return deny if self.params.drop_restricted else deny.where(F.lit(False))

    @cached_property
    def flagged(self) -> DataFrame:
        return offers.flag_lines(self.typed, self.deny, self.params.min_qty)

    @cached_property
    def groups(self) -> DataFrame:
        """Clean-row candidates, written once: clean rows, missing barcodes,
        the description fallback and the summaries all read them.
        """
        marked = offers.mark_lines(self.typed, self.deny, self.params.min_qty)
        groups = offers.with_first_descriptions(offers.offer_groups(marked))
        if not self.count_bad:
            groups = groups.drop(*[f"bad_{f}" for f in lines.PARSED_FIELDS])
        return stored(groups, "offer_groups", compression="zstd")

    @cached_property
    def summary(self) -> DataFrame:
        """Per (offer_id, barcode): line counts and first description over all lines."""
        return offers.barcode_summary(self.groups)

    @cached_property
    def clean(self) -> DataFrame:
        return offers.clean_rows(self.groups, "all_description")

    @cached_property
    def products(self) -> DataFrame:
        """Supplier and known stock of each (offer_id, barcode) that has clean rows, written once.

        For plans that need no texts of the rows: these take much longer to merge than numbers.
        """
        kept = self.flagged.where("kept").groupBy("offer_id", "barcode")
        return stored(kept.agg(F.max("file_supplier_id").alias("supplier_id"), F.sum("qty").alias("qty")), "offered_products")

    @cached_property
    def clean_barcodes(self) -> DataFrame:
        """Barcodes of the clean rows, taken from the kept lines where no one needs the merged rows.

        Plans use them in several places. They are written once, so that the lines are read and parsed once.
        """
        if "groups" in self.__dict__:
            return self.clean.select("barcode").distinct()
        if "products" in self.__dict__:
            return self.products.select("barcode").distinct()
        return stored(self.flagged.where("kept").select("barcode").distinct(), "clean_barcodes")

    # -- listing side -----------------------------------------------------
    @cached_property
    def catalog(self) -> DataFrame:
        return cat.catalog_pairs(self.inputs.catalog_entries)

    @cached_property
    def missing(self) -> DataFrame:
        return cat.missing_barcodes(self.clean_barcodes, self.catalog)

    @cached_property
    def looked_up(self) -> DataFrame | None:
        if not self.params.use_lookup:
            return None
        return cat.lookup_pairs(self.inputs.code_lookups, self.missing)

    @cached_property
    def merged_pairs(self) -> DataFrame:
        return cat.merge_pairs(self.catalog, self.looked_up)

    @cached_property
    def listings(self) -> DataFrame:
        return cat.build_listings(self.catalog, self.looked_up)

    # -- market and report ------------------------------------------------
    @cached_property
    def market(self) -> DataFrame:
        return market.screen_market(self.inputs.market_stats, self.params.max_rank)

    @cached_property
    def report_rows(self) -> DataFrame:
        return report.report_rows(self.clean, self.listings, self.market)

    @cached_property
    def report(self) -> DataFrame:
        return report.screen_offers(self.report_rows)

    @cached_property
    def requested_listings(self) -> DataFrame:
        """Distinct listing ids of sellable pairs whose barcode is offered."""
        return (
            self.listings.where(F.col("listing_id").isNotNull())
            .join(self.clean_barcodes, "barcode", "left_semi")
            .select("listing_id")
            .distinct()
        )
