"""The purchase plan on small made-up tables and against plain Python on the odd tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from offersieve.functions.cells import utrim
from offersieve.operators.market import screen_market
from offersieve.plans import analytics, price_lists, purchasing
from offersieve.sources.tables import Inputs

from .conftest import data_dir
from .test_price_lists import day, tables


def test_equals_a_plain_search_on_odd_tables(spark):
    folder = data_dir("odd")
    t = Inputs.read(spark, folder)
    rates = {r.offer_id: r.rate for r in price_lists.offer_currencies(t).collect()}
    last, kept = {}, {}
    for r in t.market_stats.select(utrim(F.col("listing_id")).alias("listing_id"), "captured_at").collect():
        last[r.listing_id] = max(last.get(r.listing_id, r.captured_at), r.captured_at)
    for r in screen_market(t.market_stats).collect():
        if r.captured_at == last[r.listing_id]:
            best = (r.buy_box - r.fee, r.buy_box, r.fee)
            kept[r.listing_id] = min(kept.get(r.listing_id, best), best)
    want, suppliers = {}, {}
    for r in analytics.screen_latest_offers(spark, folder).collect():
        if r.price and rates.get(r.offer_id) is not None and r.listing_id in kept:
            cost = float(r.price) * rates[r.offer_id]
            if float(kept[r.listing_id][0]) - cost > 0:
                found = (cost, r.supplier_id, r.barcode, r.first_row_no, r.offer_id)
                want[r.listing_id] = min(want.get(r.listing_id, found), found)
                suppliers.setdefault(r.listing_id, set()).add(r.supplier_id)
    got = purchasing.purchase_plan(spark, folder).collect()
    assert want and len(got) == len(want)
    for r in got:
        assert (r.cost, r.supplier_id, r.barcode, r.first_row_no, r.offer_id) == want[r.listing_id]
        assert (r.buy_box - r.fee, r.buy_box, r.fee) == kept[r.listing_id] and r.n_suppliers == len(suppliers[r.listing_id])
