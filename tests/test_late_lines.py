"""Merged lists that follow late lines; products and prices are made up for the tests."""

from __future__ import annotations

import pytest

from offersieve.operators import offers
from offersieve.plans import late_lines
from offersieve.plans.late_lines import MergedLists, follow_offer_lines
from offersieve.plans.pipeline import Screening
from offersieve.sources.tables import OFFER_LINES, Inputs

from .conftest import data_dir, spark_rows
from .test_price_lists import day, offer, tables

FILES = [offer(1, 1, day(1)), offer(2, 2, day(1))]


def landed(offer_id, row_no, at, code, price="9", stock="30"):
    return (offer_id, row_no, 1, [code, "Perfume", price, stock], at)


BATCHES = [
    [landed(1, 1, day(1), "111"), landed(1, 2, day(1), "222"), landed(2, 1, day(1), "111"), landed(9, 1, day(1), "111")],
    # a second line of 111, cheaper; row 2 turns out to be 333; the same day corrects its price
    [landed(1, 3, day(3), "111", "8"), landed(1, 2, day(3), "333", "7"), landed(1, 2, day(3, 20), "333", "6")],
    # row 3 is sold out, and a repeat of row 2 changes nothing
    [landed(1, 3, day(4), "111", "8", "2"), landed(1, 2, day(3, 20), "333", "6")],
    [landed(1, 2, day(6), "", "6")],
]
CHANGES = [
    (3, 1, 111, "changed", 9, 8, 30, 60), (3, 1, 222, "removed", 9, None, 30, None), (3, 1, 333, "added", None, 6, None, 30),
    (4, 1, 111, "changed", 8, 9, 60, 30), (6, 1, 333, "removed", 6, None, 30, None),
]


def seen(lists):
    return sorted(((r[0].day, *r[1:]) for r in lists.changes().collect()), key=lambda r: r[:3])


def full_load(inputs, spark):
    lines = spark.createDataFrame(sum(BATCHES, []), OFFER_LINES)
    return spark_rows(offers.clean_offers(Screening(inputs.replace(offer_lines=lines)).clean))


@pytest.mark.parametrize("order", [(0, 1, 2, 3), (3, 1, 1, 0, 2)])
def test_lists_and_changes_do_not_depend_on_the_order_of_lines(spark, tmp_path, order):
    inputs = tables(spark, offer_files=FILES)
    lists = MergedLists(spark, str(tmp_path), inputs)
    for i in order:
        lists.add_lines(spark.createDataFrame(BATCHES[i], OFFER_LINES), i)
    assert seen(lists) == CHANGES
    assert spark_rows(lists.rows()) == full_load(inputs, spark)


def test_only_touched_products_are_written(spark, tmp_path):
    lists = MergedLists(spark, str(tmp_path), tables(spark, offer_files=FILES))
    many = [landed(1, i, day(1), str(1000 + i)) for i in range(1, 200)]
    lists.add_lines(spark.createDataFrame(many, OFFER_LINES), 0)
    lists.add_lines(spark.createDataFrame([landed(1, 5, day(2), "1006")], OFFER_LINES), 1)
    written = spark.read.parquet(f"{tmp_path}/lists/rows/version=1")
    assert [(r.barcode, r.qty) for r in written.collect()] == [(1006, 60)]
    assert lists.rows().count() == 198


def test_stream_goes_on_after_a_stop(spark, tmp_path, monkeypatch):
    inputs = tables(spark, offer_files=FILES)
    landing, root = str(tmp_path / "landing"), str(tmp_path / "lists")
    land = lambda i: spark.createDataFrame(BATCHES[i], OFFER_LINES).coalesce(1).write.mode("append").parquet(landing)
    land(0)
    follow_offer_lines(spark, landing, MergedLists(spark, root, inputs))
    for i in (1, 2, 3):
        land(i)
    broken = MergedLists(spark, root, inputs)
    monkeypatch.setattr(broken._lists, "replace", lambda *args, **tables: 1 / 0)  # stops after storing the lines
    with pytest.raises(Exception, match="division by zero"):
        follow_offer_lines(spark, landing, broken)
    again = MergedLists(spark, root, inputs)
    follow_offer_lines(spark, landing, again)
    assert seen(again) == CHANGES
    assert spark_rows(again.rows()) == full_load(inputs, spark)


def test_versions_are_shuffled_once_to_merge_products(spark, tmp_path, monkeypatch):
    plans, merge = [], late_lines.offers.offer_groups
    monkeypatch.setattr(
        late_lines.offers, "offer_groups", lambda df: plans.append(df._jdf.queryExecution().optimizedPlan().toString()) or merge(df)
    )
    inputs = Inputs.read(spark, data_dir("sf0.001"))
    late_lines.MergedLists(spark, str(tmp_path), inputs).add_lines(inputs.offer_lines, 0)
    after_dealing_out = plans[0].split("RepartitionByExpression")[0]
    assert after_dealing_out != plans[0] and "LeftSemi" not in after_dealing_out
