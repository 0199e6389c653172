"""Physical plans keep to the shapes that scale: no cartesian products, no
per-row Python, no exchange that funnels all rows into one partition."""

from __future__ import annotations

import pytest

from offersieve.operators import offers
from offersieve.operators.market import last_of_day
from offersieve.plans import analytics, diagnostics, pipeline, screening
from offersieve.plans.barcode_repair import repair_barcodes
from offersieve.plans.brand_mentions import brand_mentions
from offersieve.plans.pipeline import Screening

from .conftest import data_dir

# the plans themselves; jobs that write their result return only a scan of it
PLANS = {
    "typed lines": lambda s: s.typed,
    "clean-row groups": lambda s: offers.offer_groups(offers.mark_lines(s.typed, s.deny, s.params.min_qty)),
    "missing barcodes": lambda s: s.missing,
    "listings": lambda s: s.listings,
    "market": lambda s: s.market,
    "report": lambda s: s.report,
    "named brands": lambda s: brand_mentions(s.typed, s.inputs.brand_restrictions),
    "repaired barcodes": lambda s: repair_barcodes(s.typed, s.inputs.catalog_entries),
    "last market rows": lambda s: last_of_day(s.inputs.market_stats),
}

JOBS = {
    "offer_quality_summary": diagnostics.offer_quality_summary,
    "barcode_supplier_count": analytics.barcode_supplier_count,
    "supplier_price_changes": analytics.supplier_price_changes,
    "market_rejections": analytics.market_rejections,
}

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"]


def _single_partition_exchanges(plan: str) -> list[str]:
    """Subtrees under each single-partition exchange, except the alias-map subquery.

    The alias table is small fixed configuration folded into one map value;
    every other exchange must spread rows over many partitions.
    """
    lines = plan.splitlines()
    found = []
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            below = "\n".join(lines[i + 1 : i + 4])
            if "collect_list(struct(name" not in below:
                found.append(below)
    return found


def _plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _check(name: str, df) -> None:
    plan = _plan_text(df)
    assert "Join" in plan or "Aggregate" in plan or name == "market", f"{name}: nothing but a scan"
    for word in FORBIDDEN:
        assert word not in plan, f"{name}: {word}"
    assert _single_partition_exchanges(plan) == []


@pytest.mark.parametrize("name", sorted(PLANS))
def test_plan_has_no_funnel_or_cartesian(spark, name):
    _check(name, PLANS[name](Screening.read(spark, data_dir("sf0.01"))))


@pytest.mark.parametrize("name", sorted(JOBS))
def test_plan_of_job_has_no_funnel_or_cartesian(spark, name):
    _check(name, JOBS[name](spark, data_dir("sf0.01")))


def test_missing_barcodes_are_known_without_parsing_lines_again(spark):
    s = Screening.read(spark, data_dir("sf0.01"))
    assert "cells" not in _plan_text(s.missing) and "cells" not in _plan_text(s.listings)


def test_lines_are_shuffled_once_for_clean_rows(spark, monkeypatch):
    plans = []
    monkeypatch.setattr(pipeline, "stored", lambda df, *_, **__: plans.append(_plan_text(df)) or df)
    Screening.read(spark, data_dir("sf0.01")).groups
    shuffles = [line for line in plans[0].splitlines() if "Exchange hashpartitioning(offer_id" in line and "row_no" not in line]
    assert len(shuffles) == 2  # the lines and the files
    assert not any("Exchange hashpartitioning" in line and ("row_no" in line or "barcode" in line) for line in plans[0].splitlines())


@pytest.fixture
def no_broadcasts(spark):
    """Plans as they are for tables that are all too large to be sent to every task."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_lines_are_typed_with_one_shuffle_however_many_files_there_are(spark, no_broadcasts):
    plan = _plan_text(Screening.read(spark, data_dir("sf0.01")).typed)
    exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning(offer_id" in line]
    assert "SortMergeJoin" in plan and not any("row_no" in line for line in exchanges)


def test_clean_rows_are_joined_once_for_the_report(spark, no_broadcasts):
    # the first description is with the rows already, and market rows are joined to the pairs
    plan = _plan_text(Screening.read(spark, data_dir("sf0.01")).report)
    assert "Exchange hashpartitioning(barcode" in plan and "Exchange hashpartitioning(offer_id" not in plan


def test_missing_barcodes_are_ranked_without_merging_texts(spark, monkeypatch):
    columns = set()
    monkeypatch.setattr(pipeline, "stored", lambda df, *_, store=pipeline.stored, **options: columns.update(df.columns) or store(df, *_, **options))
    analytics.missing_barcode_priority(spark, data_dir("sf0.01"))
    assert "barcode" in columns and not columns & {"description", "any_description", "extras"}


def test_unparseable_cells_are_counted_only_where_they_are_reported(spark):
    folder = data_dir("sf0.001")
    assert "bad_price" not in Screening.read(spark, folder).groups.columns
    assert "bad_price" in Screening.read(spark, folder, count_bad=True).groups.columns


def test_stored_lines_are_typed_without_a_shuffle(spark):
    typed = Screening(Screening.read(spark, data_dir("sf0.01")).inputs, single=True).typed
    assert "Exchange hashpartitioning(offer_id" in _plan_text(typed) and "row_no" not in "".join(
        line for line in _plan_text(typed).splitlines() if "Exchange" in line
    )


@pytest.mark.parametrize("field", ["barcode", "qty", "price", "brand"])
def test_cells_are_read_by_short_expressions(spark, field):
    # the JVM doesn't compile a generated method that is too large, and each place that names a cell adds to it
    plan = _plan_text(Screening.read(spark, data_dir("sf0.01")).typed.select(field))
    assert max(line.count(f"{field}_pos") for line in plan.splitlines()) <= 8


def test_scans_read_only_needed_columns(spark):
    s = Screening.read(spark, data_dir("sf0.01"))
    lines = _plan_text(s.typed.select("offer_id", "barcode"))
    schemas = [part.split("\n")[0] for part in lines.split("ReadSchema: ")[1:]]
    scan = next(x for x in schemas if "row_no" in x)
    assert "cells" in scan and "supplier_id" not in next(x for x in schemas if "headers" in x)
    catalog = _plan_text(s.listings).split("ReadSchema: ")[1:]
    assert all("avg_fq" not in x.split("\n")[0] for x in catalog)
    market = _plan_text(screening.screen_market(spark, data_dir("sf0.01")))
    assert "LessThan(rank_now,250000)" in market
    assert "title" not in market.split("ReadSchema:")[1].split("\n")[0]
