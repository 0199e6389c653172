"""Streams, upserts and report files against the batch screening of the same input."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pandas as pd
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from offersieve.plans import screening
from offersieve.session import work_dir
from offersieve.sources.tables import SCHEMAS, table_path

from .conftest import data_dir, spark_rows


def _land_in_slices(folder: str, landing: str, n: int) -> list[str]:
    """Write the offer lines as ``n`` files in ``loaded_at`` order; return their paths."""
    table = pq.read_table(table_path(folder, "offer_lines"))
    table = table.take(pc.sort_indices(table, sort_keys=[("loaded_at", "ascending")]))
    size = -(-table.num_rows // n)
    paths = []
    for i in range(n):
        path = os.path.join(landing, f"slice_{i}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        paths.append(path)
    return paths


def _export(spark, base, name: str, day: int, rank: int) -> str:
    """A folder whose market table is a made-up export of one listing."""
    row = ("L1", "title", rank, rank, 5.0, 5.0, 5.0, 1.0, dt.datetime(2026, 1, day))
    folder = str(base / name)
    spark.createDataFrame([row], SCHEMAS["market_stats"]).write.parquet(table_path(folder, "market_stats"))
    return folder


def _newest(spark, name: str):
    """The table ``name`` as a job wrote it last."""
    return spark.read.parquet(max(glob.glob(os.path.join(work_dir(spark), name, "*")), key=os.path.getmtime))


def test_jobs_write_what_they_publish(spark):
    folder = data_dir("odd")
    report = screening.screen_offers(spark, folder)
    written = _newest(spark, "screening_report")
    assert written.columns[-2:] == ["run_date", "offer_id"] and written.count() == report.count()
    counts = spark_rows(_newest(spark, "unparseable_cells"))
    orphans = _newest(spark, "quarantined_lines").count()
    typed = screening.load_offer_lines(spark, folder)
    assert _newest(spark, "typed_lines").count() == typed.count()
    assert spark_rows(_newest(spark, "unparseable_cells")) == counts
    assert _newest(spark, "quarantined_lines").count() == orphans == screening.orphan_offer_lines(spark, folder).count()
    register = screening.register_offer_files(spark, folder)
    assert _newest(spark, "unusable_files").count() == register.where("NOT usable").count()
    catalog = screening.load_catalog(spark, folder)
    assert _newest(spark, "unparseable_catalog_rows").first()[0] == catalog.where("barcode IS NULL").count()
