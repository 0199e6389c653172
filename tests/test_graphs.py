"""Graph queries against brute-force answers on small sample tables."""

from __future__ import annotations

from itertools import combinations

import pytest

from offersieve.plans import graphs, screening
from offersieve.plans.pipeline import Screening

from .conftest import data_dir

FOLDERS = ["odd", "sf0.01"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_product_groups_equal_union_find(spark, folder):
    path = data_dir(folder)
    merged = screening.upsert_catalog_discoveries(spark, path).collect()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for r in merged:
        find(r.barcode)
        if r.listing_id is not None:
            a, b = find(r.barcode), find(("listing", r.listing_id))
            if a != b:
                parent[a] = b
    members = {}
    for r in merged:
        members.setdefault(find(r.barcode), set()).add(r.barcode)
    got = {r.barcode: r for r in graphs.product_groups(spark, path).collect()}
    assert set(got) == {r.barcode for r in merged}
    for group in members.values():
        for barcode in group:
            assert got[barcode].group_id == min(group)
            assert got[barcode].group_size == len(group)


@pytest.mark.parametrize("folder", FOLDERS)
def test_supplier_overlap_equals_pairwise_sets(spark, folder):
    path = data_dir(folder)
    clean = Screening.read(spark, path).clean.select("supplier_id", "barcode").distinct().collect()
    sets = {}
    for r in clean:
        sets.setdefault(r.supplier_id, set()).add(r.barcode)
    want = {}
    for a, b in combinations(sorted(sets), 2):
        shared = len(sets[a] & sets[b])
        if shared >= 10:
            want[(a, b)] = (shared, len(sets[a] - sets[b]), len(sets[b] - sets[a]))
    got = {
        (r.supplier_a, r.supplier_b): (r.shared, r.only_a, r.only_b)
        for r in graphs.supplier_overlap(spark, path).collect()
    }
    assert got == want
