"""The Merkle manifest against a tree built in plain Python."""

from __future__ import annotations

import hashlib
import zlib

import pytest

from offersieve.llm import manifest

from ..conftest import data_dir


def digest(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def leaf(*values):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def levels(nodes):
    found = [nodes]
    while len(found[-1]) > 1:
        found.append([digest(*found[-1][i : i + 3]) for i in range(0, len(found[-1]), 3)])
    return found


def siblings(tree, place):
    for level in tree[:-1]:
        first = place - place % 3
        yield level[first:place], level[place + 1 : first + 3]
        place //= 3


def plain_manifest(rows):
    """The query's rows for (doc_id, source, lang, n_chars, text)."""
    sources = {}
    for row in sorted(rows, key=lambda r: r[0]):
        sources.setdefault(row[1], []).append(row)
    order = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = [levels([leaf(*row) for row in sources[s]]) for s in order]
    top = levels([tree[-1][0] for tree in trees])
    root = top[-1][0]
    for i, source in enumerate(order):
        for place, (*fields, text) in enumerate(sources[source]):
            proof = [*siblings(trees[i], place), *siblings(top, i)]
            tampered = text is not None and zlib.crc32(str(fields[0]).encode()) % 2 == 0
            folded = leaf(*fields, text.replace("\n", "") if tampered else text)
            for before, after in proof:
                folded = digest(*before, folded, *after)
            both = [d for before, after in proof for d in before + after]
            yield fields[0], trees[i][0][place], trees[i][-1][0], root, digest(*both), folded, folded == root


def check(spark, folder):
    rows = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select(*manifest.LEAF_COLUMNS).collect()]
    got = manifest.corpus_manifest(spark, folder)
    assert got.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    want = set(plain_manifest(rows)) if rows else set()
    assert {tuple(r) for r in got.collect()} == want
    return want


def test_corpus_manifest_equals_plain_tree(spark):
    assert {row[-1] for row in check(spark, data_dir("odd"))} == {True, False}


@pytest.mark.parametrize("sizes", [{}, {None: 1}, {"a": 244}, {None: 3, "": 4, "=": 1, "é": 60_000}])
def test_trees_of_any_size(spark, tmp_path, sizes):
    # made-up rows; one source reaches beyond two steps of the sweep, others end early
    rows = [(s, n) for s, size in sizes.items() for n in range(size)]
    docs = [(i, s, None, n, "a\nb" if n % 7 else None, "x", 1) for i, (s, n) in enumerate(rows)]
    schema = "doc_id long, source string, lang string, n_chars long, text string, root string, place int"
    spark.createDataFrame(docs, schema).write.parquet(str(tmp_path / "documents.parquet"))
    check(spark, str(tmp_path))
