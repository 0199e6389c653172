"""Merkle tree over a documents table, with a proof for every document.

The tree is built by time-forward processing. Every node has a label: its level,
its tree and its place there. A node's digest is a message to its parent's label, and the
shuffle that brings messages together in the order of labels is the external
priority queue. Since labels ascend level by level, one step can take the messages of
``LEVELS`` levels below a node at once: a block of at most ``BLOCK`` nodes of the lowest level.
A reversed sweep sends each block the part of the proof above it, which its nodes extend by their own
part. However large a source is, no task holds more than a few blocks at a time.

Each source has a tree of its own, whose root is a leaf of the tree over all sources.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.ranking import global_rank
from ..session import ship_package, stored
from .tables import read_table

#: Neighbouring nodes that share a parent.
RUN = 3
#: Levels that one step climbs, and the nodes below such a step.
LEVELS = 5
BLOCK = RUN**LEVELS

LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")

_PROOF = "array<struct<before: string, after: string>>"


def leaf_digest(*values: Column) -> Column:
    """SHA-256 of values that are each written as ``-`` if null, else as byte count, colon and value."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def folded(digest: Column, proof: Column) -> Column:
    """The root that follows from a leaf's digest and its proof."""
    return F.aggregate(proof, digest, lambda below, step: F.sha2(F.concat(step["before"], below, step["after"]), 256))


def _levels(digests: list[str], size: int) -> list[list[str]]:
    """The levels above a block of a tree that has ``size`` nodes on the block's level, lowest first."""
    levels = [digests]
    while len(levels) <= LEVELS if size > BLOCK else len(levels[-1]) > 1:
        below = levels[-1]
        runs = ("".join(below[i : i + RUN]) for i in range(0, len(below), RUN))
        levels.append([hashlib.sha256(run.encode()).hexdigest() for run in runs])
    return levels


def _climb(nodes: pa.Table) -> pa.Table:
    """The node above a block."""
    nodes = nodes.sort_by("place")
    first = nodes.slice(0, 1).to_pylist()[0]
    top = _levels(nodes["digest"].to_pylist(), first["size"])[-1][0]
    above = {"tree": first["tree"], "place": first["block"], "size": -(-first["size"] // BLOCK), "digest": top}
    return pa.Table.from_pylist([above])


def _descend(nodes: pa.Table, above: pa.Table) -> pa.Table:
    """Add to a block's nodes their proofs: the steps inside the block, then those above it."""
    nodes = nodes.sort_by("place")
    levels = _levels(nodes["digest"].to_pylist(), nodes["size"][0].as_py())
    upper = above["proof"][0].as_py()
    before, after, ends = [], [], [0]
    for place in range(len(nodes)):
        for level in levels[:-1]:
            first = place - place % RUN
            before.append("".join(level[first:place]))
            after.append("".join(level[place + 1 : first + RUN]))
            place //= RUN
        before += [step["before"] for step in upper]
        after += [step["after"] for step in upper]
        ends.append(len(before))
    steps = pa.StructArray.from_arrays([pa.array(before, pa.string()), pa.array(after, pa.string())], ["before", "after"])
    nodes = nodes.append_column("proof", pa.ListArray.from_arrays(pa.array(ends, pa.int32()), steps))
    for name in ("subroot", "root"):
        nodes = nodes.append_column(name, pa.array([above[name][0].as_py()] * len(nodes), pa.string()))
    return nodes


def _prove(nodes: DataFrame, largest: int, prove_roots: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Add proof, subroot and root to nodes (tree, place, size, digest, ...) of trees with up to ``largest`` nodes.

    ``prove_roots`` does so for the trees' roots.
    """
    if largest == 1:
        return prove_roots(nodes)
    nodes = nodes.withColumn("block", F.floor(F.col("place") / BLOCK))
    lowest = nodes.select("tree", "block", "place", "size", "digest")
    tops = stored(
        lowest.groupBy("tree", "block").applyInArrow(_climb, "tree string, place long, size long, digest string"), "tree_nodes"
    )
    # a tree that is complete waits, as its own only block, until the largest one is
    above = _prove(tops, -(-largest // BLOCK), prove_roots).select("tree", F.col("place").alias("block"), "proof", "subroot", "root")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in nodes.schema)
    return (
        nodes.groupBy("tree", "block")
        .cogroup(above.groupBy("tree", "block"))
        .applyInArrow(_descend, f"{schema}, proof {_PROOF}, subroot string, root string")
        .drop("block")
    )


def _placed(nodes: DataFrame, *order: str) -> tuple[DataFrame, int]:
    """Add to each node its place in its tree and the tree's size; also the largest size."""
    ranked = global_rank(nodes, [F.col(c) for c in ("tree", *order)])
    trees = stored(ranked.groupBy("tree").agg(F.min("rank_no").alias("first_rank"), F.count("*").alias("size")), "tree_sizes")
    largest = trees.agg(F.max("size")).first()[0] or 1
    return ranked.join(trees, "tree").withColumn("place", F.col("rank_no") - F.col("first_rank")).drop("rank_no", "first_rank"), largest


def _prove_sources(subroots: DataFrame) -> DataFrame:
    """Proofs of the sources' roots in the tree over all sources."""
    leaves = subroots.select(F.lit("").alias("tree"), F.col("tree").alias("source_tree"), "digest")
    placed, n_sources = _placed(leaves, "source_tree")

    def prove_root(root: DataFrame) -> DataFrame:
        nothing = F.array().cast(_PROOF)
        return root.withColumns({"proof": nothing, "subroot": F.lit(None).cast("string"), "root": F.col("digest")})

    return _prove(placed, n_sources, prove_root).select(
        F.col("source_tree").alias("tree"), F.lit(0).cast("long").alias("place"), "proof", F.col("digest").alias("subroot"), "root"
    )


def prove_leaves(leaves: DataFrame) -> DataFrame:
    """Build the tree over ``leaves`` and give each leaf its proof.

    ``leaves`` has doc_id, source and leaf, the digest; other columns pass through. Within a
    source leaves stand in the order of doc_id, then digest; sources in the order of their UTF-8 bytes,
    null first. Adds ``proof``, the texts that each level puts before and after the digest from below,
    ``subroot``, the root of the source's tree, and ``root``. An empty table gives an empty one.
    """
    ship_package(leaves.sparkSession)
    # names of trees sort as their sources do, with null first
    names = {c: f"leaf_{i}" for i, c in enumerate(leaves.columns)}
    tree = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    own = leaves.select(tree.alias("tree"), *[F.col(f"`{c}`").alias(n) for c, n in names.items()], F.col("leaf").alias("digest"))
    placed, largest = _placed(own, names["doc_id"], "digest")
    proven = _prove(placed, max(largest, 2), _prove_sources)  # one step at least takes the roots back to the leaves
    added = ("proof", "subroot", "root")
    return proven.select(*[F.col(n).alias(c) for c, n in names.items() if c not in added], *added)


def corpus_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Prove every document of the corpus, then check a copy in which half of the texts have lost their line breaks."""
    docs = read_table(spark, folder, "documents").select(*LEAF_COLUMNS)
    *fields, text = (F.col(c) for c in LEAF_COLUMNS)
    tampered = F.crc32(F.col("doc_id").cast("string")) % 2 == 0
    found = F.when(tampered, F.replace(text, F.lit("\n"), F.lit(""))).otherwise(text)
    leaves = docs.select("doc_id", "source", leaf_digest(*fields, text).alias("leaf"), leaf_digest(*fields, found).alias("found"))
    proven = prove_leaves(stored(leaves, "leaves"))
    siblings = F.array_join(F.transform("proof", lambda step: F.concat(step["before"], step["after"])), "")
    return proven.select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        F.sha2(siblings, 256).alias("proof_sha256"),
        folded(F.col("found"), F.col("proof")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
