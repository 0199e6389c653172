"""Exact Jaccard similarity join of documents on word shingles, by shared prefix shingles.

Two sets of similarity 0.8 or more share a shingle among the first fifth of
each, in any order that both follow. The order puts shingles of frequent cells
last, by counts over all documents in a table of fixed size, so that common
passages rarely make candidates.

1. Documents with equal sets become one class; one of them stands for all.
2. Documents that share a prefix shingle form a bucket. Its members are first
   compared along a chain and with a central one, which joins groups of near
   copies without comparing all their pairs.
3. Members of one bucket that are still apart, and near enough in size, are
   compared in full. No pair that could link two groups is left out.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.components import connected_components
from ..session import Workspace, ship_package, stored
from .tables import read_table, text_slices, texts_of

WORDS = 5
SIMILARITY = 0.8

# Cells of the frequency table: 2 ** CELL_BITS numbers, whatever the corpus size.
CELL_BITS = 18
# A shingle of a frequent cell is dealt to one part for so many documents.
PART_DOCS = 2_000

_WEIGHTS = np.array([(0x9E3779B97F4A7C15 * (2 * i + 1) ** 3) % 2**64 | 1 for i in range(64)], dtype=np.uint64)


def shingles(text: str, words: int = WORDS) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's runs of ``words`` words.

    Words are parted by ASCII white space and A-Z are lower-cased. A shorter text
    is one shingle, a text without words has none.
    """
    parts = text.encode().lower().split()
    if not parts:
        return np.empty(0, dtype=np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, parts), dtype=np.uint64, count=len(parts))
    size = min(words, len(parts))
    sums = np.full(len(parts) - size + 1, size, dtype=np.uint64)
    for i in range(size):
        sums += hashes[i : len(parts) - size + 1 + i] * _WEIGHTS[i]
    sums ^= sums >> np.uint64(32)
    sums *= np.uint64(0xD6E8FEB86659FD93)
    sums ^= sums >> np.uint64(29)
    return np.unique(sums)


def _cells(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - CELL_BITS)).astype(np.int64)


def _prefix(hashes: np.ndarray, order: np.ndarray, percent: int) -> np.ndarray:
    """The rarest shingles that a set of enough similarity must share one of."""
    size = len(hashes) - -(-len(hashes) * percent // 100) + 1
    # hashes are sorted, so a stable sort by frequency breaks ties by hash
    return hashes[np.argsort(order[_cells(hashes)], kind="stable")[:size]]


def _set_facts(texts: DataFrame, words: int) -> DataFrame:
    """One pass: per document the size and digest of its set; per task the documents in each cell."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2**CELL_BITS, dtype=np.int64)
        names = ["doc_id", "n", "digest", "cell", "docs"]
        for ids, texts in text_slices(batches):
            sets = [shingles(text, words) for text in texts]
            for hashes in sets:
                np.add.at(counts, _cells(hashes), 1)
            columns = [ids, [len(x) for x in sets], [xxhash.xxh3_128_digest(x.tobytes()) for x in sets]]
            kinds = [pa.int64(), pa.int64(), pa.binary()]
            blank = [pa.nulls(len(ids), pa.int32()), pa.nulls(len(ids), pa.int64())]
            yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(columns, kinds)] + blank, names)
        cells = np.flatnonzero(counts)
        blank = [pa.nulls(len(cells), k) for k in (pa.int64(), pa.int64(), pa.binary())]
        yield pa.RecordBatch.from_arrays(blank + [pa.array(cells, pa.int32()), pa.array(counts[cells])], names)

    return texts.mapInArrow(scan, "doc_id long, n long, digest binary, cell int, docs long")


def _filtered(pairs: DataFrame, sets: DataFrame, percent: int, words: int | None = None) -> DataFrame:
    """The pairs (a, b) whose ``sets`` (doc_id, n, hashes) share enough.

    ``hashes`` are prefixes, of which the least overlap is what the sizes ask for, less
    what may lie behind the prefixes. With ``words`` they are whole texts, cut into shingles here: a text
    takes less room on its way than the hashes of its shingles.
    """

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for a, b, n_x, n_y in zip(batch[2], batch[3], batch[4].to_pylist(), batch[5].to_pylist()):
                x, y = (shingles(v.as_py(), words) if words else v.values.to_numpy() for v in (a, b))
                least = -(-(n_x + n_y) * percent // (100 + percent))
                least = max(1, least - max(n_x - len(x), n_y - len(y)))  # less only where prefixes are compared
                both = np.sort(np.concatenate([x, y]))
                keep.append(np.count_nonzero(both[1:] == both[:-1]) >= least)
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    for side in ("a", "b"):
        named = sets.select(F.col("doc_id").alias(side), F.col("hashes").alias(f"set_{side}"), F.col("n").alias(f"n_{side}"))
        pairs = pairs.join(named, side)
    return pairs.select("a", "b", "set_a", "set_b", "n_a", "n_b").mapInArrow(verify, "a long, b long")


def _may_link(n_a: str, at_a: str, n_b: str, at_b: str, percent: int) -> Column:
    """Whether two sets can be similar enough if a shingle at these places is the first they share.

    What follows it in the shorter rest must fill the overlap that the sizes ask for.
    """
    most = F.least(F.col(n_a) - F.col(at_a), F.col(n_b) - F.col(at_b))
    return most * (100 + percent) >= (F.col(n_a) + F.col(n_b)) * percent


def _pairs_apart(buckets: DataFrame, labels: DataFrame, percent: int) -> DataFrame:
    """Bucket mates of different components that may be similar.

    Per bucket, the members outside its largest component meet all others.
    """
    placed = buckets.join(labels, buckets["doc_id"] == labels["node"], "left").select(
        "token", "doc_id", "n", "at", F.coalesce("component", "doc_id").alias("component")
    )
    groups = placed.groupBy("token", "component").agg(F.count("*").alias("size"))
    apart = (
        groups.groupBy("token")
        .agg(F.count("*").alias("groups"), F.max_by("component", "size").alias("largest"))
        .where("groups > 1")
    )
    members = stored(placed.join(apart.select("token", "largest"), "token"), "bucket_members")
    few = members.where("component != largest").select(
        "token", F.col("doc_id").alias("a"), F.col("n").alias("n_a"), F.col("at").alias("at_a"), F.col("component").alias("c_a")
    )
    rest = members.select(
        "token",
        F.col("doc_id").alias("b"),
        F.col("n").alias("n_b"),
        F.col("at").alias("at_b"),
        F.col("component").alias("c_b"),
        (F.col("component") == F.col("largest")).alias("large"),
    )
    return (
        few.join(rest, "token")
        .where((F.col("c_a") != F.col("c_b")) & (F.col("large") | (F.col("a") < F.col("b"))))
        .where(_may_link("n_a", "at_a", "n_b", "at_b", percent))
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
    )


def near_duplicate_groups(docs: DataFrame, words: int = WORDS, similarity: float = SIMILARITY) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every document.

    Documents link when their shingle sets have at least ``similarity`` (in whole
    percent) in common; component_id is the smallest doc_id reachable by links.
    A document without words links with nothing. Equal texts always link. Each
    input row gives a row; rows that share a doc_id count as one document.
    """
    spark = docs.sparkSession
    ship_package(spark)
    percent = round(100 * similarity)
    texts = texts_of(docs)
    facts = stored(_set_facts(texts, words), "shingle_sets")
    all_sets = facts.where("doc_id IS NOT NULL").select("doc_id", "n", "digest")
    classes = all_sets.where("n > 0").groupBy("digest").agg(F.min("doc_id").alias("first_id"))

    counts = facts.where("cell IS NOT NULL").groupBy("cell").agg(F.sum("docs").alias("docs")).toPandas()
    docs_in_cell = np.zeros(2**CELL_BITS, dtype=np.int64)  # at most one row per cell reaches the driver
    docs_in_cell[counts["cell"].to_numpy(dtype=np.int64)] = counts["docs"].to_numpy(dtype=np.int64)
    # rare shingles fill all cells about alike; what stands out from that comes from frequent ones
    mean = docs_in_cell.mean()
    frequent = np.maximum(0, docs_in_cell - mean)
    order = np.log2(1 + frequent / (4 + 4 * np.sqrt(mean))).astype(np.int8)
    shared = spark.sparkContext.broadcast((order, np.ceil(frequent / PART_DOCS).astype(np.int32)))

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        order, parts = shared.value
        for ids, texts in text_slices(batches):
            rows = []
            for doc_id, text in zip(ids, texts):
                hashes = shingles(text, words)
                if len(hashes):
                    prefix = _prefix(hashes, order, percent)
                    many = parts[_cells(prefix)]
                    dealt = np.where(many > 1, 1 + doc_id % np.maximum(1, many), 0)
                    rows.append((doc_id, len(hashes), prefix.view(np.int64), dealt))
            kinds = [pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64())]
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, k) for x, k in zip(zip(*rows) if rows else [[]] * 4, kinds)],
                ["doc_id", "n", "tokens", "parts"],
            )

    one_each = classes.select(F.col("first_id").alias("doc_id"))
    heads_of_sets = stored(
        texts.mapInArrow(prefixes, "doc_id long, n long, tokens array<long>, parts array<long>").join(
            one_each, "doc_id", "left_semi"
        ),
        "prefixes",
    )
    rows = (
        heads_of_sets
        .select("doc_id", "n", F.posexplode(F.arrays_zip("tokens", "parts")).alias("at", "t"))
        .select("doc_id", "n", "at", F.col("t.tokens").alias("token"), F.col("t.parts").alias("part"))
    )
    mate = F.struct("doc_id", "n", "at")
    by_size = Window.partitionBy("token", "part").orderBy("n", "doc_id")
    # rare shingles come first, so who holds a shared one earliest has the fewest of its own: the others' common origin
    whole = by_size.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    buckets = stored(
        rows.select(
            "*",
            F.lag(mate).over(by_size).alias("before"),
            F.lead("doc_id").over(by_size).alias("after"),
            F.min(F.struct("at", "n", "doc_id")).over(whole).alias("central"),
        ).where("before IS NOT NULL OR after IS NOT NULL OR part > 0"),
        "buckets",
    )
    # the parts of one frequent shingle meet through their central members
    heads = buckets.where("before IS NULL AND part > 0").select("token", "part", "central.*")
    links = (
        buckets.where("before IS NOT NULL")
        .select("doc_id", "n", "at", F.explode(F.array("before", F.struct("central.doc_id", "central.n", "central.at"))).alias("mate"))
        .unionByName(
            heads.select("doc_id", "n", "at", F.lag(mate).over(Window.partitionBy("token").orderBy("part")).alias("mate"))
        )
        .where((F.col("doc_id") != F.col("mate.doc_id")) & _may_link("n", "at", "mate.n", "mate.at", percent))
    )
    first_pairs = stored(
        links.select(F.least("doc_id", "mate.doc_id").alias("a"), F.greatest("doc_id", "mate.doc_id").alias("b")).distinct(),
        "candidates",
    )

    tables = Workspace(spark, "compared_texts")

    def similar(pairs: DataFrame, step: str) -> DataFrame:
        likely = stored(_filtered(pairs, heads_of_sets.withColumnRenamed("tokens", "hashes"), percent), "candidates")
        paired = likely.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
        sizes = heads_of_sets.select("doc_id", "n").join(paired, "doc_id")
        sets = tables.keep(texts.join(sizes, "doc_id").select("doc_id", "n", F.col("text").alias("hashes")), step)
        links = stored(_filtered(likely, sets, percent, words).distinct(), "links")
        tables.drop(step)
        return links

    edges = similar(first_pairs, "first")
    labels = stored(connected_components(edges, "a", "b"), "components")
    apart = stored(_pairs_apart(buckets, labels, percent).join(first_pairs, ["a", "b"], "left_anti"), "candidates")
    late = similar(apart, "late")
    if not late.isEmpty():
        labels = stored(connected_components(edges.union(late), "a", "b"), "components")

    # written first, so that Spark can split the join where very many documents have equal sets
    joined = stored(
        classes.join(labels, classes["first_id"] == labels["node"], "left").select(
            "digest", F.coalesce("component", "first_id").alias("component_id")
        ),
        "classes",
    )
    return all_sets.join(joined, "digest", "left").select(
        "doc_id",
        F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
    )


def corpus_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicate_groups(read_table(spark, folder, "documents"))
