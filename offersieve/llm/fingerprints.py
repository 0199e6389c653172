"""Document fingerprints from the terms that tell documents apart.

The lexicon keeps the terms found in neither too few nor too many documents. A
document's distinct lexicon terms are sorted and hashed once for each of
several randomised subsets of the lexicon. A subset's hash stays the same as
long as none of its terms comes or goes, so the share of equal hashes tells how
alike two documents are.

The subsets are the same for all texts and come in levels. The first level deals
out the whole lexicon to ``SUBSETS`` subsets, and each further one deals out a
quarter of the terms of the one before. So a long text has small subsets that an
edit leaves alone, a short one has large subsets in which it has terms at all,
and every term counts in at least one hash.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import ship_package, stored
from .tables import read_table, text_slices, texts_of

# Shares of all documents that a lexicon term is found in. The lower one bounds
# the lexicon: it has at most (distinct terms of an average document) / RAREST terms.
RAREST, COMMONEST = 0.0005, 0.2
SUBSETS, LEVELS = 48, 5
_DEPTHS = np.array([2**32 >> 2 * k for k in range(LEVELS - 1, 0, -1)], dtype=np.uint64)

_TERM = re.compile(r"\w+")
_COUNTED_TERMS = 400_000


def term_hashes(text: str) -> np.ndarray:
    """Sorted hashes of the distinct terms of a text, in lower case."""
    terms = set(_TERM.findall(text.lower()))
    hashes = np.fromiter((xxhash.xxh3_64_intdigest(t.encode()) for t in terms), dtype=np.uint64, count=len(terms))
    hashes.sort()
    return hashes


def build_lexicon(docs: DataFrame, rarest: float = RAREST, commonest: float = COMMONEST) -> np.ndarray:
    """Sorted hashes of the terms whose share of documents lies within the band."""
    ship_package(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()

        def rows() -> pa.RecordBatch:
            hashes = np.fromiter((xxhash.xxh3_64_intdigest(t.encode()) for t in found), dtype=np.uint64, count=len(found))
            docs = np.fromiter(found.values(), dtype=np.int64, count=len(found))
            order = np.argsort(hashes)  # neighbours then share their first bytes, which compresses better
            return pa.RecordBatch.from_arrays([pa.array(hashes[order].view(np.int64)), pa.array(docs[order])], ["term", "docs"])

        for _, texts in text_slices(batches):
            for text in texts:
                found.update(set(_TERM.findall(text.lower())))
            if len(found) > _COUNTED_TERMS:
                yield rows()
                found.clear()
        yield rows()

    texts = texts_of(docs)
    total = texts.count()
    kept = (
        texts.mapInArrow(count, "term long, docs long")
        .groupBy("term")
        .agg(F.sum("docs").alias("docs"))
        .where(F.col("docs").between(max(2, rarest * total), commonest * total))
        .select("term")
        .toPandas()
    )
    return np.sort(kept["term"].to_numpy(dtype=np.int64).view(np.uint64))


def fingerprint(hashes: np.ndarray, lexicon: np.ndarray) -> str:
    """One byte for the terms in each subset, 0 for none, level by level in base 64; then a hash of all terms.

    A text without lexicon terms is told by all its terms, and its fingerprint starts with ``all:``.
    """
    at = np.minimum(np.searchsorted(lexicon, hashes), max(0, len(lexicon) - 1))
    terms = hashes[lexicon[at] == hashes] if len(lexicon) else hashes[:0]
    name = "" if len(terms) else "all:"
    terms = terms if len(terms) else hashes
    mixed = terms * np.uint64(0xD6E8FEB86659FD93)
    mixed ^= mixed >> np.uint64(32)
    subset = (mixed >> np.uint64(40)).astype(np.int64) % SUBSETS
    deepest = LEVELS - 1 - np.searchsorted(_DEPTHS, mixed & np.uint64(0xFFFFFFFF), side="right")
    sums = np.zeros((LEVELS, SUBSETS), dtype=np.uint64)
    np.add.at(sums, (deepest, subset), (terms * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1))
    # a term of a level is in all levels before it too
    sums = np.cumsum(sums[::-1], axis=0, dtype=np.uint64)[::-1]
    digests = 1 + (sums * np.uint64(0xC2B2AE3D27D4EB4F) >> np.uint64(40)) % np.uint64(255)
    packed = base64.b64encode(np.where(sums > 0, digests, 0).astype(np.uint8).tobytes()).decode()
    return f"{name}{packed}:{xxhash.xxh3_64_hexdigest(terms.tobytes())}"


def likeness(one: str, other: str) -> float:
    """The share of equal hashes, from 0 to 1, among the subsets that either text has terms in.

    It is taken from the smallest subsets of which at least half are in use, and
    the next smaller ones: larger ones differ after any edit. The hash of all terms counts as one more.
    """
    if one == other:
        return 1.0
    if one.startswith("all:") != other.startswith("all:"):
        return 0.0
    a, b = (
        np.frombuffer(base64.b64decode(x.removeprefix("all:").split(":")[0]), dtype=np.uint8).reshape(LEVELS, SUBSETS)
        for x in (one, other)
    )
    used = (a > 0) | (b > 0)
    level = max(0, int((2 * used.sum(axis=1) >= SUBSETS).sum()) - 1)
    a, b, used = (x[level : level + 2] for x in (a, b, used))
    return float(((a == b) & used).sum() / (used.sum() + 1))  # the hash of all terms differs


def edited_text(text: str, following: str) -> str:
    """``text`` with its second half, rounded down, replaced by as much of the start of ``following``."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


_KINDS = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
_NAMES = [x.split()[0] for x in _KINDS.split(", ")]
_TYPES = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]


def _compare(doc_id: int, text: str, own: str, following: str, other: str, lexicon: np.ndarray) -> tuple:
    edited = edited_text(text, following)
    changed = fingerprint(term_hashes(edited), lexicon)
    digest = hashlib.sha256(edited.encode()).hexdigest()
    return doc_id, len(text), digest, own, changed, likeness(own, changed), likeness(own, other)


def compare_with_next(docs: DataFrame, lexicon: np.ndarray) -> DataFrame:
    """Fingerprint every text, and compare it with an edited text and with the next document.

    The next document is that of the next larger doc_id, after the last the
    first; the edited text is that of ``edited_text``. Null texts are empty.
    Texts are dealt out by ranges of doc_id, so neighbours meet in one task;
    only the first and last text of each task are matched afterwards.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(lexicon)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = shared.value
        held = None
        for ids, texts in text_slices(batches):
            rows = []
            for doc_id, text in zip(ids, texts):
                own = fingerprint(term_hashes(text), terms)
                if held is None:
                    rows.append((doc_id, *[None] * 6, text, None))
                else:
                    rows.append((*_compare(*held, text, own, terms), None, None))
                held = doc_id, text, own
            yield batch_of(rows)
        if held is not None:
            yield batch_of([(held[0], *[None] * 6, None, held[1])])

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows) if rows else [[]] * 9
        return pa.RecordBatch.from_arrays(
            [pa.array(x, k) for x, k in zip(columns, [*_TYPES, pa.string(), pa.string()])], [*_NAMES, "first", "last"]
        )

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, following in zip(*(c.to_pylist() for c in batch.columns)):
                own, other = (fingerprint(term_hashes(t), shared.value) for t in (text, following))
                rows.append(_compare(doc_id, text, own, following, other, shared.value))
            yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*rows), _TYPES)], _NAMES)

    compared = stored(
        texts_of(docs)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(scan, f"{_KINDS}, first string, last string"),
        "fingerprints",
        compression="zstd",
    )
    # two rows for each task: the window over them stays small
    edges = compared.where("first IS NOT NULL OR last IS NOT NULL").select("doc_id", "first", "last")
    in_order = Window.orderBy("doc_id", F.col("first").isNull())
    start = edges.where("first IS NOT NULL").agg(F.min_by("first", "doc_id").alias("start"))
    pending = (
        edges.withColumn("following", F.lead("first").over(in_order))
        .where("last IS NOT NULL")
        .crossJoin(start)  # one row
        .select("doc_id", "last", F.coalesce("following", "start").alias("following"))
    )
    return compared.where("first IS NULL AND last IS NULL").drop("first", "last").unionByName(
        pending.mapInArrow(finish, _KINDS)
    )


def corpus_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents, each compared with an edited copy and with its successor."""
    docs = read_table(spark, folder, "documents")
    return compare_with_next(docs, build_lexicon(docs))
