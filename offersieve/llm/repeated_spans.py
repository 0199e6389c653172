"""Removal of byte spans that occur elsewhere in the corpus, found by a suffix order built column by column.

A window is a string of ``SPAN`` bytes. Its anchor is the stretch of ``ANCHOR`` bytes in it with the smallest
hash, so equal windows have equal anchors at equal places. Neighbouring windows with one
anchor form a piece, and only pieces whose anchor occurs elsewhere are looked at. Pieces that are equal as a whole are
repeated. Where pieces with one anchor differ, they are aligned at the anchor and become the documents of
a collection whose suffixes are sorted by column-wise construction: from the last column to the
first, each round inserts one symbol of every piece in front of its suffix. The symbols in the
order of the suffixes, the column's part of the Burrows-Wheeler transform, give the new
order by a stable sort, and the common prefixes of neighbours follow from the earlier ones. A window
is repeated if the common prefix with a neighbour covers it.

Aligned suffixes need comparing only with those of their own column, so a round takes time in
proportion to the pieces, not to all symbols inserted before.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import Workspace, ship_package
from .tables import read_table, text_slices, texts_of

SPAN = 200
ANCHOR = 32
#: Windows that can share an anchor.
REACH = SPAN - ANCHOR + 1

# Pieces sorted together; of an anchor with more different pieces, single windows are compared.
COLLECTION = 20_000

# Bytes hashed at a time, few enough for a processor's cache.
_SLICE = 200_000
# UTF-8 never has this byte.
_ABSENT = 0xFF

_SYMBOLS = np.random.default_rng(7).integers(0, 2**63, 256, dtype=np.uint64)
_PIECES = "doc_id long, start long, windows int, lead int, anchor long, digest long"


# -- pieces ------------------------------------------------------------------
def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The hash of two stretches in a row from the hash of each."""
    mixed = (left * np.uint64(0x9E3779B97F4A7C15) + right) * np.uint64(0xD6E8FEB86659FD93)
    return mixed ^ (mixed >> np.uint64(32))


def _stretches(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the ``ANCHOR`` and of the 128 bytes that start at each place."""
    hashes, size = _SYMBOLS[data], 1
    while size < 128:
        if size == ANCHOR:
            anchors = hashes
        hashes, size = _joined(hashes[:-size], hashes[size:]), 2 * size
    return anchors, hashes


def _anchor_places(anchors: np.ndarray) -> np.ndarray:
    """Per window the place of its anchor, the leftmost of equal ones."""
    low = np.uint64(0xFFFFFFFF)
    keys, size = (anchors & ~low) | np.arange(len(anchors), dtype=np.uint64), 1
    while 2 * size <= REACH:
        keys, size = np.minimum(keys[:-size], keys[size:]), 2 * size
    return (np.minimum(keys[: len(anchors) - REACH + 1], keys[REACH - size :]) & low).astype(np.int64)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pieces of every text; texts shorter than a window have none."""
    for ids, texts in text_slices(batches, _SLICE):
        texts = [text.encode() for text in texts]
        data = np.frombuffer(b"".join(texts), np.uint8)
        if len(data) < SPAN:
            continue
        sizes = np.array([len(text) for text in texts])
        document = np.repeat(np.arange(len(texts)), sizes)
        anchors, long_stretches = _stretches(data)
        places = _anchor_places(anchors)
        whole = document[: len(places)] == document[SPAN - 1 :]
        # a piece starts where the anchor changes, and ends there or where windows would cross documents
        change = np.append(True, (places[1:] != places[:-1]) | (whole[1:] != whole[:-1]) | (document[1 : len(places)] != document[: len(places) - 1]))
        starts = np.flatnonzero(change)
        windows = np.diff(np.append(starts, len(places)))
        starts, windows = starts[whole[starts]], windows[whole[starts]]
        anchor, end = places[starts], starts + windows + SPAN - 1
        lead = anchor - starts
        middle = (starts + end - 128) // 2
        digest = _joined(_joined(long_stretches[starts], long_stretches[middle]), long_stretches[end - 128])
        digest = _joined(digest, (windows * 256 + lead).astype(np.uint64))
        first = np.cumsum(sizes) - sizes
        columns = [
            np.array(ids)[document[starts]], starts - first[document[starts]], windows.astype(np.int32),
            lead.astype(np.int32), anchors[anchor].view(np.int64), digest.view(np.int64),
        ]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["doc_id", "start", "windows", "lead", "anchor", "digest"])


def _piece_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of pieces, from (doc_id, text, pieces)."""
    for batch in batches:
        rows = []
        for doc_id, text, pieces in zip(*(column.to_pylist() for column in batch.columns)):
            data = text.encode()
            rows += [{"doc_id": doc_id, **p, "bytes": data[p["start"] : p["start"] + p["windows"] + SPAN - 1]} for p in pieces]
        yield pa.RecordBatch.from_pylist(rows, _PIECE_TEXTS)


_PIECE_TEXTS = pa.schema(
    [("doc_id", pa.int64()), ("start", pa.int64()), ("windows", pa.int32()), ("lead", pa.int32()), ("anchor", pa.int64()), ("variants", pa.int64()), ("bytes", pa.binary())]
)


# -- suffix order ------------------------------------------------------------
def _least_between(common: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The least value of ``common`` in each range from ``first`` to ``last``, both included."""
    levels = [common]
    while 2 ** len(levels) <= len(common):
        half = 2 ** (len(levels) - 1)
        levels.append(np.minimum(levels[-1], np.append(levels[-1][half:], np.full(half, 255, np.uint8))))
    level = np.frexp(last - first + 1)[1] - 1
    table = np.concatenate(levels)
    return np.minimum(table[level * len(common) + first], table[level * len(common) + last + 1 - 2**level])


def repeated_windows(columns: np.ndarray) -> np.ndarray:
    """Where a window of one piece equals that of another, by (column, piece).

    ``columns`` holds the aligned pieces' bytes by (column, piece), ``_ABSENT`` outside of a piece.
    """
    n = columns.shape[1]
    found = np.zeros(columns.shape, bool)
    order, common = np.arange(n), np.zeros(n, np.uint8)  # pieces by suffix; common prefix with the one before
    for column in reversed(range(len(columns))):
        transform = columns[column][order]
        moved = np.argsort(transform, kind="stable")
        symbols = transform[moved]
        same = np.flatnonzero(symbols[1:] == symbols[:-1]) + 1
        least = _least_between(common, moved[same - 1] + 1, moved[same])
        common = np.zeros(n, np.uint8)
        common[same] = np.minimum(least, SPAN - 1) + 1
        order = order[moved]
        covered = np.flatnonzero(common >= SPAN)
        found[column, order[covered]] = found[column, order[covered - 1]] = True
    return found


def _compare(pieces: pa.Table) -> pa.Table:
    """The runs of repeated windows in a collection of pieces, as (doc_id, start, windows)."""
    lead, windows = (pieces[c].to_numpy().astype(np.int64) for c in ("lead", "windows"))
    columns = np.full((REACH - 1 + SPAN, len(pieces)), _ABSENT, np.uint8)
    texts = pieces["bytes"].to_pylist()
    sizes = windows + SPAN - 1
    piece = np.repeat(np.arange(len(pieces)), sizes)
    within = np.arange(len(piece)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    left = REACH - 1 - lead
    columns[left[piece] + within, piece] = np.frombuffer(b"".join(texts), np.uint8)
    found = repeated_windows(columns)
    place = np.arange(len(columns))[:, None]
    found &= (place >= left) & (place < left + windows)
    edges = np.diff(np.vstack([np.zeros((1, len(pieces)), np.int8), found.astype(np.int8), np.zeros((1, len(pieces)), np.int8)]).T)
    (piece, start), (_, end) = np.nonzero(edges == 1), np.nonzero(edges == -1)
    runs = [pieces["doc_id"].to_numpy()[piece], pieces["start"].to_numpy()[piece] + start - left[piece], (end - start).astype(np.int32)]
    return pa.table([pa.array(r) for r in runs], ["doc_id", "start", "windows"])


def _single_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every window of the pieces with its digest, as pieces of one window."""
    for batch in batches:
        for row in batch.to_pylist():
            _, stretches = _stretches(np.frombuffer(row["bytes"], np.uint8))
            at = np.arange(row["windows"])
            digest = _joined(stretches[at], stretches[at + SPAN - 128]).view(np.int64)
            n = len(at)
            columns = [np.full(n, row["doc_id"]), row["start"] + at, np.ones(n, np.int32), row["lead"] - at.astype(np.int32), np.full(n, row["anchor"]), digest]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["doc_id", "start", "windows", "lead", "anchor", "digest"])


def repeated_runs(docs: DataFrame, collection: int = COLLECTION) -> DataFrame:
    """All windows that occur elsewhere, as runs (doc_id, start, windows) of neighbouring ones."""
    spark = docs.sparkSession
    ship_package(spark)
    tables = Workspace(spark, "repeated_spans")
    pieces = tables.keep(docs.mapInArrow(_cut, _PIECES), "pieces")
    # what joins with a very frequent anchor is written first, so that Spark can split the join
    shared = tables.keep(pieces.groupBy("anchor").count().where("count > 1").select("anchor"), "shared_anchors")
    pieces = tables.keep(pieces.join(shared, "anchor", "left_semi"), "shared_pieces")
    tables.drop("pieces")

    place = F.struct("doc_id", "start", "windows", "lead")
    kinds = pieces.groupBy("anchor", "digest").agg(F.count("*").alias("copies"), F.min(place).alias("one"))
    kinds = tables.keep(kinds, "kinds")
    equal = pieces.join(kinds.where("copies > 1").select("anchor", "digest"), ["anchor", "digest"], "left_semi")
    runs = tables.keep(equal.select("doc_id", "start", "windows"), "equal_pieces")

    # of equal pieces one stands for all when pieces that differ are compared
    variants = tables.keep(kinds.groupBy("anchor").agg(F.count("*").alias("variants")).where("variants > 1"), "variants")
    differing = kinds.join(variants, "anchor").groupBy("one.doc_id").agg(
        F.collect_list(F.struct("one.start", "one.windows", "one.lead", "anchor", "variants")).alias("pieces")
    )
    texts = docs.join(differing, "doc_id").select("doc_id", "text", "pieces").mapInArrow(
        _piece_texts, "doc_id long, start long, windows int, lead int, anchor long, variants long, bytes binary"
    )
    texts = tables.keep(texts, "piece_texts")
    fitting = texts.where(F.col("variants") <= collection)
    collections = fitting.count() // collection + 1
    partly = fitting.groupBy(F.pmod("anchor", F.lit(collections)).alias("collection")).applyInArrow(
        _compare, "doc_id long, start long, windows int"
    )
    runs = runs.unionByName(tables.keep(partly, "partly_equal_pieces"))
    many = texts.where(F.col("variants") > collection)
    if not many.isEmpty():
        single = tables.keep(many.mapInArrow(_single_windows, _PIECES), "windows")
        shared = tables.keep(single.groupBy("anchor", "digest").count().where("count > 1"), "shared_windows")
        runs = runs.unionByName(single.join(shared, ["anchor", "digest"], "left_semi").select("doc_id", "start", "windows"))
    return runs


# -- removal -----------------------------------------------------------------
def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept, counts = [], []
        for text, runs in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
            data = text.encode()
            parts, end, n_spans = [], 0, 0
            for run in sorted(runs or [], key=lambda run: run["start"]):
                if run["start"] > end or not n_spans:
                    parts.append(data[end : run["start"]])
                    n_spans += 1
                end = max(end, run["start"] + run["windows"] + SPAN - 1)
            kept.append(b"".join([*parts, data[end:]]))
            counts.append((len(data), len(data) - len(kept[-1]), n_spans))
        n_bytes, n_removed, n_spans = np.array(counts, np.int64).reshape(-1, 3).T
        columns = [batch.column(0), pa.array(kept, pa.binary()), *map(pa.array, (n_bytes, n_removed, n_spans))]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])


def remove_repeated_spans(docs: DataFrame, collection: int = COLLECTION) -> DataFrame:
    """Remove every byte covered by a string of ``SPAN`` bytes that also starts anywhere else, in any document.

    Returns (doc_id, kept, n_bytes, n_removed, n_spans); ``kept`` is binary, since a span may end inside a
    character. All occurrences go, the first one too. A null text is an empty one; texts shorter than
    ``SPAN`` bytes stay. Other columns are left out. Rows that share a doc_id must have the same text.
    """
    docs = texts_of(docs)
    runs = repeated_runs(docs, collection).groupBy("doc_id").agg(F.collect_list(F.struct("start", "windows")).alias("runs"))
    return docs.join(runs, "doc_id", "left").select("doc_id", "text", "runs").mapInArrow(
        _remove, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long"
    )


def corpus_repeated_spans(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without their repeated spans, with a digest of what stays."""
    kept = remove_repeated_spans(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
