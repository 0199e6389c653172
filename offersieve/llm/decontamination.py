"""Benchmark passages in training documents, found by winnowing.

Of every ``SPAN - GRAM + 1`` consecutive runs of ``GRAM`` words, the one of the
smallest hash is a fingerprint. Equal spans of ``SPAN`` words choose the same
run, so every shared span of that length shares a fingerprint. Documents keep
only fingerprints that a bit table of the benchmark's fingerprints lets through;
a join confirms them. A confirmed fingerprint is extended: the spans that cover
it are looked up among the benchmark's spans. Items shorter than a span are one
fingerprint and one span themselves.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ship_package, stored
from .near_duplicates import _WEIGHTS
from .tables import read_table, text_slices, texts_of

SPAN = 10
GRAM = 5
# The bit table has 2 ** TABLE_BITS bits (2 MB), whatever the benchmark's size.
TABLE_BITS = 24

_APART = re.compile(rb"[\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def word_hashes(text: str) -> np.ndarray:
    """A hash for each word: a run of digits, letters a-z (A-Z lower-cased) and non-ASCII characters."""
    words = [w for w in _APART.split(text.encode().lower()) if w]
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))


def run_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` words, by its first word."""
    count = max(0, len(words) - size + 1)
    sums = np.full(count, size, dtype=np.uint64)
    for i in range(size if count else 0):
        sums += words[i : i + count] * _WEIGHTS[i]
    sums ^= sums >> np.uint64(32)
    sums *= np.uint64(0xD6E8FEB86659FD93)
    return sums ^ (sums >> np.uint64(29))


def winnow(hashes: np.ndarray, window: int) -> np.ndarray:
    """Positions of the smallest hash of each ``window`` consecutive ones."""
    if len(hashes) < window:
        return np.empty(0, dtype=np.int64)
    views = np.lib.stride_tricks.sliding_window_view(hashes, window)
    return np.unique(np.argmin(views, axis=1) + np.arange(len(views)))


def _slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - TABLE_BITS)).astype(np.int64)


def benchmark_spans(items: DataFrame, span: int = SPAN, gram: int = GRAM) -> DataFrame:
    """(item_id, size, hash, fingerprint) for each span of the benchmark texts.

    ``fingerprint`` tells the rows that are fingerprints from those that are spans.
    """
    ship_package(items.sparkSession)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in text_slices(batches):
            rows = []
            for item, text in zip(ids, texts):
                words = word_hashes(text)
                size = min(span, len(words))
                if size:
                    runs = run_hashes(words, gram if size == span else size)
                    prints = runs[winnow(runs, span - gram + 1)] if size == span else runs
                    rows += [(item, size, h, True) for h in np.unique(prints).view(np.int64).tolist()]
                    rows += [(item, size, h, False) for h in np.unique(run_hashes(words, size)).view(np.int64).tolist()]
            kinds = [pa.string(), pa.int32(), pa.int64(), pa.bool_()]
            columns = list(zip(*rows)) or [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, k) for x, k in zip(columns, kinds)], ["item_id", "size", "hash", "fingerprint"]
            )

    texts = items.select(F.col("item_id").cast("string").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(scan, "item_id string, size int, hash long, fingerprint boolean")


def contamination(docs: DataFrame, items: DataFrame, span: int = SPAN, gram: int = GRAM) -> DataFrame:
    """Per document, the words that lie inside spans of benchmark items, and the items found.

    doc_id, n_words, n_hit, item_ids (sorted strings). A null text has no words.
    Items without words are found nowhere, repeated items count once per item_id.
    Each input row gives a row; doc_id is taken to be unique.
    """
    spark = docs.sparkSession
    ship_package(spark)
    spans = stored(benchmark_spans(items, span, gram), "benchmark_spans")
    prints = spans.where("fingerprint")
    # one row per 64 bits of the table reaches the driver, at most 2 ** (TABLE_BITS - 6)
    slot = F.shiftrightunsigned("hash", 64 - TABLE_BITS)
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), slot.bitwiseAND(F.lit(63)).cast("int"))
    bits = prints.select(F.shiftright(slot, 6).alias("row"), bit.alias("bit"))
    packed = bits.groupBy("row").agg(F.bit_or("bit").alias("bits")).toPandas()
    table = np.zeros(2 ** (TABLE_BITS - 6), dtype=np.int64)
    table[packed["row"].to_numpy(dtype=np.int64)] = packed["bits"].to_numpy(dtype=np.int64)
    short = sorted(r["size"] for r in prints.where(F.col("size") < span).select("size").distinct().collect())
    shared = spark.sparkContext.broadcast(np.unpackbits(table.view(np.uint8), bitorder="little").view(bool))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for ids, texts in text_slices(batches):
            counts, found = [], []
            for text in texts:
                words = word_hashes(text)
                counts.append(len(words))
                runs = run_hashes(words, gram)
                at = np.flatnonzero(known[_slots(runs)])
                hits = []
                if len(at):
                    at = at[np.isin(at, winnow(runs, span - gram + 1))]
                    whole = run_hashes(words, span)
                    for i in at.tolist():
                        first = max(0, i - span + gram)
                        near = whole[first : i + 1].view(np.int64).tolist()
                        hits.append({"size": span, "print": int(runs[i].view(np.int64)), "first": first, "spans": near})
                for size in short:
                    runs = run_hashes(words, size)
                    for i in np.flatnonzero(known[_slots(runs)]).tolist():
                        h = int(runs[i].view(np.int64))
                        hits.append({"size": size, "print": h, "first": i, "spans": [h]})
                found.append(hits)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(counts, pa.int64()), pa.array(found, hit_type)],
                ["doc_id", "n_words", "hits"],
            )

    hit_type = pa.list_(
        pa.struct([("size", pa.int32()), ("print", pa.int64()), ("first", pa.int64()), ("spans", pa.list_(pa.int64()))])
    )
    scanned = stored(
        texts_of(docs).mapInArrow(
            scan, "doc_id long, n_words long, hits array<struct<size:int, print:long, first:long, spans:array<long>>>"
        ),
        "winnowed",
    )
    confirmed = (
        scanned.select("doc_id", F.explode("hits").alias("h"))
        .select("doc_id", "h.*")
        .join(
            prints.select("size", F.col("hash").alias("print")).distinct(), ["size", "print"], "left_semi"
        )
    )
    places = (
        confirmed.select("doc_id", "size", "first", F.posexplode("spans").alias("i", "hash"))
        .select("doc_id", "size", "hash", (F.col("first") + F.col("i")).alias("at"))
        .distinct()
    )
    matches = stored(
        places.join(spans.where("NOT fingerprint").groupBy("size", "hash").agg(F.collect_set("item_id").alias("items")), ["size", "hash"]),
        "matches",
    )
    # covered words: each place adds the part that reaches past all places before it
    reach = F.expr("aggregate(array_sort(places), struct(0L AS n, 0L AS upto), (s, p) -> "
                   "struct(s.n + greatest(0L, p.at + p.size - greatest(s.upto, p.at)) AS n, greatest(s.upto, p.at + p.size) AS upto), s -> s.n)")
    covered = (
        matches.groupBy("doc_id")
        .agg(F.collect_set(F.struct("at", F.col("size").cast("long").alias("size"))).alias("places"))
        .select("doc_id", reach.alias("n_hit"))
    )
    named = (
        matches.select("doc_id", F.explode("items").alias("item_id"))
        .groupBy("doc_id")
        .agg(F.array_sort(F.collect_set("item_id")).alias("item_ids"))
    )
    return (
        scanned.select("doc_id", "n_words")
        .join(covered.join(named, "doc_id"), "doc_id", "left")
        .select(
            "doc_id",
            "n_words",
            F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
            F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
        )
    )


def corpus_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark contamination of all documents, with a digest of the items found."""
    found = contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
