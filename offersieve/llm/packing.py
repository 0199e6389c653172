"""Best-fit packing of tokenized documents into training sequences of fixed length.

Documents and gaps are matched in bulk. Pieces are ranked by length, longest
first. A sweep over the gaps, smallest first, gives the pieces of each length
their best fit: the smallest gap that takes them. Pieces that compete for the
same gaps are told apart by rank, the gaps shrink, and the sweep repeats for
the next length. Pieces that fit nowhere open new sequences.

Pieces of one length can be swapped, and so can gaps of one size. The sweeps
therefore need only how many pieces have each length, at most one number per
length up to the capacity, however large the corpus. Ranking the pieces and
giving each one its place runs distributed.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import ship_package, stored
from .tables import read_table, text_slices, texts_of
from .token_files import default_tokenizer
from .tokens import END_ID, shared_encoder, tokenizer_definition

CAPACITY = 4096
_END = np.array([END_ID], dtype="<u4").tobytes()


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY) -> DataFrame:
    """Encode every document, add the end id and cut it into pieces of at most ``capacity`` ids."""
    ship_package(docs.sparkSession)
    definition = tokenizer_definition(tokenizer_path)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(definition)
        for doc_ids, texts in text_slices(batches):
            rows = []
            for doc_id, ids in zip(doc_ids, encoder.encode(texts)):
                ids += _END
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(zip(*rows), kinds)], names)

    return texts_of(docs).mapInArrow(cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def best_fit_places(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int]]:
    """Places for ``counts[length]`` pieces of each length, as runs of equal offsets.

    A run (length, first rank, first sequence, offset) places the pieces of that
    length from that rank on, up to the next run's, in consecutive sequences.
    """
    places: list[tuple[int, int, int, int]] = []
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)  # size -> runs (first sequence, sequences)
    sizes: list[int] = []  # of the gaps, ascending
    sequences = 0

    def put(size: int, run: tuple[int, int]) -> None:
        if size:
            if not gaps[size]:
                insort(sizes, size)
            gaps[size].append(run)

    for length in sorted(counts, reverse=True):
        rank, total = 0, counts[length]
        while rank < total:
            at = bisect_left(sizes, length)  # the successor: the smallest gap that takes this length
            if at == len(sizes):
                each = capacity // length
                run, size = (sequences, -(-(total - rank) // each)), capacity
                sequences += run[1]
            else:
                size = sizes[at]
                run = gaps[size].pop()
                if not gaps[size]:
                    sizes.pop(at)
            first, free = run
            while free and rank < total and size >= length:
                taken = min(free, total - rank)
                places.append((length, rank, first, capacity - size))
                if taken < free:
                    put(size, (first + taken, free - taken))
                rank, free, size = rank + taken, taken, size - length
            put(size, (first, free))
    return places


def best_fit_pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add sequence_id and offset to ``pieces`` (doc_id, piece, length, ...).

    Sequences hold at most ``capacity`` ids and have no holes. Every piece gets
    a place, ties in length in the order of a hash of the ids. Lengths are
    between 1 and ``capacity``. An empty table gives an empty result.
    """
    spark = pieces.sparkSession
    ship_package(spark)
    parts = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    # one length may hold most pieces, so ranks are counted within parts of a length and offset by the parts before
    dealt = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(parts)))
    sizes = stored(dealt.groupBy("length", "part").agg(F.count("*").alias("n")), "packing")
    before = F.sum("n").over(Window.partitionBy("length").orderBy("part")) - F.col("n")
    ranked = dealt.join(sizes.select("length", "part", before.alias("before")), ["length", "part"]).withColumn(
        "rank",
        F.col("before") + F.row_number().over(Window.partitionBy("length", "part").orderBy("doc_id", "piece")) - 1,
    )
    counts = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places = np.array(sorted(best_fit_places(counts, capacity)), dtype=np.int64).reshape(-1, 4)
    shared = spark.sparkContext.broadcast(places)
    names = [c for c in pieces.columns if c not in ("sequence_id", "offset")]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = shared.value
        keys = runs[:, 0] << 44 | runs[:, 1]
        for batch in batches:
            length, rank = batch.column("length").to_numpy(), batch.column("rank").to_numpy()
            run = runs[np.searchsorted(keys, length << 44 | rank, side="right") - 1]
            columns = [batch.column(c) for c in names]
            columns += [pa.array(run[:, 2] + rank - run[:, 1]), pa.array(run[:, 3])]
            yield pa.RecordBatch.from_arrays(columns, [*names, "sequence_id", "offset"])

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema if f.name in names)
    return ranked.select(*names, "rank").mapInArrow(place, f"{kinds}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer_path: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """Encode ``docs`` and pack them: one row per piece with its place in a sequence."""
    return best_fit_pack(stored(token_pieces(docs, tokenizer_path or default_tokenizer(), capacity), "pieces"), capacity)


def packed_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into as few sequences as best fit finds."""
    return pack_documents(read_table(spark, folder, "documents"))
