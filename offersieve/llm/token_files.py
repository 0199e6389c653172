"""Token ids of a corpus in binary files of fixed-width packed integers.

A file holds consecutive documents. Every id takes as many bits as the largest
id of the vocabulary needs, high bits first. Ids are packed in blocks of
``BLOCK_IDS``, each starting at a whole byte. After the blocks come three int64
arrays (document ids, first id of each document, start of each block in bytes)
and a fixed trailer. A reader fetches the trailer and the arrays, then unpacks
any range of ids from the blocks that hold it.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs as pafs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import run_dir, ship_package, stored
from .tables import read_table, text_slices, texts_of
from .tokens import END_ID, shared_encoder, tokenizer_definition

BLOCK_IDS = 65_536
_MAGIC = b"PACKIDS1"
_TRAILER = struct.Struct("<qqqqi8s")  # ids, documents, blocks, start of the arrays, width, magic
_END = np.array([END_ID], dtype="<u4").tobytes()


def pack(ids: np.ndarray, width: int) -> bytes:
    """``ids`` as ``width``-bit integers, high bits first, filled up to a whole byte."""
    as_bytes = ids.astype(">u4").view(np.uint8).reshape(-1, 4)
    if width % 8 == 0:
        return as_bytes[:, 4 - width // 8 :].tobytes()
    return np.packbits(np.unpackbits(as_bytes, axis=1)[:, 32 - width :]).tobytes()


def unpack(data: bytes, width: int, count: int) -> np.ndarray:
    """The first ``count`` integers of packed ``data``, as little-endian 32-bit integers."""
    wide = np.zeros((count, 4), dtype=np.uint8)
    if width % 8 == 0:
        size = width // 8
        wide[:, 4 - size :] = np.frombuffer(data, dtype=np.uint8, count=count * size).reshape(count, size)
    else:
        bits = np.zeros((count, 32), dtype=np.uint8)
        packed = np.frombuffer(data, dtype=np.uint8)
        bits[:, 32 - width :] = np.unpackbits(packed, count=count * width).reshape(count, width)
        wide = np.packbits(bits, axis=1)
    return wide.view(">u4").ravel().astype("<u4")


class TokenFileWriter:
    """Writes one file, holding no more than the ids of the last blocks in memory."""

    def __init__(self, stream, width: int):
        self.stream, self.width = stream, width
        self.rest = np.empty(0, dtype="<u4")
        self.doc_ids: list[int] = []
        self.starts: list[int] = []
        self.blocks: list[int] = []
        self.n_ids = self.at = 0

    def _write(self, ids: np.ndarray) -> None:
        self.blocks.append(self.at)
        data = pack(ids, self.width)
        self.stream.write(data)
        self.at += len(data)

    def add(self, doc_ids: list[int], documents: list[bytes]) -> None:
        for doc_id, ids in zip(doc_ids, documents):
            self.doc_ids.append(doc_id)
            self.starts.append(self.n_ids)
            self.n_ids += len(ids) // 4
        ids = np.concatenate([self.rest, np.frombuffer(b"".join(documents), dtype="<u4")])
        whole = len(ids) - len(ids) % BLOCK_IDS
        for i in range(0, whole, BLOCK_IDS):
            self._write(ids[i : i + BLOCK_IDS])
        self.rest = ids[whole:].copy()

    def close(self) -> None:
        if len(self.rest):
            self._write(self.rest)
        for values in (self.doc_ids, self.starts, self.blocks):
            self.stream.write(np.array(values, dtype="<i8").tobytes())
        self.stream.write(
            _TRAILER.pack(self.n_ids, len(self.doc_ids), len(self.blocks), self.at, self.width, _MAGIC)
        )
        self.stream.close()


class TokenFile:
    """Random access to the ids of one file; ``source`` is an open, seekable binary file."""

    def __init__(self, source):
        self.source = source
        size = source.seek(0, 2) or source.tell()
        source.seek(size - _TRAILER.size)
        self.n_ids, n_docs, n_blocks, self.arrays_at, self.width, magic = _TRAILER.unpack(source.read(_TRAILER.size))
        if magic != _MAGIC:
            raise ValueError("not a file of packed token ids")
        source.seek(self.arrays_at)
        arrays = np.frombuffer(source.read(8 * (2 * n_docs + n_blocks)), dtype="<i8")
        self.doc_ids, self.starts, self.blocks = np.split(arrays, [n_docs, 2 * n_docs])
        self.ends = np.append(self.starts[1:], self.n_ids)

    def ids(self, start: int, end: int) -> np.ndarray:
        """The ids at positions ``start`` to ``end``, read from the blocks that hold them."""
        if start >= end:
            return np.empty(0, dtype="<u4")
        first, last = start // BLOCK_IDS, (end - 1) // BLOCK_IDS
        stop = self.blocks[last + 1] if last + 1 < len(self.blocks) else self.arrays_at
        self.source.seek(int(self.blocks[first]))
        data = self.source.read(int(stop - self.blocks[first]))
        # only the last block of a file may be short, so the blocks read are contiguous bits
        count = min(self.n_ids, (last + 1) * BLOCK_IDS) - first * BLOCK_IDS
        return unpack(data, self.width, count)[start - first * BLOCK_IDS : end - first * BLOCK_IDS]

    def document(self, i: int) -> np.ndarray:
        return self.ids(int(self.starts[i]), int(self.ends[i]))


def write_token_files(docs: DataFrame, tokenizer_path: str, folder: str) -> DataFrame:
    """Encode ``docs`` (doc_id, text) in ascending doc_id order into files of ``folder``.

    Returns one row per file: path, first_doc_id, n_docs, n_ids and start, the
    number of ids in the files before it. Each task writes a file of its own
    name; what a lost or repeated task left behind isn't in the result. A null
    text is empty and gives the end id alone. An empty table gives no file.
    """
    ship_package(docs.sparkSession)
    definition = tokenizer_definition(tokenizer_path)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(definition)
        width = max(1, (encoder.tokenizer.get_vocab_size() - 1).bit_length())
        writer = None
        for ids, texts in text_slices(batches):
            if writer is None:
                filesystem, root = pafs.FileSystem.from_uri(folder)
                filesystem.create_dir(root, recursive=True)
                name, first = f"{uuid.uuid4().hex}.ids", ids[0]
                writer = TokenFileWriter(filesystem.open_output_stream(f"{root}/{name}"), width)
            writer.add(ids, [x + _END for x in encoder.encode(texts)])
        if writer is not None:
            writer.close()
            yield pa.RecordBatch.from_pylist(
                [{"path": f"{folder}/{name}", "first_doc_id": first, "n_docs": len(writer.doc_ids), "n_ids": writer.n_ids}]
            )

    files = stored(
        texts_of(docs)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
        .mapInArrow(write, "path string, first_doc_id long, n_docs long, n_ids long"),
        "token_files",
    )
    before = F.sum("n_ids").over(Window.orderBy("first_doc_id", "path")) - F.col("n_ids")
    return files.withColumn("start", before)


def read_token_files(files: DataFrame) -> DataFrame:
    """One row per document, read back from the files that ``write_token_files`` lists.

    doc_id, start (ids of all documents before it), n_tokens and ids_crc32, the
    unsigned CRC-32 of its ids as little-endian 32-bit integers.
    """
    ship_package(files.sparkSession)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                filesystem, name = pafs.FileSystem.from_uri(path)
                with filesystem.open_input_file(name) as source:
                    file = TokenFile(source)
                    sums, i = [], 0
                    while i < len(file.doc_ids):
                        # the documents that begin within the next 32 blocks, at least one
                        until = file.starts[i] + 32 * BLOCK_IDS
                        j = max(i + 1, int(np.searchsorted(file.ends, until, side="right")))
                        ids = file.ids(int(file.starts[i]), int(file.ends[j - 1])).tobytes()
                        base = file.starts[i]
                        for a, b in zip(file.starts[i:j] - base, file.ends[i:j] - base):
                            sums.append(zlib.crc32(ids[4 * a : 4 * b]))
                        i = j
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(file.doc_ids, pa.int64()),
                        pa.array(file.starts + start, pa.int64()),
                        pa.array(file.ends - file.starts, pa.int64()),
                        pa.array(sums, pa.int64()),
                    ],
                    ["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    spread = files.select("path", "start").repartition(max(1, files.count()))
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def corpus_token_files(spark: SparkSession, folder: str, tokenizer_path: str | None = None) -> DataFrame:
    """Write all documents as packed token files and report each one as read back from them."""
    files = write_token_files(
        read_table(spark, folder, "documents"), tokenizer_path or default_tokenizer(), run_dir(spark, "packed_ids")
    )
    return read_token_files(files)


def default_tokenizer() -> str:
    """The word tokenizer of the folder that the environment names in TOKENIZER_DIR."""
    import os

    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
