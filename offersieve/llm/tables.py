"""Reading corpus tables and their texts in batches."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Characters of text handled at a time inside a task, so that a batch of very
# long documents needs no more memory than one of short ones.
SLICE_CHARS = 2_000_000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def texts_of(docs: DataFrame) -> DataFrame:
    """Only (doc_id, text) of a documents table, whatever else it carries; a null text is empty."""
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))


def text_slices(
    batches: Iterator[pa.RecordBatch], chars: int = SLICE_CHARS
) -> Iterator[tuple[list[int], list[str]]]:
    """(ids, texts) of (doc_id, text) batches, about ``chars`` characters at a time."""
    for batch in batches:
        ids, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
        start, size = 0, 0
        for i, text in enumerate(texts):
            size += len(text)
            if size >= chars or i == len(texts) - 1:
                yield ids[start : i + 1], texts[start : i + 1]
                start, size = i + 1, 0
