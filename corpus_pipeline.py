"""Prepare a documents table for training a language model, stage by stage.

Every stage takes what the one before kept, is written as Parquet and read
again. The last one returns the documents' places in training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offersieve.llm.decontamination import SPAN, contamination
from offersieve.llm.language import identify_languages, learn_languages
from offersieve.llm.line_dedup import drop_repeated_lines
from offersieve.llm.near_duplicates import near_duplicate_groups
from offersieve.llm.packing import pack_documents
from offersieve.llm.tables import read_table
from offersieve.session import stored


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` less the documents whose ids are in ``rejected``."""
    return docs.join(stored(rejected.select("doc_id").distinct(), "rejected"), "doc_id", "left_anti").select(docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts without letters and those in which no language makes up half of the words.

    Where no document names its language there is nothing to learn from, and
    only texts without letters go.
    """
    model = learn_languages(docs)
    if model is None:
        return docs.where(F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)))
    found = identify_languages(docs, model)
    return _without(docs, found.where((F.size("shares") == 0) | (F.element_at("shares", 1) < 0.5)))


#: A document that shares all but this part of its text with earlier ones is a copy of them.
OWN_TEXT = 0.2


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave a line that documents share only in the first of them.

    Documents of which hardly anything is left go as a whole: what remains of a near copy are
    the few lines in which it differs, and they make no text.
    """
    length = F.char_length(F.coalesce("text", F.lit("")))
    kept = drop_repeated_lines(docs.withColumn("whole", length)).where(
        (F.col("n_dropped") == 0) | (F.char_length("text") > F.lit(OWN_TEXT) * F.col("whole"))
    )
    return kept.withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    return _without(docs, near_duplicate_groups(docs).where("component_id != doc_id"))


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark texts.

    Benchmark texts shorter than a passage are left out: their few words also
    occur in documents that copied nothing.
    """
    words = F.regexp_count("text", F.lit(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"))
    items = read_table(spark, folder, "benchmark").where(words >= SPAN)
    return _without(docs, contamination(docs, items).where("n_hit > 0"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Give every document its place in training sequences."""
    return pack_documents(docs)


STAGES = [
    ("languages", keep_known_languages),
    ("repeated lines", remove_repeated_lines),
    ("near copies", keep_one_of_near_copies),
    ("benchmark leaks", remove_benchmark_leaks),
    ("sequences", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "_"))
    return docs
