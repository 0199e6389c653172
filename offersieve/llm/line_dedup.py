"""Removal of lines that several documents share, against levelled sorted runs of line hashes.

The store of known lines is a set of runs: tables of (hash, first document)
sorted by hash, no hash in two of them. A batch of documents is reduced to its
distinct line hashes, anti-joined with the runs, and what is new becomes a run
of level 0. When a level holds ``FAN_IN`` runs they are merged into one of the
next level, so a batch meets few runs however many came before it.

Batches are taken in ascending order of doc_id, so the first document that
holds a line is the one with the smallest doc_id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import stored
from .tables import read_table

BATCHES = 4
FAN_IN = 3
MIN_KEY_CHARS = 10

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_KEY = ["hash", "check"]


def lines_of(text: Column) -> Column:
    """The lines of a text; a null or empty text is one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_keys(text: Column) -> Column:
    """Per line, what lines are compared by: A-Z in lower case, ASCII white space stripped at both ends."""
    text = F.coalesce(text, F.lit(""))
    # lower() is the faster way where it changes nothing but A-Z
    ascii_only = F.octet_length(text) == F.char_length(text)
    lowered = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, _UPPER, _LOWER))
    return F.transform(F.split(lowered, "\n", -1), lambda line: F.btrim(line, F.lit(" \t\n\x0b\f\r")))


class LineRuns:
    """Known line hashes with the first document that holds each, in levelled sorted runs."""

    def __init__(self) -> None:
        self.levels: list[list[DataFrame]] = [[]]

    def _all(self) -> DataFrame | None:
        known = None
        for run in (run for level in self.levels for run in level):
            known = run if known is None else known.unionByName(run)
        return known

    def add(self, lines: DataFrame) -> DataFrame:
        """Take in a batch of lines (doc_id, hash, check); return its keys that documents share.

        The result has (hash, check, holder): the first document that holds the
        line, in this batch or before, for keys that some other document of the
        batch holds too.
        """
        own = lines.groupBy(*_KEY).agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
        known = self._all()
        if known is None:
            marked = own.withColumn("holder", F.lit(None).cast(own.schema["first_id"].dataType))
        else:
            marked = own.join(known.withColumnRenamed("first_id", "holder"), _KEY, "left")
        marked = stored(marked.sortWithinPartitions(*_KEY), "line_runs")
        self.levels[0].append(marked.where("holder IS NULL").select(*_KEY, "first_id"))
        self._compact()
        return marked.where("holder IS NOT NULL OR first_id != last_id").select(
            *_KEY, F.coalesce("holder", "first_id").alias("holder")
        )

    def _compact(self) -> None:
        for level, runs in enumerate(self.levels):
            if len(runs) >= FAN_IN:
                merged = runs[0]
                for run in runs[1:]:
                    merged = merged.unionByName(run)
                if level + 1 == len(self.levels):
                    self.levels.append([])
                self.levels[level + 1].append(
                    stored(merged.repartitionByRange(*_KEY).sortWithinPartitions(*_KEY), "line_runs")
                )
                runs.clear()


def repeated_lines(docs: DataFrame, batches: int = BATCHES, min_chars: int = MIN_KEY_CHARS) -> DataFrame:
    """(doc_id, dropped): positions of lines that a document with a smaller doc_id holds too."""
    cuts = [x for x in docs.select(F.percentile_approx("doc_id", [i / batches for i in range(1, batches)])).first()[0] or []]
    batch = sum((F.when(F.col("doc_id") > cut, 1).otherwise(0) for cut in cuts), F.lit(0))
    lines = stored(
        docs.select("doc_id", batch.alias("batch"), F.posexplode(line_keys(F.col("text"))).alias("line_no", "key"))
        .where(F.char_length("key") >= min_chars)
        .select("doc_id", "batch", "line_no", F.xxhash64("key").alias("hash"), F.hash("key").alias("check")),
        "line_hashes",
    )
    runs = LineRuns()
    dropped = None
    for i in range(batches):
        own = lines.where(F.col("batch") == i)
        shared = runs.add(own)
        found = stored(
            own.join(shared, _KEY).where("doc_id != holder").select("doc_id", "line_no"), "dropped_lines"
        )
        dropped = found if dropped is None else dropped.unionByName(found)
    return dropped.groupBy("doc_id").agg(F.collect_set("line_no").alias("dropped"))


def drop_repeated_lines(docs: DataFrame, batches: int = BATCHES, min_chars: int = MIN_KEY_CHARS) -> DataFrame:
    """``docs`` with the text kept, plus n_lines (before) and n_dropped.

    Lines whose key has at least ``min_chars`` characters and is found in
    several documents stay only in the one with the smallest doc_id, there as
    often as they occur. Other lines stay, in their order. A null text is taken
    as one empty line and becomes empty. Other columns pass through, except that
    n_lines and n_dropped are replaced; rows that share a doc_id count as one
    document.
    """
    text = F.coalesce("docs.text", F.lit(""))
    lines = lines_of(text)
    # array_except looks up hashed numbers, so a text of very many lines costs no more per line
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "repeats.dropped")
    shortened = F.array_join(F.transform(kept, lambda i: lines[i]), "\n")
    found = repeated_lines(docs, batches, min_chars).alias("repeats")
    return docs.alias("docs").join(found, F.col("docs.doc_id") == F.col("repeats.doc_id"), "left").select(
        *[
            F.when(F.col("repeats.dropped").isNull(), text).otherwise(shortened).alias("text") if c == "text" else F.col(f"docs.`{c}`")
            for c in docs.columns
            if c not in ("n_lines", "n_dropped")
        ],
        F.size(lines).cast("long").alias("n_lines"),
        F.coalesce(F.size("repeats.dropped"), F.lit(0)).cast("long").alias("n_dropped"),
    )


def corpus_line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Line dedup of all documents, with a digest of each text that stays."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
