"""Languages of a document as a mixture, inferred by expectation-maximisation.

Letter trigrams of labelled texts give each language a likelihood for a word.
A document is a mixture: every word comes from one of its languages, in unknown
proportions, which expectation-maximisation estimates. A further language is
admitted only if it raises the log-likelihood by more than a penalty that grows
with the logarithm of the number of words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ship_package
from .tables import read_table, text_slices, texts_of

UNDETERMINED = "und"
# About so many labelled documents of each language are learned from.
TRAINING_DOCS = 3_000
# Trigrams share 2 ** SLOT_BITS counters per language.
SLOT_BITS = 15
ROUNDS = 12
PENALTY = 2.0

_NOT_LETTERS = regex.compile(r"\P{L}+")
_CACHE_WORDS = 300_000
# Log-likelihoods further below a word's best language count as this, so that none becomes zero.
_FARTHEST = -600.0


def trigram_slots(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Counters of the trigrams of all words, one after another, and where each word's begin.

    A word is lower-cased, everything but letters parts it, and it is framed by
    blanks. A word without letters has two slots that stand for nothing, -1.
    """
    framed = [f" {_NOT_LETTERS.sub(' ', w.lower()).strip()} " for w in words]
    lengths = np.fromiter(map(len, framed), dtype=np.int64, count=len(framed))
    starts = np.cumsum(lengths) - lengths
    points = np.frombuffer("".join(framed).encode("utf-32-le", "surrogatepass"), dtype="<u4").astype(np.uint64)
    mixed = points[:-2] * np.uint64(0x9E3779B97F4A7C15) + points[1:-1] * np.uint64(0xC2B2AE3D27D4EB4F)
    mixed = (mixed + points[2:] * np.uint64(0x165667B19E3779F9)) * np.uint64(0xD6E8FEB86659FD93)
    slots = np.full(len(points), -1, dtype=np.int64)
    slots[:-2] = (mixed >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
    slots[starts + lengths - 1] = -1  # trigrams that would reach into the next word
    slots[starts + lengths - 2] = -1
    return slots, starts


class LanguageMixture:
    """Scores texts with learned log-likelihoods ``table`` (trigram slot by language)."""

    def __init__(self, languages: list[str], table: np.ndarray):
        self.languages = languages
        self.table = np.vstack([table, np.zeros(len(languages))])  # the last row is slot -1
        self.index: dict[str, int] = {}
        self.scores = np.empty((0, len(languages)))

    def _rows(self, texts: list[str]) -> list[np.ndarray]:
        parts = [text.split() for text in texts]
        if len(self.index) > _CACHE_WORDS:
            self.index, self.scores = {}, self.scores[:0]
        new = list(set().union(*parts).difference(self.index))
        if new:
            slots, starts = trigram_slots(new)
            scores = np.add.reduceat(self.table[slots], starts, axis=0)
            self.index.update(zip(new, range(len(self.scores), len(self.scores) + len(new))))
            self.scores = np.vstack([self.scores, scores])
        row = self.index.__getitem__
        return [np.fromiter(map(row, words), dtype=np.int64, count=len(words)) for words in parts]

    def mixtures(self, texts: list[str]) -> list[tuple[np.ndarray, float]]:
        """Per text the share of each language and the certainty of the main one; no shares without letters."""
        out = []
        for rows in self._rows(texts):
            words = self.scores[rows]
            words = words[words[:, 0] != 0]
            out.append(self._mixture(words) if len(words) else (np.zeros(len(self.languages)), 0.0))
        return out

    def _mixture(self, words: np.ndarray) -> tuple[np.ndarray, float]:
        single = words.sum(axis=0)
        best = int(single.argmax())
        shares = np.zeros(len(single))
        shares[best] = 1.0
        certainty = float(1 / np.exp(single - single[best]).sum())
        penalty = PENALTY * (1 + np.log(len(words)))
        # no mixture explains a word better than the word's own best language
        peak = words.max(axis=1)
        if peak.sum() - single[best] <= penalty:
            return shares, certainty
        likely = np.exp(np.maximum(words - peak[:, None], _FARTHEST))
        chosen, reached = [best], single[best]
        while len(chosen) < len(single):
            gains = np.array(
                [-np.inf if k in chosen else np.log(likely[:, [*chosen, k]].mean(axis=1)).sum() for k in range(len(single))]
            )
            trial = [*chosen, int(gains.argmax())]
            weights, level = self._proportions(likely[:, trial])
            level += peak.sum()
            if level - reached <= penalty:
                break
            chosen, reached = trial, level
            shares = np.zeros(len(single))
            shares[chosen] = weights
            certainty = 1.0
        return shares, certainty

    @staticmethod
    def _proportions(likely: np.ndarray) -> tuple[np.ndarray, float]:
        """Expectation-maximisation of the mixture weights, and the log-likelihood they reach."""
        weights = np.full(likely.shape[1], 1 / likely.shape[1])
        for _ in range(ROUNDS):
            joint = likely * weights
            weights = (joint / joint.sum(axis=1, keepdims=True)).mean(axis=0)
        return weights, float(np.log(likely @ weights).sum())


def learn_languages(docs: DataFrame, training_docs: int = TRAINING_DOCS) -> LanguageMixture | None:
    """Learn from the texts and non-null ``lang`` of ``docs``, a bounded number per language.

    None where no labelled text has letters.
    """
    ship_package(docs.sparkSession)
    labelled = docs.where("lang IS NOT NULL AND text IS NOT NULL").select("doc_id", "lang", "text")
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        return None
    share = F.pmod(F.xxhash64("doc_id", F.lit("language")), F.lit(1_000_000)) / 1e6
    rates = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, training_docs / n))])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for langs, texts in text_slices(batches):
            for lang, text in zip(langs, texts):
                words = text.split()
                if words:
                    slots = trigram_slots(words)[0]
                    totals.setdefault(lang, np.zeros(2**SLOT_BITS, dtype=np.int64))
                    np.add.at(totals[lang], slots[slots >= 0], 1)
        for lang, total in totals.items():
            slots = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(slots)), pa.array(slots, pa.int32()), pa.array(total[slots])], ["lang", "slot", "n"]
            )

    grams = (
        labelled.where(share < F.element_at(rates, F.col("lang")))
        .select("lang", "text")
        .mapInArrow(count, "lang string, slot int, n long")
        .groupBy("lang", "slot")
        .agg(F.sum("n").alias("n"))
        .toPandas()  # at most 2 ** SLOT_BITS rows per language
    )
    languages = sorted(grams["lang"].unique())
    if not languages:
        return None
    table = np.full((2**SLOT_BITS, len(languages)), 0.3)
    table[grams["slot"], np.searchsorted(languages, grams["lang"])] += grams["n"]
    return LanguageMixture(languages, np.log(table / table.sum(axis=0)))


def identify_languages(docs: DataFrame, model: LanguageMixture | None) -> DataFrame:
    """(doc_id, lang_pred, score, languages, shares) of every whole text.

    ``languages`` holds those of the mixture, the largest share first; the first is
    lang_pred and score is its share times its certainty. A text that is null or has
    no letter, or any text without a model, gets ``und``, score 0 and no languages.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model and (model.languages, model.table[:-1]))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mixture = shared.value and LanguageMixture(*shared.value)
        for ids, texts in text_slices(batches):
            rows = []
            for shares, certainty in mixture.mixtures(texts) if mixture else [(np.zeros(0), 0.0)] * len(texts):
                order = [k for k in np.argsort(-shares, kind="stable") if shares[k] > 0]
                names, parts = [mixture.languages[k] for k in order], [float(shares[k]) for k in order]
                rows.append((names[0], min(1.0, parts[0] * certainty), names, parts) if order else (UNDETERMINED, 0.0, [], []))
            kinds = [pa.string(), pa.float64(), pa.list_(pa.string()), pa.list_(pa.float64())]
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64())] + [pa.array(x, k) for x, k in zip(zip(*rows), kinds)],
                ["doc_id", "lang_pred", "score", "languages", "shares"],
            )

    return texts_of(docs).mapInArrow(
        judge, "doc_id long, lang_pred string, score double, languages array<string>, shares array<double>"
    )


def held_out(parts: int, part: int) -> Column:
    """Whether a document is kept from learning: its id's CRC-32 modulo ``parts`` is ``part``."""
    return F.crc32(F.col("doc_id").cast("string")) % parts == part


def corpus_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Languages of all documents, learned from three quarters of them."""
    docs = read_table(spark, folder, "documents")
    found = identify_languages(docs, learn_languages(docs.where(~held_out(4, 2))))
    return found.select("doc_id", held_out(4, 2).alias("held_out"), "lang_pred", "score", "languages", "shares")
