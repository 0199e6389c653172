"""Text quality from trusted good examples and unlabelled text.

Positive-unlabelled learning: the share of good texts among all is estimated,
and a linear model over binned features of a text minimises the non-negative
unbiased risk. The risk of taking a text for bad is measured on unlabelled
text, less what the good share of it accounts for; where that difference turns
negative the model overfits and the step is undone.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ship_package
from .language import held_out
from .tables import read_table, text_slices, texts_of

# About so many trusted and so many unlabelled texts are learned from.
TRAINING_TEXTS = 6_000
BINS = 12
STEPS = 1000

_SENTENCE_END = re.compile(r"[.!?](?:\s|$)")
N_FEATURES = 18


def text_features(text: str) -> list[float]:
    """Shares of character classes, repetition and layout of a text."""
    words = text.split()
    n, w = len(text) or 1, len(words) or 1
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4")
    low = np.bincount(np.minimum(points, 127), minlength=128)
    upper, lower, digits = low[65:91].sum(), low[97:123].sum(), low[48:58].sum()
    marks = low[33:48].sum() + low[58:65].sum() + low[91:97].sum() + low[123:127].sum()
    sentence_marks = low[[33, 44, 46, 63]].sum()
    lines = text.count("\n") + 1
    return [
        np.log1p(w),
        upper / n,
        lower / n,
        digits / n,
        marks / n,
        (marks - sentence_marks) / n,
        sentence_marks / w,
        low[127] / n,
        low[124] / w,
        low[33] / w,
        sum(map(len, words)) / w,
        len(set(words)) / w,
        sum(a == b for a, b in zip(words, words[1:])) / w,
        len(_SENTENCE_END.findall(text)) / w,
        w / lines,
        sum(x[0].isupper() for x in words) / w,
        sum(x.isupper() for x in words) / w,
        sum(x.isalpha() for x in words) / w,
    ]


class QualityModel:
    """A linear model over the bins that each feature's values fall into."""

    def __init__(self, edges: np.ndarray, weights: np.ndarray):
        self.edges, self.weights = edges, weights

    @staticmethod
    def bins(values: np.ndarray, edges: np.ndarray) -> np.ndarray:
        """Per text and feature, the number of the weight that applies."""
        columns = [np.searchsorted(e, v, side="right") + k * (BINS + 1) for k, (v, e) in enumerate(zip(values.T, edges))]
        return np.stack(columns, axis=1)

    def scores(self, values: np.ndarray) -> np.ndarray:
        """How likely each text is a good one."""
        margin = self.weights[self.bins(values, self.edges)].sum(axis=1) + self.weights[-1]
        return 1 / (1 + np.exp(-margin))


def fit_positive_unlabelled(good: np.ndarray, unlabelled: np.ndarray, prior: float) -> QualityModel:
    """Minimise the non-negative risk of a logistic model by gradient steps."""
    edges = np.quantile(unlabelled, np.linspace(0, 1, BINS + 1)[1:], axis=0).T
    size = N_FEATURES * (BINS + 1) + 1
    sets = [QualityModel.bins(x, edges) for x in (good, unlabelled)]
    weights, first, second = np.zeros(size), np.zeros(size), np.zeros(size)

    def slope(bins: np.ndarray, per_text: np.ndarray) -> np.ndarray:
        total = np.bincount(bins.ravel(), np.repeat(per_text, bins.shape[1]), minlength=size)
        total[-1] = per_text.sum()
        return total / len(per_text)

    for step in range(1, STEPS + 1):
        margins = [weights[b].sum(axis=1) + weights[-1] for b in sets]
        chance = [1 / (1 + np.exp(-m)) for m in margins]
        as_bad = [np.logaddexp(0, m).mean() for m in margins]  # the loss of taking each set for bad
        rest = slope(sets[1], chance[1]) - prior * slope(sets[0], chance[0])
        if as_bad[1] - prior * as_bad[0] >= 0:
            gradient = prior * slope(sets[0], chance[0] - 1) + rest
        else:
            gradient = -rest
        gradient += 1e-4 * weights
        first = 0.9 * first + 0.1 * gradient
        second = 0.999 * second + 0.001 * gradient**2
        weights = weights - 0.1 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return QualityModel(edges, weights)


def _feature_rows(texts: DataFrame) -> DataFrame:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in text_slices(batches):
            values = [[float(x) for x in text_features(t)] for t in texts]
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(values, pa.list_(pa.float64()))], ["doc_id", "features"]
            )

    return texts.mapInArrow(scan, "doc_id long, features array<double>")


def learn_quality(docs: DataFrame, labels: DataFrame, training_texts: int = TRAINING_TEXTS) -> QualityModel | None:
    """Learn from texts of ``docs`` whose ``labels`` say quality 1, and from unlabelled ones.

    The prior is the share of quality 1 among all labels. None where no trusted
    or no unlabelled text is found. Both samples are bounded by ``training_texts``.
    """
    ship_package(docs.sparkSession)
    stats = labels.where("quality IS NOT NULL").agg(F.count("*").alias("n"), F.avg("quality").alias("prior")).first()
    total = docs.count()
    if not stats["n"] or not stats["prior"] or not total:
        return None
    share = lambda salt: F.pmod(F.xxhash64("doc_id", F.lit(salt)), F.lit(1_000_000)) / 1e6
    trusted_ids = labels.where("quality = 1").where(share("good") < training_texts / (stats["n"] * stats["prior"])).select("doc_id")
    trusted = texts_of(docs).join(F.broadcast(trusted_ids.distinct()), "doc_id", "left_semi")  # bounded by the rate above
    unlabelled = texts_of(docs).where(share("any") < training_texts / total)
    sets = [_feature_rows(x).toPandas()["features"] for x in (trusted, unlabelled)]
    if not all(map(len, sets)):
        return None
    return fit_positive_unlabelled(*[np.array(x.tolist()) for x in sets], prior=min(stats["prior"], 0.99))


def score_quality(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """(doc_id, score) of every whole text, 1 for good. Null texts are empty; without a model all score 0.5."""
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model and (model.edges, model.weights))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        judged = shared.value and QualityModel(*shared.value)
        for ids, texts in text_slices(batches):
            scores = judged.scores(np.array([text_features(t) for t in texts])) if judged else np.full(len(ids), 0.5)
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(scores)], ["doc_id", "score"])

    return texts_of(docs).mapInArrow(judge, "doc_id long, score double")


def corpus_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of all documents, learned from four fifths of the labels."""
    docs = read_table(spark, folder, "documents")
    learning = ~held_out(5, 0)
    model = learn_quality(docs.where(learning), read_table(spark, folder, "labels").where(learning))
    return score_quality(docs, model).select(
        "doc_id", held_out(5, 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )
