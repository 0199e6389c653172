"""Personal data in texts: certain patterns, and candidates judged by boosted trees.

Spans that match a kind's pattern and pass its checks always count. A pattern
takes the longest stretch, so data that touches other digits fails its checks
as a whole. Generators of high recall therefore propose shorter spans, which
may overlap. Boosted trees score them by their format and the text around them.
They learn from stretches that stand alone, which the checks label: passed or
failed. The threshold is the lowest that keeps the wanted precision on labelled
spans left out of training.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import stored, work_dir
from .tables import read_table, texts_of

KINDS = ("email", "ip", "card", "phone")

# Possessive quantifiers and the conditions on what stands before a match only
# spare the matcher work: they change none of the matches.
_CERTAIN = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]+){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_CANDIDATE = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?![0-9])",
    "card": r"(?<![0-9])(?:[0-9]{4}([\x20-]?)[0-9]{4}\1[0-9]{4}\1[0-9]{2,4}|3[0-9]{3}([\x20-]?)[0-9]{6}\2[0-9]{5})(?![0-9])",
    "phone": r"(?<![0-9+])(?:\+[0-9]{1,3}[\x20.-]?)?(?:\([0-9]{2,4}\)|[0-9]{2,4})[\x20.-][0-9]{3,4}[\x20.-][0-9]{3,4}(?![0-9])",
}
_ANY = r"[0-9@]"

PRECISION = 0.98
_FEATURES = ["kind_no", "digits", "length", "separators", "luhn", "small_parts", "plus", "brackets", "groups", "first_digit", "word_before", "digit_before", "digit_after"]


def _matches(text: Column, kind: str, pattern: str, certain: bool) -> Column:
    """The pattern's matches with the length and edges of the text between them."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.transform(
        F.split(text, pattern, -1),
        lambda g: F.struct(F.char_length(g).alias("chars"), F.substring(g, -2, 2).alias("tail"), F.substring(g, 1, 2).alias("head")),
    )
    zipped = F.arrays_zip(found.alias("match"), F.slice(gaps, 1, F.size(found)).alias("gap"), F.slice(gaps, 2, F.size(found)).alias("next"))
    rows = F.transform(
        zipped,
        lambda x, i: F.struct(
            F.lit(kind).alias("kind"), F.lit(certain).alias("certain"), i.alias("i"), x["match"].alias("match"),
            x["gap"]["chars"].alias("gap"), x["gap"]["tail"].alias("before"), x["next"]["head"].alias("after"),
        ),
    )
    return F.when(F.size(found) > 0, rows)


def _passes(kind: Column, match: Column) -> Column:
    """The checks of each kind."""
    digits = F.regexp_replace(match, "[^0-9]", "")
    count = F.char_length(digits)
    parts = F.transform(F.split(match, r"\."), lambda p: F.regexp_replace(p, "^0+", ""))
    small = F.forall(parts, lambda p: (F.char_length(p) < 3) | ((F.char_length(p) == 3) & (p <= "255")))
    return (
        F.when(kind == "email", True)
        .when(kind == "ip", small)
        .when(kind == "card", count.between(14, 19) & F.call_function("luhn_check", digits))
        .otherwise(count.between(10, 15))
    )


def _spans(texts: DataFrame) -> DataFrame:
    """All matches of all patterns with start and end in code points and the result of the checks."""
    text = F.col("text")
    arrays = [_matches(text, k, p[k], p is _CERTAIN) for k in KINDS for p in (_CERTAIN, _CANDIDATE)]
    found = F.array_compact(F.array(*arrays))
    rows = texts.where(text.rlike(_ANY)).select("doc_id", F.explode(F.flatten(found)).alias("m")).select("doc_id", "m.*")
    upto = F.sum(F.col("gap") + F.char_length("match")).over(Window.partitionBy("doc_id", "kind", "certain").orderBy("i"))
    return rows.withColumn("end", upto).select(
        "doc_id", "kind", "certain", "match", "before", "after",
        (F.col("end") - F.char_length("match")).alias("start"), "end",
        _passes(F.col("kind"), F.col("match")).alias("passes"),
    )


def _features(spans: DataFrame) -> DataFrame:
    match, digits = F.col("match"), F.regexp_replace("match", "[^0-9]", "")
    flag = lambda c: F.coalesce(c, F.lit(False)).cast("double")
    values = {
        "kind_no": F.array_position(F.lit(list(KINDS)), F.col("kind")),
        "digits": F.char_length(digits),
        "length": F.char_length(match),
        "separators": F.char_length(F.regexp_replace(match, r"[^\x20.-]", "")),
        "luhn": flag(F.call_function("luhn_check", digits)),
        "small_parts": flag(_passes(F.lit("ip"), match)),
        "plus": flag(match.startswith("+")),
        "brackets": flag(match.contains("(")),
        "groups": F.size(F.split(match, "[^0-9]+")),
        "first_digit": F.coalesce(F.substring(digits, 1, 1).try_cast("int"), F.lit(-1)),
        "word_before": flag(F.col("before").rlike(r"[A-Za-z]$")),
        "digit_before": flag(F.col("before").rlike(r"[0-9]")),
        "digit_after": flag(F.col("after").rlike(r"[0-9]")),
    }
    return spans.withColumns({k: v.cast("double") for k, v in values.items()})


def _vectors(rows: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=_FEATURES, outputCol="features").transform(rows)


def _selected(candidates: DataFrame, certain: DataFrame) -> DataFrame:
    """Candidates that the trees take for personal data; none where the checks label only one way."""
    whole = certain.select("doc_id", "kind", "start", "end", F.col("passes").cast("double").alias("label"))
    judged = _features(candidates).join(whole, ["doc_id", "kind", "start", "end"], "left")
    labelled = judged.where("label IS NOT NULL")
    # Every labelled candidate counts, half of them in training and half for the threshold.
    # Spans of one format have equal features: they are one row, weighted by their number.
    train = F.pmod(F.xxhash64("doc_id", "start"), F.lit(2)) == 0
    formats = stored(
        labelled.groupBy(*_FEATURES, "label", train.alias("train")).agg(F.count("*").cast("double").alias("spans")),
        "span_labels",
    )
    learnt, left_out = (_vectors(formats.where(c)) for c in ("train", "NOT train"))
    if learnt.select("label").distinct().count() < 2:
        return candidates.limit(0).withColumn("score", F.lit(0.0))
    trees = GBTClassifier(maxIter=8, maxDepth=4, seed=1, weightCol="spans").fit(learnt)
    score = vector_to_array("probability")[1]
    levels = trees.transform(left_out).groupBy(F.floor(score * 100).alias("level")).agg(
        F.sum(F.col("label") * F.col("spans")).alias("right"), F.sum("spans").alias("n")
    )
    threshold, right, n = 1.01, 0.0, 0
    for row in sorted(levels.collect(), reverse=True):
        right, n = right + row["right"], n + row["n"]
        if right < PRECISION * n:
            break
        threshold = row["level"] / 100
    return (
        trees.transform(_vectors(judged.where("label IS NULL")))
        .withColumn("score", score)
        .where(F.col("score") >= max(threshold, 0.5))
        .select("doc_id", "kind", "start", "end", "score")
    )


def personal_data_spans(docs: DataFrame) -> DataFrame:
    """(doc_id, kind, start, end, certain) of the personal data in ``docs``.

    Positions count code points, the end is exclusive. Certain spans are those
    of the patterns and checks. Of the others, none overlaps a certain one, and
    of two that overlap the better scored stays. A null text has none.
    """
    work_dir(docs.sparkSession)
    spans = stored(_spans(texts_of(docs)), "spans")
    certain = spans.where("certain")
    added = _selected(spans.where("NOT certain"), certain)
    both = (
        certain.where("passes")
        .select("doc_id", "kind", "start", "end", F.lit(2.0).alias("score"))
        .unionByName(added.select("doc_id", "kind", "start", "end", "score"))
    )
    # spans reach at most into their neighbours, so the best end before and the best start after decide
    earlier = Window.partitionBy("doc_id").orderBy("start", "end", "kind").rowsBetween(Window.unboundedPreceding, -1)
    later = Window.partitionBy("doc_id").orderBy("start", "end", "kind").rowsBetween(1, Window.unboundedFollowing)
    sure = F.col("score") == 2.0
    next_to = Window.partitionBy("doc_id").orderBy("start", "end", "kind")
    clear = (
        (F.coalesce(F.max(F.when(sure, F.col("end"))).over(earlier), F.lit(0)) <= F.col("start"))
        & (F.coalesce(F.min(F.when(sure, F.col("start"))).over(later), F.col("end")) >= F.col("end"))
        & ~F.coalesce((F.lag("end").over(next_to) > F.col("start")) & (F.lag("score").over(next_to) >= F.col("score")), F.lit(False))
        & ~F.coalesce((F.lead("start").over(next_to) < F.col("end")) & (F.lead("score").over(next_to) > F.col("score")), F.lit(False))
    )
    return both.withColumn("keep", sure | clear).where("keep").select("doc_id", "kind", "start", "end", sure.alias("certain"))


def corpus_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: certain spans by kind and their digest, and all spans found."""
    docs = read_table(spark, folder, "documents")
    spans = personal_data_spans(docs).withColumn("order", F.array_position(F.lit(list(KINDS)), F.col("kind")))
    listed = lambda s: F.array_join(
        F.transform(F.array_sort(s), lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ","
    )
    row = F.struct("start", "order", "kind", "end")
    count = lambda kind: F.count(F.when(F.col("certain") & (F.col("kind") == kind), 1)).alias(f"n_{kind}")
    per_doc = spans.groupBy("doc_id").agg(
        *[count(kind) for kind in KINDS],
        listed(F.collect_list(F.when(F.col("certain"), row))).alias("base"),
        listed(F.collect_list(row)).alias("spans"),
    )
    return docs.select("doc_id").join(per_doc, "doc_id", "left").select(
        "doc_id",
        *[F.coalesce(f"n_{kind}", F.lit(0)).cast("long").alias(f"n_{kind}") for kind in KINDS],
        F.sha2(F.coalesce("base", F.lit("")), 256).alias("base_sha256"),
        F.coalesce("spans", F.lit("")).alias("spans"),
    )
