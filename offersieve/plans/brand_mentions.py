"""Restricted brands named anywhere in offer descriptions, also those of several words.

A phrase index leads from a brand's first word to the brand. Each description is cut
into its words once; a word that starts a brand is followed by as many further words as
the brand has, and the two texts are compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import cells as C
from ..operators import offers
from .pipeline import Screening

# What a word is made of: letters, combining marks and digits. Every other sign but the space stands alone.
_SIGN = r"\p{L}\p{M}\p{Nd}"
_WORD_STARTS = rf"(?<![{_SIGN}])(?=[{_SIGN}])|(?=[^{_SIGN} ])"


def _words(text: F.Column) -> F.Column:
    """The words of a normalized text, each with the space behind it."""
    return F.split(text, _WORD_STARTS)


def brand_mentions(lines: DataFrame, brands: DataFrame) -> DataFrame:
    """One row (offer_id, row_no, brand) per line and brand that its ``description`` names.

    Case and runs of white space don't matter, accents and punctuation do. A brand counts where no
    letter, mark or digit stands directly beside it, unless the place lies inside that of a longer brand.
    """
    brand = C.normalize_name(F.col("brand"))
    index = brands.select(brand.alias("brand")).where("brand != ''").distinct().select(
        "brand", F.rtrim(F.get(_words(F.col("brand")), F.lit(0))).alias("word"), F.size(_words(F.col("brand"))).alias("n_words")
    )
    words = lines.select("offer_id", "row_no", _words(C.normalize_name(F.col("description"))).alias("words"))
    placed = words.select("*", F.posexplode("words").alias("start", "first")).withColumn("word", F.rtrim("first")).drop("first")
    end = F.col("start") + F.col("n_words")
    before, after = F.get("words", F.col("start") - 1), F.get("words", end)
    last = F.get("words", end - 1)
    # matters for brands that start or end with another sign: a word could touch them
    touched = before.rlike(f"[{_SIGN}]$") | (~last.endswith(" ") & after.rlike(f"^[{_SIGN}]"))
    text = F.rtrim(F.array_join(F.slice("words", F.col("start") + 1, F.col("n_words")), ""))
    named = (
        placed.join(index, "word")
        .where((text == F.col("brand")) & ~F.coalesce(touched, F.lit(False)))
        .select("offer_id", "row_no", "brand", "start", end.alias("end"))
    )
    outer = Window.partitionBy("offer_id", "row_no").orderBy("start", F.desc("end")).rowsBetween(Window.unboundedPreceding, -1)
    return (
        named.withColumn("covered_to", F.max("end").over(outer))
        .where("covered_to IS NULL OR covered_to < end")
        .select("offer_id", "row_no", "brand")
        .distinct()
    )


def brands_in_descriptions(spark: SparkSession, folder: str) -> DataFrame:
    """Restricted brands that descriptions name, and whether the exact brand check missed the line."""
    s = Screening.read(spark, folder)
    mentions = brand_mentions(s.typed, s.inputs.brand_restrictions)
    checked = offers.mark_lines(s.typed, s.deny, s.params.min_qty).select("offer_id", "row_no", (~F.col("denied")).alias("missed"))
    return mentions.join(checked, ["offer_id", "row_no"])
