"""Catalog barcodes that mistyped offer barcodes may stand for.

Two codes that are one typing error apart share a deletion key: the code itself, or what is left of
it without one of its digits. Joining on these keys finds all candidates without comparing
all pairs; the error is then confirmed exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators import catalog as cat
from ..session import stored


def check_digit_ok(code: Column) -> Column:
    """True if the digits, from the right times 1, 3, 1, 3 and so on, add up to a multiple of 10."""
    text = code.cast("string")
    digits = F.transform(F.sequence(F.lit(1), F.length(text)), lambda i: F.substr(text, -i, F.lit(1)).cast("int") * F.when(i % 2 == 0, 3).otherwise(1))
    return F.aggregate(digits, F.lit(0), lambda total, digit: total + digit) % 10 == 0


def _without(text: Column, place: Column) -> Column:
    return F.concat(F.substr(text, F.lit(1), place - 1), F.substr(text, place + 1))


def _deletion_keys(text: Column) -> Column:
    return F.array_distinct(F.concat(F.array(text), F.transform(F.sequence(F.lit(1), F.length(text)), lambda i: _without(text, i))))


def _one_error(a: Column, b: Column) -> Column:
    """One digit replaced, missing or extra, or two neighbouring digits swapped."""
    swapped = lambda i: F.concat(F.substr(a, F.lit(1), i - 1), F.substr(a, i + 1, F.lit(1)), F.substr(a, i, F.lit(1)), F.substr(a, i + 2))
    places = F.sequence(F.lit(1), F.greatest(F.length(a) - 1, F.lit(1)))
    return (F.levenshtein(a, b) == 1) | ((a != b) & (F.length(a) == F.length(b)) & F.exists(places, lambda i: swapped(i) == b))


def repair_barcodes(lines: DataFrame, catalog_entries: DataFrame) -> DataFrame:
    """Candidates (code, barcode, n_lines, n_candidates) for the wrong codes among the ``barcode`` of ``lines``.

    Wrong codes have a wrong check digit and are in no catalog row; candidates are catalog
    barcodes with a right one. ``n_lines`` counts the lines with the code.
    """
    known = cat.catalog_pairs(catalog_entries).where("barcode > 0").select("barcode").distinct()
    codes = lines.where("barcode > 0").groupBy(F.col("barcode").alias("code")).agg(F.count("*").alias("n_lines"))
    # written, as the digit by digit checks would otherwise read the cell anew for every digit
    known, codes = stored(known, "known_barcodes"), stored(codes, "offered_codes")
    wrong = codes.where(~check_digit_ok(F.col("code"))).join(known, F.col("code") == F.col("barcode"), "left_anti")
    keyed = [
        df.withColumn("key", F.explode(_deletion_keys(F.col(c).cast("string"))))
        for df, c in ((wrong, "code"), (known.where(check_digit_ok(F.col("barcode"))), "barcode"))
    ]
    # merged, as the planner takes the many keys for no larger than their codes and would broadcast them
    pairs = keyed[0].join(keyed[1].hint("merge"), "key").where(_one_error(F.col("code").cast("string"), F.col("barcode").cast("string")))
    # a code has a few hundred neighbours at most
    candidates = pairs.groupBy("code", "n_lines").agg(F.collect_set("barcode").alias("found"))
    return candidates.select("code", F.explode("found").alias("barcode"), "n_lines", F.size("found").cast("long").alias("n_candidates"))
