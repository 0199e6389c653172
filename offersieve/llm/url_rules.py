"""Allow or block pages by their URL: fixed rules, and rules mined from what these decide.

URLs that a fixed rule judges are labelled examples. FP-growth finds the
combinations of URL tokens that occur often with a verdict; those of high
confidence become rules. Tokens that occur in just the same labelled URLs are one item, since the
examples can't tell them apart; so a long path doesn't give a rule for every
subset of its parts. An inverted index from item to mined rules judges the
other URLs: a rule applies when a token of each of its items is there, and the most
confident one decides. URLs with the same tokens are matched once.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import stored, work_dir
from .tables import read_table

#: Verdict by host and start of the path; a rule holds for subdomains too, the longest that fits wins.
RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)
DEFAULT = "allow"
SUPPORT, CONFIDENCE = 0.005, 0.9

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def with_host_and_path(pages: DataFrame) -> DataFrame:
    """Add host (A-Z lower-cased) and path of ``url``; both empty where it is null or has no ``://``."""
    url = F.coalesce("url", F.lit(""))
    host = F.translate(F.regexp_extract(url, _URL, 1), _UPPER, _LOWER)
    return pages.withColumns({"host": host, "path": F.regexp_extract(url, _URL, 2)})


def _fixed(rules: tuple[tuple[str, str, str], ...], value) -> Column:
    """``value(rule)`` of the longest rule that fits host and path, else null."""
    chosen = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r[0]) + len(r[1])):
        host, path, _ = rule
        fits = ((F.col("host") == host) | F.col("host").endswith(f".{host}")) & F.col("path").startswith(path)
        chosen = F.when(fits, F.lit(value(rule))).otherwise(chosen)
    return chosen


def url_tokens() -> Column:
    """Distinct tokens of a URL: its domains and the parts of its path, digits written as 0."""
    labels = F.transform(F.split("host", r"\."), lambda x: F.concat(F.lit("host:"), x))
    parts = F.transform(F.split("path", "[/._-]+"), lambda x: F.concat(F.lit("path:"), F.regexp_replace(x, "[0-9]+", "0")))
    return F.array_sort(F.array_distinct(F.filter(F.concat(labels, parts), lambda x: ~x.endswith(":"))))


def url_items(labelled: DataFrame) -> DataFrame:
    """(token, item): tokens in the same URLs of ``labelled`` share an item, named by the first of them."""
    url = F.xxhash64("tokens").cast("decimal(38,0)")
    seen = labelled.select(F.explode("tokens").alias("token"), url.alias("url")).groupBy("token")
    places = seen.agg(F.count("*").alias("n"), F.sum("url").alias("urls"))
    names = places.groupBy("n", "urls").agg(F.min("token").alias("item"))
    return places.join(names, ["n", "urls"]).select("token", "item")


def with_items(token_sets: DataFrame, items: DataFrame) -> DataFrame:
    """Add the distinct ``items`` of ``tokens``; rows without any are left out."""
    named = token_sets.select("tokens").distinct().select("tokens", F.explode("tokens").alias("token")).join(items, "token")
    # written first, so that Spark can split the join where very many URLs have the same tokens
    sets = stored(named.groupBy("tokens").agg(F.array_sort(F.collect_set("item")).alias("items")), "url_item_sets")
    return token_sets.join(sets, "tokens")


def mine_rules(labelled: DataFrame, support: float = SUPPORT, confidence: float = CONFIDENCE) -> DataFrame:
    """(rule_id, items, verdict, confidence) mined from ``labelled`` (items, verdict).

    A rule is dropped if one with fewer items and the same verdict is as confident.
    """
    items = labelled.select(F.array_append("items", F.concat(F.lit("verdict:"), "verdict")).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=support, minConfidence=confidence).fit(items)
    rules = stored(
        model.associationRules.where(F.col("consequent")[0].startswith("verdict:"))
        .select(
            F.xxhash64(F.array_sort("antecedent"), "consequent").alias("rule_id"),
            F.array_sort("antecedent").alias("items"),
            F.expr("substring(consequent[0], 9)").alias("verdict"),
            "confidence",
        ),
        "url_rules",
    )
    index = rules.select("rule_id", "verdict", "confidence", F.size("items").alias("size"), F.explode("items").alias("item"))
    small = index.select(F.col("rule_id").alias("by"), F.col("verdict").alias("v"), F.col("confidence").alias("c"), F.col("size").alias("s"), "item")
    implied = (
        index.join(small, "item")
        .where("v = verdict AND c >= confidence AND s < size")
        .groupBy("rule_id", "by")
        .agg(F.count("*").alias("shared"), F.first("s").alias("s"))
        .where("shared = s")
    )
    return rules.join(implied, "rule_id", "left_anti")


def judge_urls(pages: DataFrame, rules: tuple[tuple[str, str, str], ...] = RULES, default: str = DEFAULT) -> DataFrame:
    """``pages`` with host, path, rule (the fixed rule that decided, like ``org/``, else null) and verdict.

    Without labelled URLs nothing is mined and ``default`` decides what no fixed
    rule does. A null url has an empty host and path. Each row is judged alone;
    columns that already have one of these names, tokens, fixed or mined are left out.
    """
    work_dir(pages.sparkSession)
    own = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict", "tokens", "fixed", "mined")]
    parsed = with_host_and_path(pages.select(own)).withColumns(
        {"rule": _fixed(rules, lambda r: r[0] + r[1]), "fixed": _fixed(rules, lambda r: r[2]), "tokens": url_tokens()}
    )
    labelled = parsed.where("fixed IS NOT NULL").select("tokens", F.col("fixed").alias("verdict"))
    token_sets = stored(parsed.where("fixed IS NULL").select("tokens").distinct(), "url_tokens")
    if labelled.isEmpty():
        found = token_sets.select("tokens", F.lit(default).alias("mined"))
    else:
        items = stored(url_items(labelled), "url_items")
        mined = mine_rules(with_items(labelled, items))
        index = mined.select("rule_id", "verdict", "confidence", F.size("items").alias("size"), F.explode("items").alias("item"))
        found = (
            with_items(token_sets, items)
            .select("tokens", F.explode("items").alias("item"))
            .join(index, "item")
            .groupBy("tokens", "rule_id", "size", "verdict", "confidence")
            .agg(F.count("*").alias("shared"))
            .where("shared = size")
            .groupBy("tokens")
            .agg(F.max_by("verdict", F.struct("confidence", "size", "verdict")).alias("mined"))
        )
    return parsed.join(found, "tokens", "left").select(
        *own, "host", "path", "rule", F.coalesce("fixed", "mined", F.lit(default)).alias("verdict")
    )


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdicts on the URLs of all pages."""
    return judge_urls(read_table(spark, folder, "pages").select("page_id", "url")).select(
        "page_id", "host", "path", "rule", "verdict"
    )
