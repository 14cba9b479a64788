"""Filtering URLs by fixed host rules and by rules mined from labels.

Token combinations that often occur in the URLs of bad pages are mined with
Spark's FP-growth and kept if frequent and reliable enough. A URL looks its
rules up by their rarest token.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# (host, path start, verdict); a host stands for its subdomains too.
HOST_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]

MIN_SUPPORT = 0.01
MIN_CONFIDENCE = 0.6

# Item that marks the URL of a bad page; no URL token looks like it.
_BAD = "bad page"


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty for NULL or a URL without ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    path = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1)
    lower = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(lower, F.lit("")), F.coalesce(path, F.lit(""))


def host_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """The longest of ``rules`` that fits, as a struct of ``rule`` and ``verdict``; NULL if none does."""
    ordered = sorted(rules, key=lambda r: len(r[0] + r[1]), reverse=True)
    fits = [F.when((F.concat(F.lit("."), host).endswith("." + name)) & path.startswith(start),
                   F.struct(F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict")))
            for name, start, verdict in ordered]
    return F.coalesce(*fits)


def url_tokens(host: Column, path: Column, url: Column) -> Column:
    """Distinct tokens: the host and its parent domains, path words without numbers, and query keys."""
    labels = F.split(host, r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda i: F.concat(F.lit("host "), F.array_join(F.slice(labels, i, F.size(labels)), ".")))
    words = F.transform(F.regexp_extract_all(path, F.lit(r"[^/\d._-]+"), F.lit(0)), lambda w: F.concat(F.lit("path "), w))
    keys = F.transform(F.regexp_extract_all(url, F.lit(r"[?&]([^=&#]+)"), F.lit(1)), lambda k: F.concat(F.lit("key "), k))
    return F.array_distinct(F.concat(domains, words, F.coalesce(keys, F.array().cast("array<string>"))))


def mine_rules(
    labelled: DataFrame, min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Token combinations of bad URLs: ``tokens``, ``confidence`` and ``rarest``, the token to look them up by.

    ``labelled`` has ``tokens`` (distinct strings) and ``bad`` (boolean;
    NULL rows are left out). All rows are mined.
    """
    known = labelled.where("bad IS NOT NULL")
    items = known.select(F.when(F.col("bad"), F.array_append("tokens", F.lit(_BAD))).otherwise(F.col("tokens")).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(items)
    rules = (model.associationRules.where(F.col("consequent") == F.array(F.lit(_BAD)))
             .select(F.col("antecedent").alias("tokens"), "confidence"))
    counts = (model.freqItemsets.where(F.size("items") == 1)
              .select(F.element_at("items", 1).alias("token"), F.col("freq").alias("freq")))
    rarest = (rules.select("tokens", "confidence", F.explode("tokens").alias("token")).join(counts, "token")
              .groupBy("tokens", "confidence").agg(F.min(F.struct("freq", "token")).alias("first")))
    return rarest.select("tokens", "confidence", F.col("first.token").alias("rarest"))


def judge_urls(
    pages: DataFrame, labelled_urls: DataFrame, host_rules: list[tuple[str, str, str]] = HOST_RULES,
    min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """A verdict on each page's URL.

    ``pages`` has ``page_id`` and ``url``; ``labelled_urls`` has ``url`` and
    ``bad``. Returns ``page_id``, ``host``, ``path``, ``rule`` (the host rule
    that decided, else NULL), ``verdict`` (``allow`` or ``block``) and
    ``confidence`` (of the mined rule that blocked, else NULL), one row per
    input row. Without a host rule a URL is blocked when a mined rule fits. A
    NULL URL has no tokens and is allowed, as is everything if no label is
    bad or there are no labels.
    """
    host, path = split_url(F.col("url"))
    parts = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    parts = parts.withColumn("fixed", host_rule(F.col("host"), F.col("path"), host_rules))
    tokens = url_tokens(host, path, F.col("url")).alias("tokens")
    rules = mine_rules(labelled_urls.where("url IS NOT NULL").select(tokens, "bad"), min_support, min_confidence)
    urls = parts.where("fixed IS NULL AND url IS NOT NULL").select("url").distinct().select("url", tokens)
    hits = (urls.select("url", "tokens", F.explode("tokens").alias("rarest"))
            .join(rules.withColumnRenamed("tokens", "needed"), "rarest")
            .where(F.size(F.array_except("needed", "tokens")) == 0)
            .groupBy("url").agg(F.max("confidence").alias("confidence")))
    verdict = F.coalesce("fixed.verdict", F.when(F.col("confidence").isNotNull(), "block"), F.lit("allow"))
    return parts.join(hits, "url", "left").select(
        "page_id", "host", "path", F.col("fixed.rule").alias("rule"), verdict.alias("verdict"), "confidence")


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Verdicts on every page URL, with rules mined from the labels of the documents the URLs name.

    A page's URL ends in the id of its document; a document of low quality
    or marked toxic makes its URL a bad one.
    """
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select(
        "doc_id", ((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("bad"))
    numbered = pages.withColumn("doc_id", F.regexp_extract("url", r"://[^/?#]*/(?:[^/?#]*/)*(\d{1,18})", 1).try_cast("long"))
    return judge_urls(pages, numbered.join(labels, "doc_id").select("url", "bad"))
