"""URL filters: host and path rules first, then gradient-boosted trees on lexical features for the rest.

The trees learn from the URLs that a rule decides. A suffix counts by its share of blocked ones if rules decide
both ways there, and else by the share of all, so that its verdicts do not follow from it alone. Everything runs as DataFrame expressions and MLlib.

Defined cases: a null URL, or one without ``://``, has an empty host and path, fits no rule and is judged by
the trees; without decided URLs of both kinds the rest is allowed; other columns play no part.
"""

from __future__ import annotations

import string

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Decided URLs of each verdict that the trees learn from.
SAMPLE_ROWS = 5000
FEATURES = ["length", "host_length", "depth", "labels", "digits", "entropy", "parameters", "hyphens", "suffix_blocked"]


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; empty without ``://``."""
    host = F.coalesce(F.regexp_extract(url, r"://([^/?#]*)", 1), F.lit(""))
    path = F.coalesce(F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1), F.lit(""))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def match_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule (``host/path``) that fits the host or a domain above it and begins the path; else null."""
    fits = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        domain, slash, start = rule.partition("/")
        fits.append(F.when(((host == domain) | host.endswith("." + domain)) & path.startswith(slash + start), F.lit(rule)))
    return F.coalesce(*fits) if fits else F.lit(None).cast("string")


def lexical_features(urls: DataFrame) -> DataFrame:
    """``urls`` (with ``url``, ``host``, ``path``) and their lexical features; the suffix is the host's last label."""
    url, size = F.coalesce("url", F.lit("")), F.greatest(F.length(F.coalesce("url", F.lit(""))), F.lit(1))
    share = lambda c: (F.length(url) - F.length(F.replace(url, c, F.lit("")))) / size
    entropy = F.aggregate(F.array_distinct(F.split(url, "")), F.lit(0.0), lambda total, c: F.when(
        c == "", total).otherwise(total - share(c) * F.log2(F.greatest(share(c), F.lit(1e-9)))))
    return urls.select(
        "*", F.substring_index("host", ".", -1).alias("suffix"), size.cast("double").alias("length"),
        F.length("host").cast("double").alias("host_length"), F.regexp_count("path", F.lit("/")).cast("double").alias("depth"),
        F.regexp_count("host", F.lit(r"\.")).cast("double").alias("labels"),
        (F.length(F.regexp_replace(url, "[^0-9]", "")) / size).alias("digits"), entropy.alias("entropy"),
        F.regexp_count(url, F.lit("[?&][^=&#]*=")).cast("double").alias("parameters"),
        F.regexp_count(url, F.lit("-")).cast("double").alias("hyphens"))


def judge_urls(pages: DataFrame, rules: dict[str, str], key: str = "page_id", url: str = "url", rows: int = SAMPLE_ROWS) -> DataFrame:
    """``key``, ``host``, ``path``, the ``rule`` that fits and the ``verdict`` (allow or block) for every row.

    ``rules`` gives the verdict of each rule, for curated lists of up to a few hundred.
    """
    host, path = split_url(F.col(url))
    parts = pages.select(F.col(key).alias("key"), F.col(url).alias("url"), host.alias("host"), path.alias("path"))
    blocks = F.col("rule").isin([r for r, verdict in rules.items() if verdict == "block"])
    found = lexical_features(parts.withColumn("rule", match_rule(F.col("host"), F.col("path"), rules)))
    decided = found.where("rule is not null").withColumn("y", blocks.cast("double"))
    order = [F.xxhash64("url"), F.col("url"), F.col("key")]
    sample = decided.where("y = 0").orderBy(*order).limit(rows).unionByName(
        decided.where("y = 1").orderBy(*order).limit(rows)).repartition(4, "url").checkpoint()
    # Decided URLs have the suffixes of the rules, so these are few. One with a single verdict tells of its rules only.
    counts = decided.groupBy("suffix").agg(F.sum("y").alias("blocked"), F.count("*").alias("n")).checkpoint()
    rate = (F.col("blocked") + 0.5) / (F.col("n") + 1)
    overall = counts.agg(F.coalesce(F.sum("blocked"), F.lit(0.0)).alias("blocked"), F.coalesce(F.sum("n"), F.lit(0)).alias("n")).select(rate).first()[0]
    rates = counts.where("blocked > 0 and blocked < n").select("suffix", rate.alias("suffix_blocked"))
    with_rate = lambda df: df.join(F.broadcast(rates), "suffix", "left").fillna(overall, ["suffix_blocked"])
    if sample.select("y").distinct().count() == 2:
        vectors = VectorAssembler(inputCols=FEATURES, outputCol="x")
        trees = GBTClassifier(featuresCol="x", labelCol="y", maxIter=15, maxDepth=4, seed=3).fit(vectors.transform(with_rate(sample)))
        scored = trees.transform(vectors.transform(with_rate(found)))
    else:
        scored = found.withColumn("prediction", F.lit(0.0))
    blocked = F.when(F.col("rule").isNotNull(), blocks).otherwise(F.col("prediction") == 1)
    return scored.select(F.col("key").alias(key), "host", "path", "rule", F.when(blocked, "block").otherwise("allow").alias("verdict"))
