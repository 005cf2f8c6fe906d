"""Filtering URLs by host and path rules, and by boosted trees where no rule fits.

The URLs that rules decide are the labelled examples. The trees see only the
URL's form: its length, depth, digits, entropy and parameters, and how often
URLs under the same domain were blocked.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .stored import stored

FOLDS = 5

Rule = tuple[str, str, bool]  # host, path, whether it allows

FEATURES = ["length", "host_length", "labels", "hyphens", "depth", "digits", "entropy", "parameters", "domain_blocked"]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host (A-Z lower-cased) and the path of a URL; both empty without ``://``."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    lowered = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return lowered, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def rule_for(host: Column, path: Column, rules: Sequence[Rule]) -> tuple[Column, Column]:
    """The longest rule for the host or a domain above it whose path starts the URL's, and whether it allows."""
    name = allows = F.lit(None)
    for rule_host, rule_path, allow in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((host == rule_host) | host.endswith(f".{rule_host}")) & path.startswith(rule_path)
        name = F.when(fits, rule_host + rule_path).otherwise(name)
        allows = F.when(fits, allow).otherwise(allows)
    return name.cast("string"), allows.cast("boolean")


def _features(pages: DataFrame) -> DataFrame:
    """Lexical features of ``url``, ``host`` and ``path``; all 0 for an empty URL."""
    url = F.coalesce("url", F.lit(""))
    size = F.greatest(F.length(url), F.lit(1))
    count = lambda text, pattern: F.regexp_count(text, F.lit(pattern)).cast("double")
    share = lambda c: (F.length(url) - F.length(F.replace(url, c))) / size
    letters = F.array_distinct(F.split(url, ""))
    return pages.withColumns({
        "length": F.length(url).cast("double"),
        "host_length": F.length("host").cast("double"),
        "labels": count(F.col("host"), "[^.]+"),
        "hyphens": count(F.col("host"), "-"),
        "depth": count(F.col("path"), "/[^/]"),
        "digits": count(url, "[0-9]") / size,
        "entropy": F.aggregate(
            F.filter(letters, lambda c: c != ""), F.lit(0.0), lambda total, c: total - share(c) * F.log2(share(c))
        ),
        "parameters": count(F.regexp_extract(url, r"\?([^#]*)", 1), "[^&]+"),
    })


def filter_urls(pages: DataFrame, rules: Sequence[Rule], sample: int = 50_000, trees: int = 20) -> DataFrame:
    """``page_id``, ``host``, ``path``, the ``rule`` that fits (or NULL) and the ``verdict``, allow or block.

    Without a fitting rule the verdict is that of boosted trees trained on at
    most ``sample`` URLs that rules decide; how often a domain was blocked is
    counted over all of them, for a training URL over those of other folds, so
    that the trees never see its own answer. Where these hold one verdict only,
    or none, there is nothing to learn and the URL is allowed unless every
    example was blocked. NULL URLs are judged like empty ones.
    """
    host, path = host_and_path(F.col("url"))
    pages = pages.select("page_id", "url").withColumns({"host": host, "path": path})
    rule, allows = rule_for(F.col("host"), F.col("path"), rules)
    pages = pages.withColumns({"rule": rule, "allows": allows, "domain": F.substring_index("host", ".", -2)})
    labelled = pages.where("allows is not null").withColumn("label", F.when(F.col("allows"), 0.0).otherwise(1.0))
    seen = labelled.agg(F.min("label"), F.max("label"), F.avg("label")).first()
    if seen[0] == seen[1]:
        judged = pages.withColumn("blocked", F.lit(seen[0] == 1.0))
    else:
        shown = _features(labelled.orderBy(F.xxhash64("page_id", "url")).limit(sample))
        # Ten average examples keep domains with few labelled URLs near the overall rate.
        # Stored, the rates leave the join free to split a common domain over several tasks.
        folded = lambda rows: rows.withColumn("fold", F.pmod(F.hash("url", "page_id"), F.lit(FOLDS)))
        counts = stored(folded(labelled).groupBy("domain", "fold").agg(
            F.sum("label").alias("blocked"), F.count(F.lit(1)).alias("urls")
        ))
        rate = lambda blocked, urls: ((blocked + 10 * seen[2]) / (urls + 10)).alias("domain_blocked")
        rates = stored(counts.groupBy("domain").agg(rate(F.sum("blocked"), F.sum("urls"))))
        domain = Window.partitionBy("domain")  # at most FOLDS rows
        others = lambda name: F.sum(name).over(domain) - F.col(name)
        unseen = stored(counts.select("domain", "fold", rate(others("blocked"), others("urls"))))
        vectors = VectorAssembler(inputCols=FEATURES, outputCol="features")
        examples = vectors.transform(folded(shown).join(unseen, ["domain", "fold"]))
        model = GBTClassifier(maxIter=trees, maxDepth=4, seed=1).fit(examples.select("features", "label"))
        scored = model.transform(vectors.transform(
            _features(pages).join(rates, "domain", "left").fillna({"domain_blocked": seen[2]})
        ))
        judged = scored.withColumn("blocked", vector_to_array("probability")[1] > 0.5)
    blocked = F.coalesce(~F.col("allows"), F.col("blocked"))
    return judged.select("page_id", "host", "path", "rule", F.when(blocked, "block").otherwise("allow").alias("verdict"))
