"""Filtering web pages by their address: rules first, boosted trees where no rule fits.

A rule is a host and the beginning of a path, such as ``example.org/fr/``; it
fits the host and all its subdomains, and the longest rule that fits decides.
Addresses that no rule covers are judged by gradient-boosted trees on the form
of the address alone: lengths, depth, digits, entropy, parameters, and how
often addresses with the same suffix were blocked among the labelled ones.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
#: At most this many labelled addresses are learned from, drawn by a hash of the address.
MAX_TRAINING_ROWS = 20_000
#: Suffixes (the host's last label and the path's first part) with their own statistics; rarer ones share the mean.
MAX_SUFFIXES = 1_000
TREES, DEPTH = 10, 3

_AUTHORITY = r"://([^/?#]*)([^?#]*)"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, in lower case; empty without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, _AUTHORITY, 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, _AUTHORITY, 2), F.lit(""))


def has_host_word(url: str, words: list[str]) -> Column:
    """Whether the host of the column ``url`` has one of ``words`` between its dots and hyphens."""
    return F.arrays_overlap(F.split(host_of(F.col(url)), "[.-]"), F.array(*[F.lit(w) for w in words]))


def fitting_rule(rules: dict[str, str], host: Column, path: Column) -> Column:
    """The longest of ``rules`` (``host/path`` to verdict) that fits, NULL if none does."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        domain, _, start = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith("/" + start)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def _suffix(host: Column, path: Column) -> Column:
    return F.concat_ws("/", F.substring_index(host, ".", -1), F.regexp_extract(path, "^/([^/]{1,16})/", 1))


def _entropy(text: Column) -> Column:
    """Bits per character of ``text``."""

    def bits(letters: Column) -> Column:
        counts = F.transform(F.array_distinct(letters), lambda c: F.size(F.filter(letters, lambda x: x == c)).cast("double"))
        return F.aggregate(counts, F.lit(0.0), lambda total, k: total - k / F.size(letters) * F.log2(k / F.size(letters)))

    # the letters go in as a variable, so they are split once and not once for each letter
    return F.transform(F.array(F.split(text, "")), bits)[0]


def _share(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern)) / F.greatest(F.length(text), F.lit(1))


def lexical_features(url: Column, host: Column, path: Column, query: Column) -> dict[str, Column]:
    """Numbers that describe the form of an address."""
    return {
        "url_length": F.length(url),
        "host_length": F.length(host),
        "path_length": F.length(path),
        "host_depth": F.regexp_count(host, F.lit(r"\.")),
        "path_depth": F.regexp_count(path, F.lit("/")),
        "digit_share": _share(url, "[0-9]"),
        "host_digit_share": _share(host, "[0-9]"),
        "hyphens": F.regexp_count(host, F.lit("-")),
        "host_entropy": _entropy(F.substring(host, 1, 255)),
        "parameters": F.when(F.length(query) > 0, F.regexp_count(query, F.lit("&")) + 1).otherwise(0),
        "encoded": F.regexp_count(url, F.lit("%[0-9A-Fa-f]{2}")),
        "secure": url.startswith("https:").cast("int"),
    }


class UrlModel(NamedTuple):
    """Boosted trees and the blocked share of each suffix; without trees, every address gets ``prior``."""

    trees: GBTClassificationModel | None
    suffixes: dict[str, float]
    prior: float


def _assembled(urls: DataFrame, suffixes: dict[str, float], prior: float) -> DataFrame:
    """Each row of ``urls`` as the struct ``row``, so its columns clash with none added here, and its ``features``."""
    parts = urls.select(F.struct("*").alias("row"), F.coalesce(F.col("url").cast("string"), F.lit("")).alias("url"))
    url, host, path, query = F.col("url"), F.col("host"), F.col("path"), F.col("query")
    parts = parts.select("*", host_of(url).alias("host"), path_of(url).alias("path"), F.regexp_extract(url, r"\?([^#]*)", 1).alias("query"))
    known = F.lit(None).cast("double")
    if suffixes:
        known = F.try_element_at(F.create_map(*[F.lit(x) for pair in suffixes.items() for x in pair]), _suffix(host, path))
    features = lexical_features(url, host, path, query) | {"suffix_share": F.coalesce(known, F.lit(prior))}
    named = parts.select("row", *[value.cast("double").alias(name) for name, value in features.items()])
    return VectorAssembler(inputCols=list(features), outputCol="features").transform(named).select("row", "features")


def fit(labelled: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> UrlModel:
    """Learn from ``url`` and ``blocked`` (0 or 1); rows with a NULL in either are left out.

    An address counts once, whatever number of pages it has.  Suffix statistics
    come from all labelled addresses, the trees from ``max_rows`` of them.
    """
    rows = labelled.where("url IS NOT NULL AND blocked IS NOT NULL").groupBy("url").agg(F.max("blocked").cast("double").alias("blocked"))
    per_suffix = rows.groupBy(_suffix(host_of(F.col("url")), path_of(F.col("url"))).alias("suffix")).agg(
        F.count("*").alias("n"), F.sum("blocked").alias("n_blocked")
    )
    total = per_suffix.agg(F.sum("n").alias("n"), F.sum("n_blocked").alias("n_blocked")).first()
    prior = (total.n_blocked / total.n) if total.n else 0.0
    if prior in (0.0, 1.0):
        return UrlModel(None, {}, prior)
    common = per_suffix.orderBy(F.desc("n"), "suffix").limit(MAX_SUFFIXES).collect()
    suffixes = {r.suffix: (r.n_blocked + prior) / (r.n + 1) for r in common}
    sample = _assembled(rows.orderBy(F.xxhash64("url"), "url").limit(max_rows), suffixes, prior)
    trees = GBTClassifier(labelCol="blocked", maxIter=TREES, maxDepth=DEPTH, stepSize=0.2, seed=13)
    return UrlModel(trees.fit(sample.select("features", "row.blocked")), suffixes, prior)


def blocked_probability(urls: DataFrame, model: UrlModel) -> DataFrame:
    """``urls`` with the column ``blocked_probability`` of each ``url``; a NULL one is judged as empty."""
    if model.trees is None:
        return urls.withColumn("blocked_probability", F.lit(model.prior))
    scored = model.trees.transform(_assembled(urls.drop("blocked_probability"), model.suffixes, model.prior))
    return scored.select("row.*", vector_to_array("probability")[1].alias("blocked_probability"))


def judge(pages: DataFrame, rules: dict[str, str], labelled: DataFrame | None = None) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` of each ``url``.

    ``rules`` maps ``host/path`` to ``allow`` or ``block``.  The trees learn from
    ``labelled`` (``url``, ``blocked``); by default from those pages that a rule
    decides, so the rules spread to addresses of the same form.  A NULL address
    or one without ``://`` has an empty host and path.  Other columns are kept;
    columns already named like one of the four, or like the ``blocked_probability``
    that comes with them, are replaced.
    """
    url = F.col("url").cast("string")
    own = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    ruled = pages.select(*own, host_of(url).alias("host"), path_of(url).alias("path"))
    ruled = ruled.withColumn("rule", fitting_rule(rules, F.col("host"), F.col("path")))
    by_rule = F.lit(None).cast("string")
    for rule, verdict in rules.items():
        by_rule = F.when(F.col("rule") == rule, F.lit(verdict)).otherwise(by_rule)
    if labelled is None:
        labelled = ruled.where("rule IS NOT NULL").select("url", (by_rule == BLOCK).cast("int").alias("blocked"))
    scored = blocked_probability(ruled, fit(labelled))
    by_trees = F.when(F.col("blocked_probability") >= 0.5, BLOCK).otherwise(ALLOW)
    return scored.withColumn("verdict", F.coalesce(by_rule, by_trees))
