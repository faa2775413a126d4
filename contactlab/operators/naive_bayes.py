"""Multinomial naive Bayes on min-max scaled features, as Spark aggregates.

Fitting is one grouped aggregate: per class the row count, the feature sums
and the feature extremes.  With smoothing L, K classes, d features, n rows,
n_k rows of class k and S_kj the sum of scaled feature j in class k:

    log_prior(k) = ln((n_k + L) / (n + K L))
    theta(k, j)  = ln((S_kj + L) / (sum_j S_kj + d L))

Scoring is a plain column expression, a_k = log_prior(k) + sum_j x_j theta(k, j),
evaluated inside whole-stage code generation; the model is K x (d + 1)
numbers, so it travels inside the plan as literals.
"""

from __future__ import annotations

import json
import math
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contactlab.operators.features import FeatureRanges


@dataclass
class NaiveBayesModel:
    labels: list  # class values in index order (ties in prediction go to the lower index)
    counts: list[int]
    log_prior: list[float]
    theta: list[list[float]]
    ranges: FeatureRanges
    smoothing: float

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, text: str) -> NaiveBayesModel:
        values = json.loads(text)
        return cls(**values | {"ranges": FeatureRanges(**values["ranges"])})

    @property
    def features(self) -> list[str]:
        return self.ranges.features

    def log_scores(self, clip: bool = True) -> list[Column]:
        xs = self.ranges.scaled(clip=clip)
        out = []
        for lp, th in zip(self.log_prior, self.theta):
            a = F.lit(lp)
            for x, t in zip(xs, th):
                a = a + x * F.lit(t)
            out.append(a)
        return out

    def predicted_index(self, clip: bool = True) -> Column:
        """Index of the most likely class; ties go to the lower index.  NULL without classes."""
        a = self.log_scores(clip)
        if not a:
            return F.lit(None).cast("int")
        if len(a) == 1:
            return F.lit(0)
        if len(a) == 2:
            return F.when(a[1] > a[0], F.lit(1)).otherwise(F.lit(0))
        arr = F.array(*a)
        return (F.array_position(arr, F.array_max(arr)) - 1).cast("int")

    def predicted_label(self, clip: bool = True) -> Column:
        if not self.labels:
            return F.lit(None)
        labels = F.array(*[F.lit(v) for v in self.labels])
        return F.element_at(labels, self.predicted_index(clip) + 1)

    def probability_of_label(self, value, clip: bool = True) -> Column:
        """Posterior probability of the class ``value``; NULL if the model never saw it."""
        if value not in self.labels:
            return F.lit(None).cast("double")
        return self.probability_of(self.labels.index(value), clip)

    def probability_of(self, index: int, clip: bool = True) -> Column:
        """Posterior probability of class ``index``, computed stably."""
        a = self.log_scores(clip)
        denom = F.lit(0.0)
        for k, ak in enumerate(a):
            denom = denom + F.exp(ak - a[index])
        return F.lit(1.0) / denom

    def params(self, spark, label_name: str = "class_value", label_type: str = "int") -> DataFrame:
        rows = []
        for v, lp, th in zip(self.labels, self.log_prior, self.theta):
            rows.append((v, "log_prior", lp))
            rows += [(v, f, t) for f, t in zip(self.features, th)]
        return spark.createDataFrame(rows, f"{label_name} {label_type}, term string, value double")


def class_feature_stats(df: DataFrame, label: str, features: list[str], by: list[str] | None = None) -> list:
    """Per (``by``..., class): row count and the sum, minimum and maximum of each feature.

    One grouped aggregate with map-side partial aggregation; the result has
    one row per group and class, so it is collected.
    """
    aggs = [F.count(F.lit(1)).alias("n")]
    for i, f in enumerate(features):
        x = F.col(f).cast("double")
        aggs += [F.sum(x).alias(f"s{i}"), F.min(x).alias(f"lo{i}"), F.max(x).alias(f"hi{i}")]
    return df.groupBy(*(by or []), label).agg(*aggs).collect()


def model_from_stats(
    per_class: dict, features: list[str], smoothing: float, labels: list | None = None
) -> NaiveBayesModel:
    """Naive Bayes with ranges learned on the same rows, from per-class statistics.

    Each training value lies inside the range learned on those rows, so the
    sum of scaled values of class k is (sum_k x - n_k min) / (max - min),
    or 0.5 n_k for a constant feature.  ``labels`` fixes the class order
    (e.g. by frequency); by default classes are ordered by value.
    """
    if labels is None:
        labels = sorted(per_class)
    else:
        labels = [v for v in labels if v in per_class]
    d = len(features)
    lo = [min(per_class[v][f"lo{i}"] for v in labels) if labels else None for i in range(d)]
    hi = [max(per_class[v][f"hi{i}"] for v in labels) if labels else None for i in range(d)]
    ranges = FeatureRanges(list(features), lo, hi)
    n = sum(per_class[v]["n"] for v in labels)
    k_count = len(labels)
    counts, log_prior, theta = [], [], []
    for v in labels:
        r = per_class[v]
        nk = r["n"]
        sums = []
        for i in range(d):
            if hi[i] == lo[i]:
                sums.append(0.5 * nk)
            else:
                sums.append((r[f"s{i}"] - nk * lo[i]) / (hi[i] - lo[i]))
        total = sum(sums)
        counts.append(nk)
        log_prior.append(math.log((nk + smoothing) / (n + k_count * smoothing)))
        theta.append([math.log((s + smoothing) / (total + d * smoothing)) for s in sums])
    return NaiveBayesModel(labels, counts, log_prior, theta, ranges, smoothing)


def fit_scaled_naive_bayes(
    df: DataFrame,
    label: str,
    features: list[str],
    smoothing: float,
    labels: list | None = None,
) -> NaiveBayesModel:
    """Fit ranges and naive Bayes on the same rows with one grouped aggregate."""
    per_class = {r[label]: r for r in class_feature_stats(df, label, features)}
    return model_from_stats(per_class, features, smoothing, labels)
