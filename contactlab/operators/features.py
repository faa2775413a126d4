"""Feature preparation: examples, min-max scaling, label and category coding."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from contactlab.functions.predicates import all_usable


@dataclass
class Examples:
    """Valid rows turned into examples, and the rows left out."""

    rows: DataFrame
    flagged: DataFrame

    def invalid_count(self) -> DataFrame:
        return self.flagged.agg(F.count_if(~F.col("_valid")).alias("n_invalid"))


def assemble_examples(
    df: DataFrame,
    features: list[str],
    label: str | None,
    label_alias: str,
    keep: list[str],
    require_label: bool = True,
) -> Examples:
    """One example per valid row: the label and an array of the features as doubles.

    A row is valid when no feature is NULL or NaN and, if ``require_label``,
    the label is not NULL.  Invalid rows are kept aside so they can be counted.
    """
    ok = all_usable(df, features)
    if label is not None and require_label:
        ok = ok & F.col(label).isNotNull()
    cols = []
    if label is not None:
        cols.append(F.col(label).alias(label_alias))
    cols.append(F.array(*[F.col(f).cast("double") for f in features]).alias("features"))
    cols += [F.col(k) for k in keep]
    flagged = df.withColumn("_valid", ok)
    return Examples(rows=flagged.where("_valid").select(*cols), flagged=flagged)


@dataclass
class FeatureRanges:
    """Per-feature minimum and maximum learned on some rows."""

    features: list[str]
    minimum: list[float]
    maximum: list[float]

    def scaled(self, clip: bool = True) -> list[Column]:
        """(x - min) / (max - min) per feature; 0.5 for a constant feature.

        With ``clip``, values outside the learned range are clipped to [0, 1].
        """
        out = []
        for f, lo, hi in zip(self.features, self.minimum, self.maximum):
            x = F.col(f).cast("double")
            if hi is None or lo is None:
                s = F.lit(None).cast("double")
            elif hi == lo:
                s = F.lit(0.5)
            else:
                s = (x - F.lit(lo)) / F.lit(hi - lo)
                if clip:
                    s = F.least(F.greatest(s, F.lit(0.0)), F.lit(1.0))
            out.append(s)
        return out

    def frame(self, spark) -> DataFrame:
        rows = [(f, lo, hi) for f, lo, hi in zip(self.features, self.minimum, self.maximum)]
        return spark.createDataFrame(rows, "feature string, min double, max double")


def fit_ranges(df: DataFrame, features: list[str]) -> FeatureRanges:
    """Learn each feature's range with one global aggregate."""
    aggs = []
    for i, f in enumerate(features):
        aggs += [F.min(F.col(f).cast("double")).alias(f"lo{i}"), F.max(F.col(f).cast("double")).alias(f"hi{i}")]
    r = df.agg(*aggs).first()
    return FeatureRanges(
        features=list(features),
        minimum=[r[f"lo{i}"] for i in range(len(features))],
        maximum=[r[f"hi{i}"] for i in range(len(features))],
    )


def frequency_index(df: DataFrame, column: str) -> DataFrame:
    """Code the non-NULL values of ``column``, as text, 0..k-1 by falling count.

    Equal counts are ordered by the text in plain character order, so '-1'
    precedes '10', which precedes '2'.  Columns: label_text, n_rows,
    label_index.  The ranking window runs over the distinct values only.
    """
    counts = (
        df.where(F.col(column).isNotNull())
        .groupBy(F.col(column).cast("string").alias("label_text"))
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
    w = Window.orderBy(F.col("n_rows").desc(), F.col("label_text").asc())
    return counts.withColumn("label_index", (F.row_number().over(w) - 1).cast("int"))


def zero_first_codes(values: DataFrame, group: list[str], value: str) -> DataFrame:
    """Category codes within each group: 0 for the value 0, then ascending.

    ``values`` holds distinct values per group; the window partitions by
    group, so each task sees only one feature's few categories.
    """
    w = Window.partitionBy(*group).orderBy((F.col(value) != F.lit(0)).asc(), F.col(value).asc())
    return values.withColumn("code", (F.row_number().over(w) - 1).cast("int"))
