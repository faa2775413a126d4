"""Elastic-net logistic regression through MLlib, reported as small tables.

MLlib fits the model (OWL-QN on the driver, each loss evaluation a
distributed tree aggregate).  Coefficients come back on the raw feature
scale, so scoring new rows is a plain column expression,
sigmoid(b + sum_j w_j x_j), evaluated in generated code without vectors.

Many penalties and folds are fitted together by ``operators.penalty_grid``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contactlab.columns import LOGISTIC_ELASTIC_NET, LOGISTIC_MAX_ITER, LOGISTIC_REG_PARAM
from contactlab.operators.partitions import fit_in_bounded_parts


def fit_logistic(
    df: DataFrame,
    label: str,
    features: list[str],
    max_iter: int = LOGISTIC_MAX_ITER,
    reg_param: float = LOGISTIC_REG_PARAM,
    elastic_net: float = LOGISTIC_ELASTIC_NET,
    n_rows: int | None = None,
) -> PipelineModel:
    """Assemble ``features`` in order and fit binomial logistic regression on ``label``.

    Standardized for the penalty, with intercept.  NULL or NaN features raise,
    and so does an input without rows (``n_rows``, when the caller already
    counted them, saves a count).
    """
    n_rows = df.count() if n_rows is None else n_rows
    if n_rows == 0:
        raise ValueError("no rows to fit logistic regression on")
    assembler = VectorAssembler(inputCols=list(features), outputCol="_features", handleInvalid="error")
    lr = LogisticRegression(
        featuresCol="_features",
        labelCol="_label",
        maxIter=max_iter,
        regParam=reg_param,
        elasticNetParam=elastic_net,
        family="binomial",
        standardization=True,
        fitIntercept=True,
    )
    data = df.select(F.col(label).cast("double").alias("_label"), *features)
    return fit_in_bounded_parts(Pipeline(stages=[assembler, lr]), data, n_rows)


def classifier(model: PipelineModel) -> LogisticRegressionModel:
    return model.stages[-1]


def probability(model: PipelineModel, features: list[str]) -> Column:
    """Probability of class 1 from the raw feature columns."""
    lr = classifier(model)
    return sigmoid(float(lr.intercept), lr.coefficients.toArray(), features)


def sigmoid(intercept: float, coefficients: Sequence[float], features: list[str]) -> Column:
    z = F.lit(float(intercept))
    for name, w in zip(features, coefficients, strict=True):
        z = z + F.col(name).cast("double") * F.lit(float(w))
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))


def weights(spark: SparkSession, model: PipelineModel, features: list[str]) -> DataFrame:
    lr = classifier(model)
    rows = [(f, float(w)) for f, w in zip(features, lr.coefficients.toArray())]
    rows.append(("intercept", float(lr.intercept)))
    return spark.createDataFrame(rows, "term string, weight double")


def objective_history(spark: SparkSession, model: PipelineModel) -> DataFrame:
    hist = classifier(model).summary.objectiveHistory
    return spark.createDataFrame([(i, float(v)) for i, v in enumerate(hist)], "iteration int, objective double")


def coefficient_matrix(model: PipelineModel, features: list[str]) -> list[tuple[int, str, float]]:
    """(class_index, term, weight) rows of the coefficient matrix and intercept vector."""
    lr = classifier(model)
    m = lr.coefficientMatrix.toArray()
    b = lr.interceptVector.toArray()
    rows = []
    for k in range(m.shape[0]):
        rows += [(k, f, float(m[k, j])) for j, f in enumerate(features)]
        rows.append((k, "intercept", float(b[k])))
    return rows
