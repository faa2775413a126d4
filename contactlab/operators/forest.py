"""Random forests through an MLlib pipeline of indexers, forest and decoder.

The pipeline codes the label by falling frequency, marks features with few
distinct values as categorical, fits the forest on the coded label and
decodes predictions back to label text, so predictions are compared with the
labels as given.  The fitted pipeline keeps every stage.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler, VectorIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contactlab.columns import DEFAULT_SEED, FOREST_DEPTH, FOREST_MAX_CATEGORIES, FOREST_TREES
from contactlab.operators.partitions import fit_in_bounded_parts


def forest_estimator(label: str, features: str, seed: int, trees: int, depth: int) -> RandomForestClassifier:
    return RandomForestClassifier(
        labelCol=label,
        featuresCol=features,
        numTrees=trees,
        maxDepth=depth,
        seed=seed,
        impurity="gini",
        maxBins=32,
        featureSubsetStrategy="auto",
        bootstrap=True,
        subsamplingRate=1.0,
    )


def fit_forest_pipeline(
    train: DataFrame,
    label: str,
    features: list[str],
    seed: int = DEFAULT_SEED,
    trees: int = FOREST_TREES,
    depth: int = FOREST_DEPTH,
    max_categories: int | None = FOREST_MAX_CATEGORIES,
    n_rows: int | None = None,
) -> PipelineModel:
    """Fit assembler, label indexer, feature indexer, forest and decoder as one pipeline.

    ``max_categories=None`` treats every feature as continuous.  An input
    without rows raises (``n_rows``, when already counted, saves a count).
    """
    n_rows = train.count() if n_rows is None else n_rows
    if n_rows == 0:
        raise ValueError("no rows to fit the forest on")
    indexer = StringIndexer(inputCol=label, outputCol="_indexed_label", stringOrderType="frequencyDesc").fit(train)
    stages = [VectorAssembler(inputCols=list(features), outputCol="_features", handleInvalid="error"), indexer]
    feature_col = "_features"
    if max_categories:
        # a category first seen when scoring gets an index of its own instead of failing the job
        stages.append(
            VectorIndexer(
                inputCol="_features", outputCol="_indexed_features", maxCategories=max_categories, handleInvalid="keep"
            )
        )
        feature_col = "_indexed_features"
    stages.append(forest_estimator("_indexed_label", feature_col, seed, trees, depth))
    stages.append(IndexToString(inputCol="prediction", outputCol="predicted_label", labels=indexer.labels))
    return fit_in_bounded_parts(Pipeline(stages=stages), train.select(label, *features), n_rows)


def forest_of(model: PipelineModel) -> RandomForestClassificationModel:
    return [s for s in model.stages if isinstance(s, RandomForestClassificationModel)][0]


def fit_forest(
    train: DataFrame,
    label: str,
    features: list[str],
    seed: int = DEFAULT_SEED,
    trees: int = FOREST_TREES,
    depth: int = FOREST_DEPTH,
    n_rows: int | None = None,
) -> PipelineModel:
    """Forest on a numeric 0..k-1 label and continuous features (assembler + forest).

    An input without rows raises (``n_rows``, when already counted, saves a count).
    """
    n_rows = train.count() if n_rows is None else n_rows
    if n_rows == 0:
        raise ValueError("no rows to fit the forest on")
    data = train.select(F.col(label).cast("double").alias("_label"), *features)
    stages = [
        VectorAssembler(inputCols=list(features), outputCol="_features", handleInvalid="error"),
        forest_estimator("_label", "_features", seed, trees, depth),
    ]
    return fit_in_bounded_parts(Pipeline(stages=stages), data, n_rows)


def probability_of_class_1() -> Column:
    """Probability of class 1 in rows that a forest on 0/1 labels has transformed."""
    return vector_to_array(F.col("probability"))[1]


def describe_trees(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """One row per tree: tree_index, depth, n_nodes, weight."""
    rf = forest_of(model)
    rows = [(i, t.depth, t.numNodes, float(w)) for i, (t, w) in enumerate(zip(rf.trees, rf.treeWeights))]
    return spark.createDataFrame(rows, "tree_index int, depth int, n_nodes int, weight double")


def shape(model: PipelineModel) -> dict:
    rf = forest_of(model)
    return {"num_trees": rf.getNumTrees, "num_classes": rf.numClasses, "num_features": rf.numFeatures}
