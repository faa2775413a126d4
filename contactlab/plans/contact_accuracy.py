"""How accurate is naive Bayes on held-out pairs after balancing the training rows?

The flagship job: valid class-file rows are split 80/20 at random; in train
only, every contact is kept and non-contacts are kept with probability
min(1, n1/n0), so the classes are about even while the test rows keep the
real class mix.  Features are scaled to the balanced train range (clipped to
[0, 1]), multinomial naive Bayes is fitted with smoothing 1.3, and each test
row gets its most likely class.

Cost: three scans of the narrow class table (train class counts; per-class
sums and ranges of the balanced train rows; scoring the test rows), each a
pruned Parquet scan with partial aggregation and a shuffle of a few rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contactlab.columns import CLASS, DEFAULT_SEED, FEATURES, NB_SMOOTHING_CLASS, TRAIN_FRACTION
from contactlab.functions.predicates import all_usable
from contactlab.operators.naive_bayes import fit_scaled_naive_bayes
from contactlab.operators.sampling import class_counts, random_split, stratified_sample, undersample_fraction
from contactlab.sources.tables import read_table


def balanced_parts(
    pairs: DataFrame, seed: int = DEFAULT_SEED, train_fraction: float = TRAIN_FRACTION
) -> tuple[DataFrame, DataFrame]:
    """Valid rows split at random; the train part balanced, the test part as is."""
    cols = FEATURES + [CLASS]
    split = random_split(pairs.select(*cols), [train_fraction, 1 - train_fraction], seed)
    valid = split.where(all_usable(pairs, FEATURES) & F.col(CLASS).isNotNull())
    train = valid.where(F.col("split") == "train")
    test = valid.where(F.col("split") == "test")
    counts = class_counts(train, CLASS)
    p = undersample_fraction(counts, 1, 0, "balanced")
    return stratified_sample(train, CLASS, {1: 1.0, 0: p}, seed), test


def balanced_naive_bayes_accuracy(
    pairs: DataFrame,
    seed: int = DEFAULT_SEED,
    smoothing: float = NB_SMOOTHING_CLASS,
    train_fraction: float = TRAIN_FRACTION,
) -> DataFrame:
    """(n_train, n_test, n_correct, accuracy) of balanced naive Bayes on ``pairs``."""
    balanced, test = balanced_parts(pairs, seed, train_fraction)
    model = fit_scaled_naive_bayes(balanced, CLASS, FEATURES, smoothing, labels=[0, 1])
    n_train = sum(model.counts)
    scored = test.select(F.col(CLASS), model.predicted_label().alias("prediction"))
    return scored.agg(
        F.lit(n_train).cast("bigint").alias("n_train"),
        F.count(F.lit(1)).alias("n_test"),
        F.count_if(F.col("prediction") == F.col(CLASS)).alias("n_correct"),
    ).select(
        "n_train",
        "n_test",
        "n_correct",
        F.try_divide(F.col("n_correct").cast("double"), F.col("n_test").cast("double")).alias("accuracy"),
    )


def entry_contact_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out accuracy of naive Bayes trained on balanced class-file rows: n_train, n_test, n_correct, accuracy."""
    return balanced_naive_bayes_accuracy(read_table(spark, data_dir, "pair_class"))
