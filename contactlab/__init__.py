"""contactlab: imbalanced classification of residue-pair contact data on Spark.

The library cuts the columns of interest out of wide feature exports, profiles
them (NULLs, distinct values, class balance, summary statistics), rebalances and
splits them repeatably, derives labels and features, trains naive Bayes,
logistic regression and random forest models, and evaluates model runs.  Every
step is a Spark DataFrame or MLlib job; only aggregated numbers (class counts,
feature ranges, model parameters) ever reach the driver.

Layout:

- ``sources``    reading tables, headerless CSV files and streams; writing CSV.
- ``functions``  column expressions: validity checks, label rules, seeded draws,
                 UTC calendar arithmetic.
- ``operators``  DataFrame-to-DataFrame building blocks: profiling, sampling,
                 feature preparation, models, metrics, sketches.
- ``plans``      the named queries and end-to-end jobs built from the operators.
- ``streaming``  Structured Streaming jobs over the score feed.
- ``catalog``    every named query by name; ``python -m contactlab`` runs one.
"""
