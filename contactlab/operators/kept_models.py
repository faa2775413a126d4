"""Keeping fitted models: each is saved in a folder of its own and listed, so later jobs can load it.

The folder is the setting ``spark.contactlab.models.dir``; without it, models
go to the session's work folder and are listed for that session.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contactlab.runtime import read_output, work_root

log = logging.getLogger(__name__)

MODELS_DIR = "spark.contactlab.models.dir"
LISTING = T.StructType(
    [T.StructField("name", T.StringType()), T.StructField("path", T.StringType()), T.StructField("saved_at", T.TimestampType())]
)


def models_root(spark: SparkSession) -> str:
    return (spark.conf.get(MODELS_DIR, None) or f"{work_root(spark)}/contactlab/models").rstrip("/")


def keep_model(spark: SparkSession, model: PipelineModel, name: str) -> str:
    """Save every stage of ``model`` and list it under ``name``; its path.

    It is listed only once it is whole, and each entry is a folder of its own,
    so jobs can keep models side by side.
    """
    version = uuid.uuid4().hex[:16]
    path = f"{models_root(spark)}/{name}/{version}"
    model.write().save(path)
    entry = spark.range(1).select(F.lit(name).alias("name"), F.lit(path).alias("path"), F.current_timestamp().alias("saved_at"))
    entry.write.parquet(f"{models_root(spark)}/_listing/entry={version}")
    log.info("kept model %s in %s", name, path)
    return path


def kept_models(spark: SparkSession) -> DataFrame:
    """(name, path, saved_at) of every kept model."""
    return read_output(spark, f"{models_root(spark)}/_listing", LISTING).select(*LISTING.fieldNames())


def load_newest(spark: SparkSession, name: str) -> PipelineModel:
    """The model kept last under ``name``; raises if there is none."""
    newest = kept_models(spark).where(F.col("name") == name).orderBy(F.desc("saved_at")).first()
    if newest is None:
        raise LookupError(f"no model is kept under the name {name!r}")
    return PipelineModel.load(newest.path)
