"""Session-level helpers: where jobs keep checkpoints and written tables."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def work_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints, stream state and tables a job writes.

    This is the cluster's ``spark.checkpoint.dir``.  When the session has none
    (a bare local session), a folder under the SQL warehouse is registered as
    the checkpoint directory and used from then on.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        spark.sparkContext.setCheckpointDir(warehouse.rstrip("/") + "/contactlab-checkpoints")
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A path under ``work_root`` that no earlier run has used."""
    return f"{work_root(spark)}/contactlab/{name}-{uuid.uuid4().hex[:16]}"


def written(df: DataFrame, name: str, compression: str | None = None) -> DataFrame:
    """Write ``df`` as a table under ``work_root`` and read it back, so later passes don't compute it again."""
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_output(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """What a job has written to ``path``, or no rows before its first batch; other read errors are raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
