"""Versioned model storage.

Each fitted model is saved to a new version folder; only after the save
succeeds is the version appended to a small registry table.  Loading picks
the newest registered version, so a failed or half-written fit leaves the
previous version in use and index and coefficients never mix.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

REGISTRY_SCHEMA = T.StructType([
    T.StructField("version", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
])


def save_model_version(spark: SparkSession, model: PipelineModel, root: str) -> str:
    """Save ``model`` as a new version under ``root``; return its path."""
    now = dt.datetime.now(dt.timezone.utc)
    version = f"{now:%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
    path = f"{root.rstrip('/')}/versions/{version}"
    model.write().save(path)
    entry = spark.createDataFrame([(version, path, now)], REGISTRY_SCHEMA)
    entry.coalesce(1).write.mode("append").parquet(f"{root.rstrip('/')}/registry")
    return path


def current_model_path(spark: SparkSession, root: str) -> str:
    """Path of the newest registered version under ``root``."""
    newest = (spark.read.schema(REGISTRY_SCHEMA).parquet(f"{root.rstrip('/')}/registry")
              .orderBy(F.col("created_at").desc(), F.col("version").desc())
              .select("path").first())
    if newest is None:
        raise FileNotFoundError(f"no model version registered under {root}")
    return newest["path"]


def load_current_model(spark: SparkSession, root: str) -> PipelineModel:
    """Load the newest registered model version under ``root``."""
    return PipelineModel.load(current_model_path(spark, root))
