"""Session settings and scratch locations shared by the jobs."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark import SparkConf
from pyspark.sql import DataFrame, SparkSession

#: Settings every job relies on: UTC wall clock (feeds are UTC and forecast
#: times carry no offset) and adaptive execution for runtime re-planning of
#: shuffles, skewed partitions and join strategies.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


#: Defaults for large inputs, applied only where the deployment sets nothing:
#: shuffle partitions coalesced towards the advisory size, scan splits sized
#: for executor memory, and skewed join partitions split once they exceed a
#: few times the median.  The shuffle partition count itself is left to the
#: deployment (a few per executor core).
SCALE_DEFAULTS = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "256m",
}


def build_session(master: str | None = None, app_name: str = "dockflow",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings in ``REQUIRED_CONF``.

    ``SCALE_DEFAULTS`` fill in settings the deployment left unset; ``extra``
    overrides both.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    deployed = SparkConf()
    defaults = {k: v for k, v in SCALE_DEFAULTS.items() if not deployed.contains(k)}
    for key, value in {**defaults, **REQUIRED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_required_conf(spark)
    return spark


def apply_required_conf(spark: SparkSession) -> None:
    """Pin the runtime settings in ``REQUIRED_CONF`` on an existing session."""
    for key, value in REQUIRED_CONF.items():
        spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting names storage every executor can reach, and a
    missing one is an error.  Only a session with a ``local`` master, as in
    tests, may go without: a fresh local folder is then created and registered.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = sc.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[[^\]]*\])?", sc.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="dockflow-")
        sc.setCheckpointDir(root)
    return root.rstrip("/")


_scratch_folder: ContextVar[str | None] = ContextVar("scratch_folder", default=None)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the checkpoint root for one job run."""
    parent = _scratch_folder.get() or f"{checkpoint_root(spark)}/dockflow"
    return f"{parent}/{name}-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession, name: str) -> Iterator[str]:
    """A new folder that takes all scratch tables made in the block, to be emptied by ``empty_folder``."""
    folder = scratch_path(spark, name)
    before = _scratch_folder.set(folder)
    try:
        yield folder
    finally:
        _scratch_folder.reset(before)


def empty_folder(spark: SparkSession, folder: str) -> None:
    """Free the disk space of a ``scratch_folder`` once nothing reads its tables any more."""
    spark.range(0).write.mode("overwrite").parquet(folder)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet to a scratch folder and read it back.

    Later jobs start from the files, so a lost executor costs a re-read and
    nothing above them is computed twice.  An empty table keeps its schema.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
