"""Score new or revised hourly rows as the hourly table changes.

The scoring stream follows the hourly change log (an append-only table of
touched dates), never the rewritten hourly files themselves.  For each
micro-batch it rescores the touched dates with the newest saved model and
replaces those date partitions of the prediction table, so a revised hour
replaces its earlier prediction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from dockflow.operators.model import score_availability
from dockflow.sources import export as X
from dockflow.sources.models import current_model_path, load_current_model
from dockflow.sources.tables import HOURLY_COLUMNS, overwrite_dates, read_hourly_table, table_exists
from dockflow.streaming.feeds import REFRESH_INTERVAL
from dockflow.streaming.hourly import HourlyTables

CHANGE_SCHEMA = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("source", T.StringType()),
    T.StructField("batch_id", T.LongType()),
])


def score_dates(spark: SparkSession, hourly_path: str, dates: list, model_root: str,
                predictions_path: str, documents_path: str | None = None) -> None:
    """Rescore the hourly rows on ``dates`` and replace their predictions;
    only those date partitions are read and written."""
    if not dates:
        return
    model = load_current_model(spark, model_root)
    hourly = (spark.read.parquet(hourly_path).where(F.col("date").isin(dates))
              .select(*HOURLY_COLUMNS))
    predictions = score_availability(hourly, model, "error")
    overwrite_dates(predictions, predictions_path)
    if documents_path:
        stored = spark.read.parquet(predictions_path).where(F.col("date").isin(dates))
        X.write_bulk_file(X.prediction_documents(stored), X.PREDICTION_INDEX,
                          X.PREDICTION_DOCUMENT_FIELDS, documents_path)


def rescore_all(spark: SparkSession, hourly_path: str, model_root: str, predictions_path: str) -> None:
    """Rescore every date, as after a new model version, and write all documents again."""
    version = current_model_path(spark, model_root).rsplit("/", 1)[1]
    dates = [r["date"] for r in spark.read.parquet(hourly_path).select("date").distinct().collect()]
    score_dates(spark, hourly_path, sorted(dates), model_root, predictions_path,
                f"{predictions_path}_bulk/model={version}")


def apply_model_version(spark: SparkSession, hourly_path: str, model_root: str,
                        predictions_path: str) -> bool:
    """Rescore every date when the newest model version is not the one the
    stored predictions were made with.  Returns True when it rescored."""
    current = current_model_path(spark, model_root)
    marker = f"{predictions_path}_model"
    recorded = spark.read.parquet(marker).first()["path"] if table_exists(spark, marker) else None
    if recorded == current:
        return False
    if recorded is not None and not read_hourly_table(spark, hourly_path).isEmpty():
        rescore_all(spark, hourly_path, model_root, predictions_path)
    spark.createDataFrame([(current,)], "path string").write.mode("overwrite").parquet(marker)
    return recorded is not None


def stream_score(spark: SparkSession, root: str, model_root: str, predictions_path: str,
                 checkpoint: str, once: bool = True) -> StreamingQuery:
    """Start the stream that scores the dates the hourly change log names.

    A model version newer than the one the stored predictions used is
    applied to every date first, at the start and before every batch.
    """
    tables = HourlyTables(root)
    apply_model_version(spark, tables.hourly, model_root, predictions_path)
    changes = spark.readStream.schema(CHANGE_SCHEMA).parquet(tables.changes)

    def handle(batch: DataFrame, batch_id: int) -> None:
        apply_model_version(spark, tables.hourly, model_root, predictions_path)
        dates = sorted(r["date"] for r in batch.select("date").distinct().collect())
        score_dates(spark, tables.hourly, dates, model_root, predictions_path,
                    f"{predictions_path}_bulk/batch={batch_id}")

    writer = changes.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime=REFRESH_INTERVAL)
    return writer.start()
