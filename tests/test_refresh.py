"""Landing round trips, feed formatting and the refresh job."""

import datetime as dt
import json
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from dockflow.functions import snapshot_file_name
from dockflow.sources.tables import overwrite_table


def test_snapshot_file_name(spark):
    ts = [(dt.datetime(2026, 2, 2, 0, 10, 5, 644549),), (dt.datetime(2026, 2, 2, 0, 10, 5),)]
    names = [r.n for r in spark.createDataFrame(ts, "t timestamp")
             .select(snapshot_file_name("weather", "t").alias("n")).collect()]
    assert names == ["weather_2026-02-02T00-10-05.64454900-00.json",
                     "weather_2026-02-02T00-10-0500-00.json"]


def _rows_by_file_name(spark, run):
    """Everything that a refresh leaves: its documents, tables and export, without the order of rows."""
    tables = {name: Counter(spark.read.parquet(f"{run}/{name}").collect()) for name in (
        "landing/weather_snapshots", "landing/status_snapshots", "landing/station_info", "weather", "status", "stations", "hourly")}
    return tables | {"export": Counter(r.value for r in spark.read.text(f"{run}/hourly_bulk").collect())}


def test_stored_tables_compress_document_ids(spark, tmp_out):
    ids = spark.range(20_000).select(F.sha2(F.col("id").cast("string"), 256).alias("doc_id"))
    overwrite_table(ids.coalesce(1), f"{tmp_out}/ids")
    assert sum(f.stat().st_size for f in Path(tmp_out, "ids").glob("*.parquet")) < 0.7 * 64 * 20_000
