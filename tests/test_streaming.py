"""Streaming jobs equal their batch forms after late data and a restart."""

import os

from pyspark.sql import functions as F
from dockflow.operators.model import fit_availability_model, score_availability
from dockflow.plans.hourly import compute_station_hourly
from dockflow.plans.inputs import Feeds
from dockflow.sources.models import save_model_version
from dockflow.sources.tables import read_hourly_table
from dockflow.streaming.hourly import HourlyTables, process_batch, stream_station_hourly
from dockflow.streaming.scoring import stream_score
from tests.compare import assert_same_rows


def _land_in_parts(df, order_col, parts, folder, reverse=True):
    """Write ``df`` as ``parts`` Parquet files split by ``order_col``,
    newest part first when ``reverse`` (late data arrives last)."""
    bounds = df.select(F.min(order_col), F.max(order_col)).first()
    lo, hi = bounds[0], bounds[1]
    step = (hi - lo) // parts + 1
    ids = list(range(parts))
    written = []
    for k in (reversed(ids) if reverse else ids):
        part = df.where((F.col(order_col) >= lo + k * step) & (F.col(order_col) < lo + (k + 1) * step))
        path = os.path.join(folder, f"part-{len(written):03d}")
        part.coalesce(1).write.parquet(path)
        written.append(path)
    return written


def _stage(folder, written, upto):
    """Make the first ``upto`` written parts visible in the landing ``folder``."""
    os.makedirs(folder, exist_ok=True)
    for path in written[:upto]:
        for name in os.listdir(path):
            if name.endswith(".parquet"):
                target = os.path.join(folder, f"{os.path.basename(path)}-{name}")
                if not os.path.exists(target):
                    os.link(os.path.join(path, name), target)


def test_stream_hourly_late_data_and_restart_equal_batch(spark, small_dir, tmp_out):
    feeds = Feeds.read(spark, small_dir)
    status_parts = _land_in_parts(feeds.station_status, "snapshot_id", 3, f"{tmp_out}/sp")
    weather_parts = _land_in_parts(feeds.weather_polls, "poll_id", 2, f"{tmp_out}/wp")
    s_land, w_land, root = f"{tmp_out}/sl", f"{tmp_out}/wl", f"{tmp_out}/root"
    snapshot = feeds.snapshot()

    def run(feed, landing):
        stream_station_hourly(spark, feed, landing, snapshot, root, f"{root}/ck/{feed}",
                              max_files_per_trigger=1).awaitTermination()

    _stage(s_land, status_parts, 1)
    _stage(w_land, weather_parts, 1)
    run("status", s_land)
    run("weather", w_land)
    _stage(s_land, status_parts, 3)
    _stage(w_land, weather_parts, 2)
    run("status", s_land)
    run("weather", w_land)
    got = read_hourly_table(spark, HourlyTables(root).hourly).toPandas()
    expected = compute_station_hourly(spark, small_dir).toPandas()
    assert_same_rows(got, expected)

    model = fit_availability_model(read_hourly_table(spark, HourlyTables(root).hourly))
    save_model_version(spark, model, f"{root}/models")
    stream_score(spark, root, f"{root}/models", f"{root}/pred", f"{root}/ck/score").awaitTermination()
    scored = spark.read.parquet(f"{root}/pred").select(
        "station_id", "station_name", "hour", "predicted_available_bikes").toPandas()
    batch = score_availability(compute_station_hourly(spark, small_dir), model).toPandas()
    assert_same_rows(scored, batch)


def test_replayed_batch_changes_nothing(spark, small_dir, tmp_out):
    from dockflow.streaming.hourly import process_batch
    feeds = Feeds.read(spark, small_dir)
    tables = HourlyTables(f"{tmp_out}/root")
    snapshot = feeds.snapshot()
    process_batch(spark, tables, snapshot, "weather", feeds.weather_polls, 0)
    process_batch(spark, tables, snapshot, "status", feeds.station_status, 0)
    first = read_hourly_table(spark, tables.hourly).toPandas()
    process_batch(spark, tables, snapshot, "status", feeds.station_status, 0)
    again = read_hourly_table(spark, tables.hourly).toPandas()
    assert_same_rows(again, first)
    assert_same_rows(first, compute_station_hourly(spark, small_dir).toPandas())


def test_new_station_list_and_model_version_apply_to_all_dates(spark, small_dir, tmp_out):
    from pyspark.sql import functions as F

    from dockflow.operators.stations import latest_station_snapshot
    from dockflow.streaming.hourly import apply_station_list, process_batch
    from dockflow.streaming.scoring import apply_model_version, rescore_all
    feeds = Feeds.read(spark, small_dir)
    tables = HourlyTables(f"{tmp_out}/root")
    lists = feeds.station_lists
    newest = lists.agg(F.max("fetched_at")).first()[0]
    older = lists.where(F.col("fetched_at") < newest)
    older_at = older.agg(F.max("fetched_at")).first()[0]
    old_snapshot = latest_station_snapshot(older)
    process_batch(spark, tables, old_snapshot, "weather", feeds.weather_polls, 0)
    process_batch(spark, tables, old_snapshot, "status", feeds.station_status, 0)
    apply_station_list(spark, tables, old_snapshot, older_at)
    assert apply_station_list(spark, tables, feeds.snapshot(), newest)
    got = read_hourly_table(spark, tables.hourly).toPandas()
    assert_same_rows(got, compute_station_hourly(spark, small_dir).toPandas())

    hourly = read_hourly_table(spark, tables.hourly)
    first = fit_availability_model(hourly.withColumn("avg_available_bikes", F.col("avg_available_bikes") * 2))
    save_model_version(spark, first, f"{tmp_out}/models")
    preds = f"{tmp_out}/pred"
    apply_model_version(spark, tables.hourly, f"{tmp_out}/models", preds)
    rescore_all(spark, tables.hourly, f"{tmp_out}/models", preds)
    second = fit_availability_model(hourly)
    save_model_version(spark, second, f"{tmp_out}/models")
    assert apply_model_version(spark, tables.hourly, f"{tmp_out}/models", preds)
    scored = spark.read.parquet(preds).select(
        "station_id", "station_name", "hour", "predicted_available_bikes").toPandas()
    assert_same_rows(scored, score_availability(hourly, second).toPandas())


def test_hourly_batches_of_any_size_are_not_cached(spark, small_dir, tmp_out, monkeypatch):
    feeds, tables = Feeds.read(spark, small_dir), HourlyTables(tmp_out)

    def persist(*_):
        raise AssertionError("a batch was cached")

    monkeypatch.setattr(type(feeds.station_status), "persist", persist)
    process_batch(spark, tables, feeds.snapshot(), "weather", feeds.weather_polls, 0)
    process_batch(spark, tables, feeds.snapshot(), "status", feeds.station_status, 0)
    process_batch(spark, tables, feeds.snapshot(), "status", feeds.station_status.limit(0), 1)
    assert_same_rows(read_hourly_table(spark, tables.hourly).toPandas(), compute_station_hourly(spark, small_dir).toPandas())
