"""Automatic bucket width and epoch alignment."""

import datetime as dt

from pyspark.sql import functions as F

from dockflow.operators.buckets import BucketRange

EPOCH = dt.datetime(1970, 1, 1)


def _width_and_buckets(spark, first, last):
    rows = spark.createDataFrame([(first,), (last,)], "hour timestamp")
    buckets = BucketRange.over(rows)
    grid = [r.bucket_start for r in buckets.grid(spark).orderBy("bucket_start").collect()]
    width = spark.range(1).select(buckets.width.alias("w")).first().w
    return width, grid


def test_hundred_hours_fit_hourly_buckets(spark):
    start = dt.datetime(2026, 2, 2)
    width, grid = _width_and_buckets(spark, start, start + dt.timedelta(hours=99))
    assert width == 3600 and len(grid) == 100


def test_one_more_hour_moves_to_three_hours(spark):
    start = dt.datetime(2026, 2, 2)
    width, grid = _width_and_buckets(spark, start, start + dt.timedelta(hours=100))
    assert width == 10800
    assert all(((g - EPOCH).total_seconds() % 10800) == 0 for g in grid)


def test_week_buckets_start_on_thursdays(spark):
    start = dt.datetime(2026, 1, 1)
    width, grid = _width_and_buckets(spark, start, start + dt.timedelta(days=300))
    assert width == 604800
    assert {g.weekday() for g in grid} == {3}
    assert grid[0] <= start < grid[0] + dt.timedelta(days=7)


def test_long_ranges_fall_back_to_thirty_days(spark):
    start = dt.datetime(2020, 1, 1)
    width, grid = _width_and_buckets(spark, start, start + dt.timedelta(days=800))
    assert width == 2592000
    assert grid[-1] <= start + dt.timedelta(days=800) < grid[-1] + dt.timedelta(days=30)


def test_assign_floors_to_bucket(spark):
    rows = spark.createDataFrame([(dt.datetime(2026, 2, 2, 5, 0),), (dt.datetime(2026, 2, 2, 7, 0),)],
                                 "hour timestamp")
    buckets = BucketRange(F.lit(0), F.lit(0), F.lit(10800).cast("bigint"))
    got = [r.bucket_start for r in buckets.assign(rows).orderBy("hour").collect()]
    assert got == [dt.datetime(2026, 2, 2, 3, 0), dt.datetime(2026, 2, 2, 6, 0)]
