"""Numbering the rows of a sorted table without gathering it in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from dockflow.session import stored


def number_rows(df: DataFrame, *order: Column, name: str = "number") -> DataFrame:
    """Add each row's place, from 0, in the order of the whole table.

    Rows are sorted in ranges, one per partition, and a range's numbers start
    where those before it end.  ``order`` should tell all rows apart.
    """
    ranges = stored(df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()), "ranges")
    sizes = ranges.groupBy("_range").agg(F.count("*").alias("_rows"))
    # One row per partition.
    before = F.sum("_rows").over(Window.orderBy("_range")) - F.col("_rows")
    starts = sizes.select("_range", before.alias("_before"))
    place = F.row_number().over(Window.partitionBy("_range").orderBy(*order)) - 1
    return (ranges.join(starts, "_range").withColumn(name, F.col("_before") + place)
            .drop("_range", "_before"))
