"""Parquet tables: scans with declared schemas and replace-style writes."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dockflow.schemas import HOURLY, HOURLY_COLUMNS, STATION_LISTS, STATION_STATUS, WEATHER_POLLS

#: Declared schemas of the landed feed tables, by table name.
FEED_SCHEMAS: dict[str, StructType] = {
    "station_status": STATION_STATUS,
    "weather_polls": WEATHER_POLLS,
    "station_lists": STATION_LISTS,
}

#: Name of the date partition column of the hourly table.
DATE_PARTITION = "date"


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of ``<name>.parquet`` tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def scan_table(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read a Parquet table, with a declared schema when one is given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_feed(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one landed feed table (``station_status``, ``weather_polls`` or
    ``station_lists``) with its declared schema."""
    return scan_table(spark, table_path(tables_dir, name), FEED_SCHEMAS.get(name))


def overwrite_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> None:
    """Replace the Parquet table at ``path`` with ``df``.

    It is compressed with zstd, which halves document ids: hexadecimal text has no repeats for snappy to find.
    """
    writer = df.write.mode("overwrite").option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def with_date_partition(df: DataFrame, time_column: str = "hour", rebalance: bool = True) -> DataFrame:
    """Add the UTC date of ``time_column`` as the partition column.

    With ``rebalance`` the rows are redistributed by date and adaptive
    execution shapes the write: one task per date where dates are small,
    several where a date is large, so files are neither tiny nor unbounded.
    Aggregated tables use it.  Raw-sized tables skip it: their input splits
    follow landing order and so already hold few dates each, and a shuffle
    of every raw row would cost more than it saves.
    """
    dated = df.withColumn(DATE_PARTITION, F.to_date(time_column))
    return dated.hint("rebalance", DATE_PARTITION) if rebalance else dated


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether anything is stored at ``path``.  Only a missing path counts as
    "no": any other read error is raised, so it is never taken for an empty table."""
    try:
        spark.read.schema("_ int").parquet(path)
        return True
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return False


def read_stored(spark: SparkSession, path: str, schema: str, partition: str = "") -> DataFrame:
    """A stored table with its declared schema; empty if it has no rows or was never written.

    ``partition`` declares the partition column, such as ``date date``.
    """
    columns = f"{schema}, {partition}" if partition else schema
    if not table_exists(spark, path):
        return spark.createDataFrame([], columns)
    return spark.read.schema(columns).parquet(path)


def write_hourly_table(hourly: DataFrame, path: str) -> None:
    """Replace the hourly table at ``path``, partitioned by UTC date of hour."""
    overwrite_table(with_date_partition(hourly), path, (DATE_PARTITION,))


def overwrite_dates(df: DataFrame, path: str, time_column: str = "hour") -> None:
    """Replace only the date partitions that ``df`` holds rows for.

    Other dates of the table at ``path`` keep their files; rewriting the
    same dates again gives the same table, so a replayed batch is harmless.
    """
    (with_date_partition(df, time_column).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(DATE_PARTITION).parquet(path))


def read_hourly_table(spark: SparkSession, path: str) -> DataFrame:
    """The hourly table written by ``write_hourly_table``, in its own columns."""
    return read_stored(spark, path, HOURLY, f"{DATE_PARTITION} date").select(*HOURLY_COLUMNS)


def _glob_to_regex(pattern: str) -> str:
    out = []
    for ch in pattern:
        if ch == "*":
            out.append("[^/]*")
        elif ch == "?":
            out.append("[^/]")
        else:
            out.append("\\" + ch if not ch.isalnum() and ch != "_" else ch)
    return "".join(out)


def union_matching_tables(spark: SparkSession, root: str, pattern: str) -> DataFrame:
    """Every Parquet table under ``root`` whose folder name matches the
    wildcard ``pattern``, read as one table.

    Columns are matched by name across tables (a column a table lacks is
    null) and repeated rows are kept.  ``index_name`` names each row's table.
    """
    df = spark.read.option("mergeSchema", "true").parquet(f"{root.rstrip('/')}/{pattern}")
    name = F.regexp_extract(F.col("_metadata.file_path"), f"/({_glob_to_regex(pattern)})/", 1)
    return df.select(name.alias("index_name"), *df.columns)
