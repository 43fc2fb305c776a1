"""Date-histogram buckets: automatic width, bucket assignment, gap filling.

Bucket bounds are scalar subqueries over the data, so the bucket list is
derived by Spark from the rows themselves and never passes through Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Candidate bucket widths in seconds, smallest first: 1 h, 3 h, 12 h, 1 d, 7 d.
AUTO_WIDTHS = (3_600, 10_800, 43_200, 86_400, 604_800)
#: Width used when no candidate gives few enough buckets: 30 days.
FALLBACK_WIDTH = 2_592_000
#: Most buckets the automatic width may produce.
MAX_BUCKETS = 100


def epoch_seconds(ts: Column | str) -> Column:
    return F.unix_seconds(F.col(ts) if isinstance(ts, str) else ts)


def auto_width(first: Column, last: Column) -> Column:
    """Smallest candidate width whose epoch-aligned buckets from the one
    holding ``first`` to the one holding ``last`` (epoch seconds) number at
    most ``MAX_BUCKETS``; otherwise ``FALLBACK_WIDTH``."""
    width = F.lit(FALLBACK_WIDTH).cast("bigint")
    for w in reversed(AUTO_WIDTHS):
        fits = F.floor(last / w) - F.floor(first / w) + 1 <= MAX_BUCKETS
        width = F.when(fits, F.lit(w).cast("bigint")).otherwise(width)
    return width


def bucket_of(seconds: Column, width: Column) -> Column:
    """Epoch-aligned bucket start (epoch seconds) holding ``seconds``."""
    return (F.floor(seconds / width) * width).cast("bigint")


class BucketRange:
    """Epoch-aligned buckets of one width covering [first, last].

    ``first``, ``last`` and ``width`` are scalar columns (literals or scalar
    subqueries) in epoch seconds.
    """

    def __init__(self, first: Column, last: Column, width: Column | None = None):
        self.first = first
        self.last = last
        self.width = width if width is not None else auto_width(first, last)

    @classmethod
    def over(cls, rows: DataFrame, column: str = "hour") -> "BucketRange":
        """Buckets from the least to the greatest ``column`` of ``rows``."""
        bounds = rows.agg(F.min(epoch_seconds(column)).alias("first"),
                          F.max(epoch_seconds(column)).alias("last"))
        first = bounds.select("first").scalar()
        last = bounds.select("last").scalar()
        width = bounds.select(auto_width(F.col("first"), F.col("last"))).scalar()
        return cls(first, last, width)

    def assign(self, rows: DataFrame, column: str = "hour") -> DataFrame:
        """Add ``bucket_start`` (a timestamp) to every row."""
        return rows.withColumn(
            "bucket_start", F.timestamp_seconds(bucket_of(epoch_seconds(column), self.width)))

    def starts(self) -> Column:
        """Array of every bucket start in the range, in epoch seconds."""
        return F.sequence(bucket_of(self.first, self.width), bucket_of(self.last, self.width),
                          self.width)

    def expand(self, keys: DataFrame) -> DataFrame:
        """Every row of ``keys`` once per bucket of the range (the empty grid).

        ``keys`` is small (a handful of series); each key row generates its
        own buckets, so no join is needed.
        """
        return (keys.withColumn("_bucket", F.explode(self.starts()))
                .withColumn("bucket_start", F.timestamp_seconds("_bucket"))
                .drop("_bucket"))

    def grid(self, spark) -> DataFrame:
        """One row per bucket of the range, as ``bucket_start``."""
        return self.expand(spark.range(1)).select("bucket_start")


def fill_empty_buckets(grid: DataFrame, cells: DataFrame, keys: list[str]) -> DataFrame:
    """Left-join aggregated ``cells`` onto the full ``grid``: buckets without
    rows stay present with null metrics (never zero)."""
    return grid.join(cells, keys + ["bucket_start"], "left")
