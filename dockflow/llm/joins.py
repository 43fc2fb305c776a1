"""Joins of the corpus with tables that are usually small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Tables of at most this many rows, each of a few numbers, are broadcast.
BROADCAST_ROWS = 5_000_000


def broadcast_if_small(keys: DataFrame) -> DataFrame:
    """``keys``, a stored table of a few numbers per row, marked for broadcast unless it is large.

    A large one is joined by shuffling both sides; the rows are the same.
    """
    return F.broadcast(keys) if keys.count() <= BROADCAST_ROWS else keys
