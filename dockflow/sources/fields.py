"""Which fields raw JSON documents really hold, to notice when a feed changes."""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dockflow.session import stored

_CASE = "spark.sql.caseSensitive"


def _type_name(kind: T.DataType) -> str:
    if isinstance(kind, T.LongType) or (isinstance(kind, T.DecimalType) and kind.scale == 0):
        return "bigint"
    return "double" if isinstance(kind, (T.DoubleType, T.DecimalType)) else "string"


def _leaves(kind: T.DataType, path: str,
            known: Callable[[Callable[[Column], Column]], Column]) -> Iterator[tuple[str, str, Column]]:
    """(path, type, whether a document has a value there) of every leaf below ``path``.

    ``known`` turns a test of one value at ``path`` into a test of the document.
    """
    if isinstance(kind, T.StructType):
        for field in kind.fields:
            def inside(test, name=field.name):
                return known(lambda value: test(value[name]))
            yield from _leaves(field.dataType, f"{path}.{field.name}" if path else field.name, inside)
    elif isinstance(kind, T.ArrayType):
        yield from _leaves(kind.elementType, f"{path}[]", lambda test: known(lambda value: F.exists(value, test)))
    else:
        yield path, _type_name(kind), known(lambda value: value.isNotNull())


def document_fields(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """The merged schema of all raw documents at ``path``: field_path, type and documents.

    No schema is declared; every document is read to find it.  There is one row per
    leaf: names joined by '.', arrays marked by '[]'.  type is 'bigint' for whole
    numbers, 'double' for numbers of which some have a point or exponent, and 'string'
    for all else, fields that are always null included.  documents counts those with a
    value there.  Names that differ in case are different fields.  Text that is not
    JSON is counted under ``_corrupt_record``.
    """
    before = spark.conf.get(_CASE)
    spark.conf.set(_CASE, "true")
    try:
        found = spark.read.option("multiLine", multi_line).json(path)
        whole = F.struct(*(F.col(f"`{name}`") for name in found.columns))
        leaves = list(_leaves(found.schema, "", lambda test: F.coalesce(test(whole), F.lit(False))))
        if not leaves:
            return spark.createDataFrame([], "field_path string, type string, documents bigint")
        counts = found.agg(*(F.count_if(holds).alias(f"n{i}") for i, (_, _, holds) in enumerate(leaves)))
        rows = (F.struct(F.lit(name).alias("field_path"), F.lit(kind).alias("type"), F.col(f"n{i}").alias("documents"))
                for i, (name, kind, _) in enumerate(leaves))
        return stored(counts.select(F.inline(F.array(*rows))), "fields")
    finally:
        spark.conf.set(_CASE, before)
