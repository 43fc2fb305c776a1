"""From raw documents to a training mix, in five stages.

Every stage is a function of (spark, docs, tables_dir) that returns a DataFrame.
Its result is to be written as Parquet and read again as the next stage's ``docs``,
so a failed run loses one stage at most.  When a stage starts, the scratch tables of
the one before it are emptied, as nothing reads them any more.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from dockflow.llm.decontamination import drop_contaminated
from dockflow.llm.exact_duplicates import drop_exact_duplicates
from dockflow.llm.mixture import mix
from dockflow.llm.near_duplicates import drop_near_duplicates
from dockflow.llm.quality import drop_low_quality
from dockflow.session import empty_folder, scratch_folder, stored

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

#: Scratch folders of stages that have ended.
_ended: list[str] = []


def _stage(work: Stage) -> Stage:
    @wraps(work)
    def run_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
        while _ended:
            empty_folder(spark, _ended.pop())
        with scratch_folder(spark, work.__name__) as folder:
            result = work(spark, docs, tables_dir)
        _ended.append(folder)
        return result
    return run_stage


@_stage
def good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return drop_low_quality(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))


@_stage
def distinct_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each text."""
    return drop_exact_duplicates(docs)


@_stage
def distinct_contents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs)


@_stage
def clean_of_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return drop_contaminated(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


@_stage
def mixed_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The training mix: a row for each time that a document is taken."""
    return mix(docs)


STAGES = [
    ("quality classifier", good_documents),
    ("exact duplicates", distinct_texts),
    ("near duplicates", distinct_contents),
    ("benchmark decontamination", clean_of_benchmarks),
    ("source mixture", mixed_sources),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
