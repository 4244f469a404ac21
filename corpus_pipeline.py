"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, data_dir)`` and works on everything the stage before it
kept. All but the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablerules.llm.common import keep
from tablerules.llm.decontaminate import remove_contaminated
from tablerules.llm.near_duplicates import keep_one_each
from tablerules.llm.packing import pack
from tablerules.llm.personal_data import redact
from tablerules.llm.quality import keep_good


def quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that the quality classifier rejects."""
    return keep_good(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return keep_one_each(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents with benchmark passages."""
    return remove_contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data by its kind."""
    return redact(docs)


def packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the texts into training sequences."""
    return pack(docs)


STAGES = [("quality", quality), ("near_duplicates", near_duplicates),
          ("decontaminate", decontaminate), ("personal_data", personal_data), ("packing", packing)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over all documents; each result is written before the next stage reads it."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = keep(spark, stage(spark, docs, data_dir), name)
    return docs
