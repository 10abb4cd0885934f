"""Turn crawled documents into a training corpus.

Each stage takes the documents that the one before has kept, is stored, and is
read again by the next.  All but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aerolytics.llm.decontaminate import remove_items
from aerolytics.llm.lines import remove_widespread_lines
from aerolytics.llm.mixing import mix_sources
from aerolytics.llm.ngram_join import one_of_each_group
from aerolytics.llm.quality import drop_poor
from aerolytics.session import scratch_path


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the rules, or whose source mostly does."""
    return drop_poor(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut lines that many sources share from all documents but one."""
    return remove_widespread_lines(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return one_of_each_group(docs)


def decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut benchmark passages; drop documents that are mostly such."""
    return remove_items(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def source_mixing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or drop documents so that small sources count for more."""
    return mix_sources(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("source mixing", source_mixing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table of documents."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
