"""Idempotent micro-batch writers for ``foreachBatch``.

A micro-batch can be replayed after a failure.  These writers make a replay
harmless: each batch is written to a hidden folder and published by one rename,
and a published batch is skipped.  Readers see published batches only.  Tables
with one current row per key are kept as the changes of each batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from aerolytics.sources.tables import path_exists, publish_table


def batch_folder(table: str, batch_id: int) -> str:
    return f"{table.rstrip('/')}/batch-{batch_id:012d}"


def batch_glob(table: str) -> str:
    """Glob of every committed data file of a batch-foldered table."""
    return f"{table.rstrip('/')}/batch-*/*.parquet"


def batch_committed(spark: SparkSession, table: str, batch_id: int) -> bool:
    return path_exists(spark, batch_folder(table, batch_id))


def read_batches(spark: SparkSession, table: str, schema: StructType) -> DataFrame:
    """All rows of the published batches (empty if there are none yet)."""
    folders = spark._jvm.org.apache.hadoop.fs.Path(f"{table.rstrip('/')}/batch-*")
    if not folders.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(folders):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(batch_glob(table))


def append_batch(df: DataFrame, table: str, batch_id: int) -> None:
    """Publish one micro-batch's rows as a folder of their own, once."""
    if not batch_committed(df.sparkSession, table, batch_id):
        publish_table(df, batch_folder(table, batch_id))


def read_last_batch(spark: SparkSession, table: str, schema: StructType, before: int | None = None) -> DataFrame:
    """The rows of the last published batch (of those before ``before``)."""
    folders = spark._jvm.org.apache.hadoop.fs.Path(f"{table.rstrip('/')}/batch-*")
    found = folders.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(folders) or []
    names = sorted(f.getPath().getName() for f in found)
    if before is not None:
        names = [name for name in names if name < batch_folder("", before)[1:]]
    return spark.read.schema(schema).parquet(f"{table.rstrip('/')}/{names[-1]}") if names else spark.createDataFrame([], schema)


def append_changes(df: DataFrame, table: str, batch_id: int) -> None:
    """Publish the rows that a micro-batch has changed; ``read_latest`` finds
    the current row of each key."""
    append_batch(df.withColumn("batch", F.lit(batch_id).cast("bigint")), table, batch_id)


def read_latest(spark: SparkSession, table: str, schema: StructType, keys: Sequence[str]) -> DataFrame:
    """For each key the row of the latest batch that changed it."""
    changes = read_batches(spark, table, StructType([*schema.fields, StructField("batch", LongType())]))
    latest = changes.groupBy(*keys).agg(F.max_by(F.struct(*schema.fieldNames()), "batch").alias("row"))
    return latest.select("row.*")


def overwrite_table(df: DataFrame, table: str) -> None:
    """Replace a small result table (a complete-mode aggregate)."""
    df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        df.write.mode("overwrite").parquet(table)
    finally:
        df.unpersist()
