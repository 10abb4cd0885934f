"""Parquet tables in a data folder, one ``<name>.parquet`` per table."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from aerolytics.schemas import TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on whatever file system its URI names."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def publish_table(df: DataFrame, path: str) -> None:
    """Write a table under a hidden name beside ``path``, then rename it.

    Readers of ``path`` see the whole table or none, and a stop in between
    leaves nothing that a rerun could mistake for a finished table.
    """
    spark = df.sparkSession
    parent, name = path.rstrip("/").rsplit("/", 1)
    hidden = f"{parent}/_unfinished-{name}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(hidden)
    source, target = (spark._jvm.org.apache.hadoop.fs.Path(p) for p in (hidden, path.rstrip("/")))
    files = source.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.exists(target) or not files.rename(source, target):
        raise FileExistsError(f"{path} can't be published: it exists or can't be renamed to")


def table_glob(data_dir: str, name: str) -> str:
    """A glob matching exactly the one ``<name>.parquet`` file, for stream
    sources, which take a folder or a glob rather than a single file."""
    path = table_path(data_dir, name)
    return f"{path[:-1]}[{path[-1]}]"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table; Catalyst prunes columns and pushes filters
    into the scan.  The flight inputs are read with their fixed schemas."""
    reader = spark.read
    if name in TABLE_SCHEMAS:
        reader = reader.schema(TABLE_SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


@dataclass(frozen=True)
class FlightTables:
    """The three inputs of the flight reports."""

    flights: DataFrame
    airports: DataFrame
    airlines: DataFrame


def read_tables(spark: SparkSession, data_dir: str) -> FlightTables:
    """Flights, airports and airlines from a folder of Parquet tables."""
    return FlightTables(
        flights=read_table(spark, data_dir, "flights"),
        airports=read_table(spark, data_dir, "airports"),
        airlines=read_table(spark, data_dir, "airlines"),
    )
