"""Validation of delivered flight lines: good rows become a typed table, bad
lines go to a quarantine folder with the reason, and every line lands in
exactly one of the two."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolytics.schemas import FLIGHT_COLUMN_NAMES
from aerolytics.sources.flight_files import FIELD_COUNT, bad_integer, split_fields, strip_line_end, typed_fields


def classify_flight_lines(lines: DataFrame) -> DataFrame:
    """Status and reason for every non-header, non-blank line of
    (file_name, line_no, line) rows.

    The header is each file's first line by ``line_no``.  ``reason`` is
    'field_count' unless the line has exactly 31 fields, else 'bad_integer'
    if an int field is neither empty nor a valid int, else NULL ('ok').
    """
    firsts = lines.groupBy("file_name").agg(F.min("line_no").alias("_first_line"))
    text = strip_line_end(F.col("line"))
    body = lines.join(firsts, "file_name").where((F.col("line_no") != F.col("_first_line")) & (text != ""))
    fields = split_fields(text)
    reason = F.when(F.size(fields) != FIELD_COUNT, "field_count").when(bad_integer(fields), "bad_integer")
    return body.select(
        "file_name",
        "line_no",
        "line",
        F.when(reason.isNull(), "ok").otherwise("rejected").alias("status"),
        reason.alias("reason"),
        *typed_fields(fields),
    )


def validate_flight_files(
    spark: SparkSession, lines: DataFrame, ok_table: str, quarantine: str, mode: str = "errorifexists"
) -> DataFrame:
    """Write good lines as typed flights rows to ``ok_table`` and rejected
    lines verbatim, with file name, line number and reason, to
    ``quarantine`` (both Parquet, save mode ``mode``); return the status of
    every line as the two outputs hold it."""
    classified = classify_flight_lines(lines).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        classified.where(F.col("status") == "ok").select("file_name", "line_no", *FLIGHT_COLUMN_NAMES).write.mode(
            mode
        ).parquet(ok_table)
        classified.where(F.col("status") == "rejected").select("file_name", "line_no", "line", "reason").write.mode(
            mode
        ).parquet(quarantine)
    finally:
        classified.unpersist()
    ok = spark.read.parquet(ok_table).select(
        "file_name", "line_no", F.lit("ok").alias("status"), F.lit(None).cast("string").alias("reason")
    )
    bad = spark.read.parquet(quarantine).select("file_name", "line_no", F.lit("rejected").alias("status"), "reason")
    return ok.unionByName(bad)
