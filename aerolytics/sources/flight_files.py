"""Delivered flight files: comma-separated text with a header line, bound by
position to the 31 flights columns.

Files are read with Spark's text source, split by split, so a large file is
read by many tasks.  Line numbers are rebuilt from each split's offset within
its file: a small per-split count gives every split its starting line, and
rows keep their order inside a split.  Fields are split on commas outside
double quotes; enclosing quotes are removed.  Integer fields must be an
optional sign and digits within the int range, else they are NULL; text
fields keep their text exactly.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerolytics.functions import strict_int
from aerolytics.schemas import FLIGHT_COLUMNS, FLIGHT_COLUMN_NAMES, INT_FLIGHT_COLUMNS

# A comma and the field after it, read from the left; an open quote reaches to the end of the line.
FIELD_AFTER_COMMA = r',((?:[^",]++|"[^"]*+"?+)*+)'


def strip_line_end(line: Column) -> Column:
    """The line without a trailing carriage return."""
    return F.regexp_replace(line, "\r$", "")


def split_fields(line: Column) -> Column:
    """Fields of a line split on commas outside double quotes, with the
    enclosing quotes of a quoted field removed ('""' inside becomes '"')."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD_AFTER_COMMA), F.lit(1))

    def unquote(f: Column) -> Column:
        quoted = f.startswith('"') & f.endswith('"') & (F.length(f) >= 2)
        inner = F.regexp_replace(f.substr(F.lit(2), F.length(f) - F.lit(2)), '""', '"')
        return F.when(quoted, inner).otherwise(f)

    return F.transform(raw, unquote)


def typed_fields(fields: Column) -> list[Column]:
    """The 31 flights columns bound by position from a field array: extra
    fields are dropped, missing or empty fields are NULL."""
    out = []
    for i, (name, kind) in enumerate(FLIGHT_COLUMNS):
        value = F.get(fields, i)
        value = F.when(value != "", value)
        out.append((strict_int(value) if kind == "int" else value).alias(name))
    return out


def bad_integer(fields: Column) -> Column:
    """True if a non-empty field of an int column is not a valid int."""
    checks = []
    for i, (name, kind) in enumerate(FLIGHT_COLUMNS):
        if kind != "int":
            continue
        value = F.get(fields, i)
        checks.append((value != "") & strict_int(value).isNull())
    return F.coalesce(F.greatest(*[c.cast("int") for c in checks]) == 1, F.lit(False))


def number_lines(lines: DataFrame, path_col: str, block_col: str, order_col: str) -> DataFrame:
    """Add 1-based ``line_no`` per file to lines read split by split.

    ``order_col`` increases by one per line inside a split (as
    ``monotonically_increasing_id`` does within a task).  Each split's line
    count is aggregated (one row per split), turned into a running offset
    per file, and joined back, so no file is ever gathered in one task.
    """
    splits = lines.groupBy(path_col, block_col).agg(
        F.min(order_col).alias("_first_id"), F.count(F.lit(1)).alias("_lines")
    )
    w = Window.partitionBy(path_col).orderBy(block_col).rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_offset", F.coalesce(F.sum("_lines").over(w), F.lit(0)))
    joined = lines.join(splits.select(path_col, block_col, "_first_id", "_offset"), [path_col, block_col])
    line_no = F.col("_offset") + (F.col(order_col) - F.col("_first_id")) + 1
    return joined.withColumn("line_no", line_no.cast("bigint")).drop("_first_id", "_offset")


def read_text_lines(spark: SparkSession, root: str, paths: list[str] | None = None) -> DataFrame:
    """Every line of every file under ``root``, or of those in ``paths`` only, as
    (file_name, line_no, line); ``file_name`` is the path relative to ``root``."""
    text = spark.read.option("recursiveFileLookup", True).text(root if paths is None else paths, lineSep="\n")
    lines = text.select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_id"),
    )
    numbered = number_lines(lines, "_path", "_block", "_id")
    file_name = F.regexp_replace(F.col("_path"), "^.*?" + re.escape(_root_tail(root)) + "/", "")
    return numbered.select(file_name.alias("file_name"), "line_no", "line")


def _root_tail(root: str) -> str:
    """The part of ``root`` that the full file URIs under it contain:
    ``bucket/dir`` for ``s3a://bucket/dir``, the absolute path for local
    folders (with or without ``file:``)."""
    if "://" in root:
        return root.split("://", 1)[1].rstrip("/")
    if root.startswith("file:"):
        root = root[len("file:"):]
    return os.path.abspath(root).rstrip("/")


def parse_flight_lines(lines: DataFrame) -> DataFrame:
    """Typed flights rows from (file_name, line_no, line) rows: the first
    line of each file (its header) and blank lines give no row."""
    text = strip_line_end(F.col("line"))
    body = lines.where((F.col("line_no") > 1) & (text != ""))
    fields = split_fields(text)
    return body.select("file_name", "line_no", *typed_fields(fields))


def read_flight_files(spark: SparkSession, root: str, paths: list[str] | None = None) -> DataFrame:
    """Flights rows from the delivered files under ``root`` (or of those in
    ``paths`` only), with the ``file_name`` and ``line_no`` of each source line."""
    return parse_flight_lines(read_text_lines(spark, root, paths))


FIELD_COUNT = len(FLIGHT_COLUMNS)
__all__ = [
    "FIELD_COUNT",
    "FLIGHT_COLUMN_NAMES",
    "INT_FLIGHT_COLUMNS",
    "bad_integer",
    "number_lines",
    "parse_flight_lines",
    "read_flight_files",
    "read_text_lines",
    "split_fields",
    "strip_line_end",
    "typed_fields",
]
