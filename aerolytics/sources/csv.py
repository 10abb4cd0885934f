"""Delimited text in and out, and console output.

CSV files are read with a fixed schema bound by position and in permissive
mode: header names are ignored, extra trailing fields are dropped, missing or
unparsable fields become NULL and the row stays.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from aerolytics.schemas import AIRLINES_SCHEMA, AIRPORTS_SCHEMA, FLIGHTS_SCHEMA
from aerolytics.sources.tables import FlightTables

SAVE_MODES = ("overwrite", "append", "ignore", "error", "errorifexists")


def csv_scan(
    spark: SparkSession,
    path: str | Sequence[str],
    schema: StructType,
    sep: str = ",",
    header: bool = True,
    multi_line: bool = False,
) -> DataFrame:
    """Read delimited text with a fixed schema, bound by position.

    With ``multi_line`` quoted text may hold line breaks; a file is then read by
    one task, so this is for tables of moderate size.
    """
    return (
        spark.read.schema(schema)
        .option("header", header)
        .option("sep", sep)
        .option("mode", "PERMISSIVE")
        .option("enforceSchema", True)
        .option("multiLine", multi_line)
        .csv(path)
    )


def load_flight_tables(
    spark: SparkSession,
    airlines_path: str,
    airports_path: str,
    flights_path: str,
    sep: str = ",",
    header: bool = True,
) -> FlightTables:
    """Airlines, airports and flights from CSV under their fixed schemas.

    The dimension schemas name only the code and the name, so any further
    columns in those files are dropped by the reader.
    """
    return FlightTables(
        flights=csv_scan(spark, flights_path, FLIGHTS_SCHEMA, sep, header),
        airports=csv_scan(spark, airports_path, AIRPORTS_SCHEMA, sep, header, multi_line=True),
        airlines=csv_scan(spark, airlines_path, AIRLINES_SCHEMA, sep, header, multi_line=True),
    )


def csv_sink(df: DataFrame, path: str, mode: str = "overwrite", header: bool = True, sep: str = ",") -> None:
    """Write a CSV folder in any save mode: overwrite, append, ignore or error.

    Text is written exactly, surrounding blanks included; NULL and the empty
    string are both written as an empty field and read back as NULL.
    """
    if mode not in SAVE_MODES:
        raise ValueError(f"unknown save mode {mode!r}")
    (
        df.write.mode(mode)
        .option("header", header)
        .option("sep", sep)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def display_columns(df: DataFrame, truncate: bool = True, width: int = 20) -> list:
    """Each column as display text: NULL shows as 'NULL'; with ``truncate`` a
    value longer than ``width`` characters keeps its first ``width - 3``
    followed by '...'."""
    parts = []
    for name in df.columns:
        text = F.coalesce(F.col(name).cast("string"), F.lit("NULL"))
        if truncate:
            text = F.when(F.length(text) > width, F.concat(F.substring(text, 1, width - 3), F.lit("..."))).otherwise(
                text
            )
        parts.append(text)
    return parts


def format_cells(df: DataFrame, truncate: bool = True, width: int = 20) -> DataFrame:
    """One text column ``cells``: each value's display text joined by '|'."""
    return df.select(F.concat_ws("|", *display_columns(df, truncate, width)).alias("cells"))


def _render_table(header: list[str], rows: list[list[str]]) -> str:
    widths = [max([len(h)] + [len(r[i]) for r in rows]) for i, h in enumerate(header)]
    line = "+" + "+".join("-" * w for w in widths) + "+"
    out = [line, "|" + "|".join(h.rjust(w) for h, w in zip(header, widths)) + "|", line]
    out += ["|" + "|".join(v.rjust(w) for v, w in zip(r, widths)) + "|" for r in rows]
    out.append(line)
    return "\n".join(out)


def console_sink(df: DataFrame, n: int = 20, truncate: bool = True, title: str | None = None) -> list[list[str]]:
    """Print the first ``n`` rows as a text table and return the printed cells.

    Only ``n`` rows reach the driver: the preview limit is the feature.
    """
    header = list(df.columns)
    shown = df.limit(n)
    cells = [list(r["cells"]) for r in shown.select(F.array(*display_columns(shown, truncate)).alias("cells")).collect()]
    if title is not None:
        print(title)
    print(_render_table(header, cells))
    return cells
