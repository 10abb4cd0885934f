"""Report outputs: CSV folders and console previews."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from aerolytics.plans import reports
from aerolytics.sources.csv import console_sink, csv_sink

EXPORT_SCHEMA = StructType([StructField("report", StringType(), False), StructField("rows", LongType(), False)])
PREVIEW_SCHEMA = StructType(
    [
        StructField("report", StringType(), False),
        StructField("row_no", IntegerType(), False),
        StructField("cells", StringType(), True),
    ]
)


def export_reports_csv(
    spark: SparkSession,
    reports: Mapping[str, DataFrame],
    output_root: str,
    mode: str = "overwrite",
    header: bool = True,
) -> DataFrame:
    """Write each report to ``<output_root>/<name>`` under the save mode and
    return, per report, the number of data rows its folder then holds."""
    root = output_root.rstrip("/")
    counts = []
    for name, report in reports.items():
        path = f"{root}/{name}"
        csv_sink(report, path, mode=mode, header=header)
        held = spark.read.option("header", header).option("multiLine", True).csv(path)
        counts.append(held.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("report"), "rows"))
    if not counts:
        return spark.createDataFrame([], EXPORT_SCHEMA)
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def report_console_preview(
    spark: SparkSession, reports: Mapping[str, DataFrame], n: int = 20, truncate: bool = True
) -> DataFrame:
    """Print each report under its name, first ``n`` rows, long cells cut, and
    return the printed rows as (report, row_no, cells)."""
    printed = []
    for name, report in reports.items():
        cells = console_sink(report, n=n, truncate=truncate, title=name)
        printed += [(name, i + 1, "|".join(row)) for i, row in enumerate(cells)]
    return spark.createDataFrame(printed, PREVIEW_SCHEMA)


def _rows_sql(name: str, sql: str) -> str:
    return f"SELECT '{name}' AS report, count(*) AS rows FROM ({sql.strip()})"


# Plain SQL stating the row counts the five report folders hold after a fresh export.
EXPORT_REPORTS_CSV_SQL = "\nUNION ALL\n".join(
    _rows_sql(n, s)
    for n, s in [
        ("top_airports_by_flights", reports.TOP_AIRPORTS_BY_FLIGHTS_SQL),
        ("top_airlines_on_time", reports.TOP_AIRLINES_ON_TIME_SQL),
        ("top_routes_by_origin", reports.TOP_ROUTES_BY_ORIGIN_SQL),
        ("weekday_arrival_delay", reports.WEEKDAY_ARRIVAL_DELAY_SQL),
        ("delay_reason_breakdown", reports.DELAY_REASON_BREAKDOWN_SQL),
    ]
)
