"""Aggregations.

All are built-in aggregate functions, so Spark computes a partial aggregate
in every map task and shuffles only one row per key and task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def group_by_key(df: DataFrame, key: str, metric: Column) -> DataFrame:
    """One aggregate per value of one key."""
    return df.groupBy(key).agg(metric)


def group_by_keys(df: DataFrame, keys: Sequence[str], metrics: Column | Sequence[Column]) -> DataFrame:
    """Aggregates per value of several keys; an expression may combine
    aggregates, such as ``sum(a) / max(b) * 100``."""
    if isinstance(metrics, Column):
        metrics = [metrics]
    return df.groupBy(*keys).agg(*metrics)


def global_aggregate(df: DataFrame, metrics: Sequence[Column]) -> DataFrame:
    """Aggregates over the whole table; always exactly one row."""
    return df.agg(*metrics)


def sum_positive(column: str) -> Column:
    """Sum of the values above zero: 0 when none is, NULL on empty input."""
    c = F.col(column)
    return F.sum(F.when(c > 0, c).otherwise(F.lit(0)))


def count_positive(column: str) -> Column:
    """Number of values above zero (0 when none is)."""
    return F.count_if(F.col(column) > 0)


def date_range(df: DataFrame, date_column: str, first: str = "first_date", last: str = "last_date") -> DataFrame:
    """Earliest and latest date of a column, NULLs ignored, in one pass."""
    return df.agg(F.min(date_column).alias(first), F.max(date_column).alias(last))
