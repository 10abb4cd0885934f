"""Projections, filters and reshaping."""

from __future__ import annotations

import functools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def filter_rows(df: DataFrame, condition: Column) -> DataFrame:
    """Keep the rows whose condition is true; NULL drops the row."""
    return df.where(condition)


def select_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Pick and order columns by name."""
    return df.select(*names)


def select_expressions(df: DataFrame, exprs: Sequence[Column]) -> DataFrame:
    """Project any expressions, window expressions included."""
    return df.select(*exprs)


def with_constant(df: DataFrame, name: str, value: str) -> DataFrame:
    """Add or replace a column holding one string."""
    return df.withColumn(name, F.lit(value).cast("string"))


def with_expression(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add or replace a computed column."""
    return df.withColumn(name, expr)


def rename_column(df: DataFrame, old: str, new: str) -> DataFrame:
    """Rename a column; an unknown name leaves the table as it is."""
    return df.withColumnRenamed(old, new)


def drop_column(df: DataFrame, name: str) -> DataFrame:
    """Remove a column; an unknown name leaves the table as it is."""
    return df.drop(name)


def melt_column(df: DataFrame, attribute: str, value: str, source: str) -> DataFrame:
    """Add an attribute column holding ``source``'s name and a value column
    holding its value; every row and column stays."""
    return df.withColumns({attribute: F.lit(source), value: F.col(source)})


def unpivot_positive(
    df: DataFrame,
    columns: Sequence[str],
    name_column: str = "name",
    value_column: str = "value",
    ids: Sequence[str] = (),
) -> DataFrame:
    """Turn measure columns into ``(name, value)`` rows, keeping values above zero.

    One pass over the input: ``unpivot`` expands each row in place, so no
    union of per-column scans is needed.
    """
    long = df.unpivot(list(ids), list(columns), name_column, value_column)
    return long.where(F.col(value_column) > 0)


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    """Stack tables of the same shape by position, keeping duplicates."""
    if not frames:
        raise ValueError("union_all needs at least one table")
    return functools.reduce(DataFrame.union, frames)
