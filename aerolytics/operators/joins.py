"""Joins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame


def join_tables(left: DataFrame, right: DataFrame, condition: Column | str | list, how: str = "inner") -> DataFrame:
    """Join on any condition; the join type goes straight to Spark."""
    return left.join(right, condition, how)
