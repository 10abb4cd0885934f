"""Sorting, global and per-group top-N, and shares of a total."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DIRECTIONS = ("asc", "desc")


def validate_direction(direction: str) -> str:
    """Return the direction if it is exactly 'asc' or 'desc'; raise otherwise."""
    if direction not in DIRECTIONS:
        raise ValueError(f"direction must be 'asc' or 'desc', not {direction!r}")
    return direction


def order_key(column: str | Column, direction: str) -> Column:
    """Sort key in Spark's default NULL order: first ascending, last descending."""
    c = F.col(column) if isinstance(column, str) else column
    return c.asc_nulls_first() if validate_direction(direction) == "asc" else c.desc_nulls_last()


def sort_by_column(df: DataFrame, column: str, direction: str = "desc") -> DataFrame:
    """Sort by one column."""
    return df.orderBy(order_key(column, direction))


def sort_by_columns(df: DataFrame, columns: Sequence[str], direction: str = "desc") -> DataFrame:
    """Sort by several columns in one shared direction."""
    return df.orderBy(*[order_key(c, direction) for c in columns])


def top_n(
    df: DataFrame,
    sort_column: str,
    rank_column: str = "TOP_N",
    direction: str = "desc",
    n: int = 10,
    tie_columns: Sequence[str] = (),
) -> DataFrame:
    """The first ``n`` rows by ``sort_column``, numbered from 1 in ``rank_column``.

    Ties are broken by ``tie_columns`` ascending, so the result is
    deterministic.  Spark runs the sort and limit as a per-task top-k
    (``TakeOrderedAndProject``), so only ``n`` rows per task leave the
    executors; the numbering then runs over those ``n`` rows alone.
    """
    keys = [order_key(sort_column, direction)] + [F.col(c).asc_nulls_first() for c in tie_columns]
    best = df.orderBy(*keys).limit(n)
    ranked = best.withColumn(rank_column, F.row_number().over(Window.orderBy(*keys)).cast("bigint"))
    return ranked.select(rank_column, *[c for c in df.columns]).orderBy(rank_column)


def top_n_per_group(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[Column],
    n: int = 10,
    rank_column: str = "rank",
    rank_function: str = "row_number",
) -> DataFrame:
    """Number the rows of each group by ``order`` and keep the first ``n``.

    ``rank_function`` is ``row_number`` (ties broken by the order),
    ``rank`` (ties share a rank, gaps follow) or ``dense_rank``.  The rank is
    compared with a literal, so Spark applies a group limit before and after
    the shuffle.
    """
    fn = {"row_number": F.row_number, "rank": F.rank, "dense_rank": F.dense_rank}[rank_function]
    w = Window.partitionBy(*groups).orderBy(*order)
    return df.withColumn(rank_column, fn().over(w)).where(F.col(rank_column) <= n)


def share_of_total(
    df: DataFrame,
    value: str,
    share_column: str = "share",
    partition: Sequence[str] = (),
    percent: bool = False,
) -> DataFrame:
    """Each row's ``value`` as a fraction (or percentage) of its total.

    With ``partition`` the total is per group, computed by a window over the
    (already aggregated) rows of each group.  Without it, the grand total is
    a scalar subquery: Spark aggregates it once, in parallel, and every task
    reads the single value, so no row moves to one task.
    """
    if partition:
        total = F.sum(value).over(Window.partitionBy(*partition))
    else:
        total = df.select(F.sum(value)).scalar()
    share = F.try_divide(F.col(value).cast("double"), total.cast("double"))
    if percent:
        share = share * F.lit(100.0)
    return df.withColumn(share_column, share)


def number_within_groups(
    df: DataFrame,
    groups: Sequence[str],
    piece: Column,
    order: Sequence[Column],
    seq_column: str = "seq",
    lag_of: str | None = None,
    lag_column: str | None = None,
    size_column: str | None = None,
) -> DataFrame:
    """Number the rows of each group 1, 2, ... by ``order`` and, optionally,
    attach the previous row's ``lag_of`` value (NULL for the first row) and the
    group's number of rows.

    ``piece`` cuts a group into pieces that follow each other in ``order``,
    such as the hours of a day.  Rows are numbered within their piece, and the
    counts of the earlier pieces are added, so a busy group is the work of as
    many tasks as it has pieces.  Rows that are equal in ``order`` are numbered
    by ``lag_of``, then in any order.

    Group and piece form one struct, which is never NULL.  The join is then a
    plain equality on the key by which the rows are already partitioned, so
    they are shuffled once.
    """
    ranked = [*order, *([F.col(lag_of)] if lag_of else [])]
    within = Window.partitionBy("_key").orderBy(*ranked)
    local = df.withColumn("_key", F.struct(*groups, piece.alias("_piece"))).withColumn("_at", F.row_number().over(within))
    sizes = [F.max("_at").cast("bigint").alias("_rows")]
    if lag_of:
        local = local.withColumn("_before", F.lag(lag_of).over(within))
        sizes.append(F.max_by(lag_of, "_at").alias("_last"))
    local = local.drop(*groups)
    pieces = local.groupBy("_key").agg(*sizes).select("_key.*", *(["_last"] if lag_of else []), "_rows")
    group = Window.partitionBy(*groups)
    across = group.orderBy("_piece")
    earlier = F.sum("_rows").over(across.rowsBetween(Window.unboundedPreceding, -1))
    added = {"_offset": F.coalesce(earlier, F.lit(0))}
    if lag_of:
        added["_carried"] = F.lag("_last").over(across)
    if size_column:
        added[size_column] = F.sum("_rows").over(group)
    pieces = pieces.withColumns(added).select(F.struct(*groups, "_piece").alias("_key"), *added)
    numbered = local.join(pieces, "_key").withColumns({g: F.col("_key")[g] for g in groups})
    numbered = numbered.withColumn(seq_column, (F.col("_offset") + F.col("_at")).cast("int"))
    if lag_of:
        before = F.when(F.col("_at") == 1, F.col("_carried")).otherwise(F.col("_before"))
        numbered = numbered.withColumn(lag_column, before)
    return numbered.select(*df.columns, seq_column, *([lag_column] if lag_of else []), *([size_column] if size_column else []))
