"""Schema-agnostic table operators.

Each operator is a pure function from DataFrame to DataFrame, built only from
built-in Spark expressions, so a chain of them is one Catalyst plan.  Callers
extend them by passing their own ``Column`` expressions.
"""

from aerolytics.operators.aggregates import (
    count_positive,
    date_range,
    global_aggregate,
    group_by_key,
    group_by_keys,
    sum_positive,
)
from aerolytics.operators.basic import (
    drop_column,
    filter_rows,
    melt_column,
    rename_column,
    select_columns,
    select_expressions,
    union_all,
    unpivot_positive,
    with_constant,
    with_expression,
)
from aerolytics.operators.joins import join_tables
from aerolytics.operators.ranking import (
    number_within_groups,
    order_key,
    share_of_total,
    sort_by_column,
    sort_by_columns,
    top_n,
    top_n_per_group,
    validate_direction,
)

__all__ = [
    "count_positive",
    "date_range",
    "drop_column",
    "filter_rows",
    "global_aggregate",
    "group_by_key",
    "group_by_keys",
    "join_tables",
    "melt_column",
    "number_within_groups",
    "order_key",
    "rename_column",
    "select_columns",
    "select_expressions",
    "share_of_total",
    "sort_by_column",
    "sort_by_columns",
    "sum_positive",
    "top_n",
    "top_n_per_group",
    "union_all",
    "unpivot_positive",
    "validate_direction",
    "with_constant",
    "with_expression",
]
