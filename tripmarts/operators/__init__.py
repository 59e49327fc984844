"""DataFrame-to-DataFrame operators: conforming, the window, unions, counts, joins, shares."""

from tripmarts.operators.conform import conform, in_study_window, silver, stack
from tripmarts.operators.relational import (
    BROADCAST_ROW_LIMIT,
    count_by,
    join_dimension,
    row_limit_holds,
    sum_by,
    tag_union,
    with_baseline_change,
    with_change,
    with_share,
)

__all__ = [
    "BROADCAST_ROW_LIMIT",
    "conform",
    "count_by",
    "in_study_window",
    "join_dimension",
    "row_limit_holds",
    "silver",
    "stack",
    "sum_by",
    "tag_union",
    "with_baseline_change",
    "with_change",
    "with_share",
]
