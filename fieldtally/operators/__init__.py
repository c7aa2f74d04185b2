"""Relational helpers that add semantics Spark does not have by default.

Null-matching joins, first-row-per-key in an explicit order, order-free
distinct, sums that give 0 for all-NULL groups, distinct counts that count
NULL, top-k that keeps ties and seeded per-group draws.
"""

from fieldtally.operators.aggregates import (
    count_distinct_with_null,
    distinct_rows,
    draw_per_group,
    first_per_key,
    rank_desc_nulls_last,
    sum_or_zero,
    top_k_with_ties,
)
from fieldtally.operators.joins import (
    bounded_broadcast,
    existence_flag,
    full_join_coalesced,
    left_lookup_join,
    null_safe_condition,
    semi_join,
)
from fieldtally.operators.sets import union_all_by_name

__all__ = [
    "bounded_broadcast",
    "count_distinct_with_null",
    "distinct_rows",
    "draw_per_group",
    "existence_flag",
    "first_per_key",
    "full_join_coalesced",
    "left_lookup_join",
    "null_safe_condition",
    "rank_desc_nulls_last",
    "semi_join",
    "sum_or_zero",
    "top_k_with_ties",
    "union_all_by_name",
]
