"""DataFrame-level building blocks, each a function from DataFrames to a DataFrame."""

from recordweave.operators.filters import current_rows, restrict, where_code, where_suffix
from recordweave.operators.groups import connected_groups, shared_value_groups
from recordweave.operators.history import latest, latest_by_kind, rank_history
from recordweave.operators.joins import crosswalk, enrich, flatten, lookup
from recordweave.operators.layout import apply_layout, with_constants, with_placeholders
from recordweave.operators.sets import distinct_rows, flag_any, union_distinct

__all__ = [
    "current_rows", "restrict", "where_code", "where_suffix", "connected_groups", "shared_value_groups",
    "latest", "latest_by_kind", "rank_history", "crosswalk", "enrich", "flatten",
    "lookup", "apply_layout", "with_constants", "with_placeholders", "distinct_rows",
    "flag_any", "union_distinct",
]
