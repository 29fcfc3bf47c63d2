"""Column-level functions: text cleaning and parsing of raw export fields."""

from crashlens.functions.parse import (
    clamp_k,
    hour_of,
    resolve_k,
    split_fields,
    sum_counts,
    sum_quantities,
    to_count,
    to_quantity,
)
from crashlens.functions.text import (
    fold_label,
    fold_name,
    null_token,
    strip_bom,
    strip_cr,
    strip_space,
)

__all__ = [
    "clamp_k",
    "fold_label",
    "fold_name",
    "hour_of",
    "null_token",
    "resolve_k",
    "split_fields",
    "strip_bom",
    "strip_cr",
    "strip_space",
    "sum_counts",
    "sum_quantities",
    "to_count",
    "to_quantity",
]
