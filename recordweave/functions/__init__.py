"""Column-level helpers: every one returns a built-in Spark ``Column`` expression."""

from recordweave.functions.codes import (
    after,
    as_number,
    classify,
    concat_present,
    count_present,
    date_parts,
    epoch_micros,
    fill,
    lower_text,
    present,
    recode,
    strip_space,
)

__all__ = [
    "after", "as_number", "classify", "concat_present", "count_present", "date_parts",
    "epoch_micros", "fill", "lower_text", "present", "recode", "strip_space",
]
