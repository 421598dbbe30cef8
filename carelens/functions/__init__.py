"""Column expressions: validity periods, text matching and recoding."""

from carelens.functions.predicates import (
    contains_any_ci,
    equals_ci,
    like_any_ci,
    not_empty_string,
    not_ended,
    usable_text,
    valid_through,
)
from carelens.functions.recode import (
    contains_flag,
    decode_codes,
    relabel_containing,
    replace_containing,
    replace_exact,
)

__all__ = [
    "contains_any_ci",
    "contains_flag",
    "decode_codes",
    "equals_ci",
    "like_any_ci",
    "not_empty_string",
    "not_ended",
    "relabel_containing",
    "replace_containing",
    "replace_exact",
    "usable_text",
    "valid_through",
]
