"""Column expressions used by readers, writers and operators."""

from shelfrank.functions.numbers import (
    fixed_2dp_text,
    java_number_text,
    rounded_rating,
    strict_bigint,
    strict_decimal,
    is_finite,
)
from shelfrank.functions.text import field, split_fields

__all__ = [
    "field",
    "fixed_2dp_text",
    "is_finite",
    "java_number_text",
    "rounded_rating",
    "split_fields",
    "strict_bigint",
    "strict_decimal",
]
