"""Column expressions shared by the operators."""

from cohortlens.functions.numeric import (
    drop_negative_zero,
    exact_mean,
    nan_to_null,
    normalize_nan,
    round_even,
    safe_div,
)
from cohortlens.functions.text import (
    is_missing_token,
    is_number_text,
    parse_double,
    parse_integral,
    strip_quotes,
)

__all__ = [
    "drop_negative_zero",
    "exact_mean",
    "nan_to_null",
    "normalize_nan",
    "round_even",
    "safe_div",
    "is_missing_token",
    "is_number_text",
    "parse_double",
    "parse_integral",
    "strip_quotes",
]
