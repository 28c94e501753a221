"""Expressions that turn raw field text into typed values.

The rules follow the study's intake files: one enclosing pair of double
quotes is removed, exact missing-value tokens become NULL, and numeric fields
must be written as finite decimal numbers after trimming spaces.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortlens.study import MISSING_TOKENS

# A finite decimal number: optional sign, digits with an optional point and
# fraction (or a point and fraction alone), optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# Plain integers, parsed exactly rather than through a double.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_quotes(c: Column | str) -> Column:
    """Remove one enclosing pair of double quotes, if the field has one."""
    c = _col(c)
    quoted = c.startswith('"') & c.endswith('"') & (F.length(c) >= 2)
    return F.when(quoted, c.substr(F.lit(2), F.length(c) - F.lit(2))).otherwise(c)


def is_missing_token(c: Column | str, tokens: tuple[str, ...] = MISSING_TOKENS) -> Column:
    """True when the field equals one of the missing-value tokens exactly."""
    return _col(c).isin(list(tokens))


def _trim_spaces(c: Column) -> Column:
    return F.regexp_replace(c, r"^ +| +$", "")


def is_number_text(c: Column | str) -> Column:
    """True when the space-trimmed field is written as a finite number."""
    return parse_double(c).isNotNull()


def parse_double(c: Column | str) -> Column:
    """The field as a DOUBLE, or NULL when it is not a finite number."""
    t = _trim_spaces(_col(c))
    value = t.try_cast("double")
    finite = value.isNotNull() & ~F.isnan(value) & (F.abs(value) != F.lit(float("inf")))
    return F.when(t.rlike(NUMBER_PATTERN) & finite, value)


def parse_integral(c: Column | str) -> Column:
    """The field as a BIGINT when it is a finite number with an integral value.

    Plain digit strings are cast exactly; other forms (``1e2``, ``12.0``) go
    through a decimal, so large whole numbers keep every digit.
    """
    t = _trim_spaces(_col(c))
    value = t.try_cast("decimal(38, 18)")
    whole = (value == F.floor(value)) & t.rlike(NUMBER_PATTERN)
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("bigint")).when(whole, value.try_cast("bigint"))
