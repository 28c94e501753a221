"""Projections, type-driven column choice, predicates and group labels."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from cohortlens.functions.numeric import nan_to_null


def select_rename(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Keep the mapped columns in mapping order under their new names.

    Raises ``KeyError`` naming every mapped column the input lacks.
    """
    missing = [c for c in mapping if c not in df.columns]
    if missing:
        raise KeyError(f"missing required columns: {missing}")
    return df.select([F.col(src).alias(dst) for src, dst in mapping.items()])


def numeric_columns(df: DataFrame) -> list[str]:
    """Names of the columns with a numeric type, in schema order."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)]


def text_columns(df: DataFrame) -> list[str]:
    """Names of the string columns, in schema order."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]


def select_by_type(df: DataFrame, kind: str) -> DataFrame:
    """Only the ``numeric`` or only the ``text`` columns."""
    if kind == "numeric":
        return df.select(numeric_columns(df))
    if kind == "text":
        return df.select(text_columns(df))
    raise ValueError(f"kind must be 'numeric' or 'text', not {kind!r}")


def select_existing(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """The requested columns that exist, in request order (possibly none)."""
    present = set(df.columns)
    return df.select([c for c in names if c in present])


def coerce_numeric(c: Column | str) -> Column:
    """A number, or NULL when the value does not convert (NaN included).

    Text such as ``1d`` or ``2.5f``, which a cast reads as a number with a type suffix, does not convert.
    """
    c = F.col(c) if isinstance(c, str) else c
    suffixed = c.cast("string").rlike(r"[0-9.][dDfF]\s*\z")
    return F.when(~suffixed, nan_to_null(c.try_cast("double")))


def rule_flag(conditions: Sequence[Column]) -> Column:
    """1 when every condition holds, else 0; a NULL input makes the flag 0."""
    combined = None
    for cond in conditions:
        combined = cond if combined is None else combined & cond
    return F.when(F.coalesce(combined, F.lit(False)), F.lit(1)).otherwise(F.lit(0))


def label_groups(key: Column | str, labels: Mapping[object, str]) -> Column:
    """A label chosen by the key's value; keys without a label give NULL."""
    key = F.col(key) if isinstance(key, str) else key
    expr = None
    for value, label in labels.items():
        expr = F.when(key == F.lit(value), F.lit(label)) if expr is None else expr.when(key == F.lit(value), F.lit(label))
    return expr if expr is not None else F.lit(None).cast("string")


def pick_group(key: Column | str, value: object, stat: Column | str) -> Column:
    """An aggregate reading ``stat`` of the one group whose key equals ``value``."""
    key = F.col(key) if isinstance(key, str) else key
    stat = F.col(stat) if isinstance(stat, str) else stat
    return F.max(F.when(key == F.lit(value), stat))


def unpivot_columns(df: DataFrame, columns: Sequence[str], cast: str | None = "double",
                    name_col: str = "column_name", value_col: str = "value",
                    keep: Sequence[str] = ()) -> DataFrame:
    """Long form (keep..., column name, value) of the chosen columns.

    Values are cast to one type first, because ``unpivot`` needs a common type.
    """
    cols = list(columns)
    casted = df.select(*keep, *[(F.col(c).cast(cast) if cast else F.col(c)).alias(c) for c in cols])
    return casted.unpivot(list(keep), cols, name_col, value_col)
