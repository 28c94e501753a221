"""CSV scan and sink with the study's missing-value rules.

The scan reads every field as text, turns the missing-value tokens into NULL
and casts columns by *name*, so a file whose columns come in another order
still binds correctly.  Without declared types the types are inferred in one
aggregate over the data: a column is numeric when every present field is a
number, and integral when every number is whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.functions.text import is_missing_token, parse_double, parse_integral
from cohortlens.study import MISSING_TOKENS


def _read_text(spark: SparkSession, path: str, quoted_line_breaks: bool) -> DataFrame:
    return (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("multiLine", quoted_line_breaks)
        .option("inferSchema", False)
        .option("nullValue", None)
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def csv_columns(spark: SparkSession, path: str) -> set[str]:
    """The column names in the header of a CSV file or folder."""
    return set(_read_text(spark, path, False).columns)


def infer_types(df: DataFrame) -> dict[str, str]:
    """Type of each text column: ``bigint``, ``double`` or ``string``.

    One aggregate counts, per column, the present fields that are not numbers
    and the numbers that are not whole.  Columns with no present field are
    numeric, as a CSV reader would type them.
    """
    checks = []
    for name in df.columns:
        c = F.col(name)
        checks.append(F.count(F.when(c.isNotNull() & parse_double(c).isNull(), 1)).alias(f"t{len(checks)}"))
        checks.append(F.count(F.when(c.isNotNull() & parse_double(c).isNotNull() & parse_integral(c).isNull(), 1)).alias(f"t{len(checks)}"))
    row = df.agg(*checks).first()
    types = {}
    for i, name in enumerate(df.columns):
        not_number, not_whole = row[2 * i], row[2 * i + 1]
        if not_number:
            types[name] = "string"
        elif not_whole:
            types[name] = "double"
        else:
            types[name] = "bigint"
    return types


def csv_scan(
    spark: SparkSession,
    path: str,
    types: dict[str, str] | None = None,
    tokens: tuple[str, ...] = MISSING_TOKENS,
    quoted_line_breaks: bool = False,
) -> DataFrame:
    """Read a CSV file or folder with a header into typed columns.

    ``types`` maps column names to ``bigint``, ``double`` or ``string``;
    columns it does not name are inferred.  Missing-value tokens become NULL
    and unparseable numbers become NULL.

    A large file is read by many tasks.  With ``quoted_line_breaks`` fields may hold line
    breaks, and each file is read by one task.
    """
    raw = _read_text(spark, path, quoted_line_breaks)
    raw = raw.select([F.when(~is_missing_token(F.col(c), tokens), F.col(c)).alias(c) for c in raw.columns])
    declared = {k: v.lower() for k, v in (types or {}).items()}
    missing_types = [c for c in raw.columns if c not in declared]
    if missing_types:
        declared.update(infer_types(raw.select(missing_types)))
    out = []
    for name in raw.columns:
        kind = declared[name]
        c = F.col(name)
        if kind in ("bigint", "long", "int", "integer"):
            out.append(parse_integral(c).alias(name))
        elif kind in ("double", "float"):
            out.append(parse_double(c).alias(name))
        else:
            out.append(c.alias(name))
    return raw.select(out)


def csv_sink(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV with a header, replacing what is at ``path``.

    The result is a folder of part files.  Fields keep their surrounding
    spaces and NULL is written as an empty field.
    """
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
