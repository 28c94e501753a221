"""Raw text intake: parse delivered lines, audit uploads and load them.

Clinics deliver upload files whose fields are still text.  Each line of
``intake_text`` carries its ``upload_id`` and ``line_no``; ``upload_batches``
is the manifest with one row per upload (sending site, arrival time, file
name, declared row count and load status).

Parsing binds fields by column *name* and types them by the study schema:

* one enclosing pair of double quotes is removed;
* a field equal to a missing-value token (exact, case-sensitive) is NULL;
* numeric columns accept a space-trimmed finite decimal number (sign,
  digits, optional fraction, optional exponent); anything else is NULL, and
  BIGINT columns keep integral values only;
* text columns keep the remaining text unchanged, spaces included.

All of it is column expressions in the scan stage, so parsing is a narrow
projection with no shuffle.  Choosing the upload of a file that was sent more
than once is a window over the manifest, which has one row per upload, and a
join of the lines against the chosen uploads (planned by adaptive execution:
broadcast while the manifest is small, shuffled otherwise).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.functions.text import is_missing_token, parse_double, parse_integral, strip_quotes
from cohortlens.sources.tables import read_table
from cohortlens.study import INTEGER_COLUMNS, MISSING_TOKENS, STUDY_COLUMNS, TEXT_COLUMNS

LOADED = "loaded"


def present_field(c: Column | str, tokens: tuple[str, ...] = MISSING_TOKENS) -> Column:
    """The field without its enclosing quotes, or NULL for a missing-value token."""
    unquoted = strip_quotes(c)
    return F.when(~is_missing_token(unquoted, tokens), unquoted)


def parse_field(raw: str, c: Column) -> Column:
    """A field typed by the study column ``raw`` (BIGINT, DOUBLE or text)."""
    field = present_field(c)
    if raw in TEXT_COLUMNS:
        return field
    if raw in INTEGER_COLUMNS:
        return parse_integral(field)
    return parse_double(field)


def bad_field(raw: str, c: Column) -> Column:
    """True for a numeric field that is neither a missing token nor a number."""
    field = present_field(c)
    if raw in TEXT_COLUMNS:
        return F.lit(False)
    return field.isNotNull() & parse_double(field).isNull()


def parse_lines(lines: DataFrame, keep: tuple[str, ...] = ("upload_id", "line_no")) -> DataFrame:
    """Typed study columns of raw intake lines, one row per line.

    Columns are found by name, so the file's column order does not matter;
    a study column the lines lack raises ``KeyError``.
    """
    missing = [c for c in STUDY_COLUMNS if c not in lines.columns]
    if missing:
        raise KeyError(f"intake lines lack study columns: {missing}")
    typed = [parse_field(raw, F.col(raw)).alias(raw) for raw in STUDY_COLUMNS]
    return lines.select(*[F.col(k) for k in keep], *typed)


def bad_field_count(lines: DataFrame) -> Column:
    """Per line: the number of numeric fields that do not parse."""
    flags = [bad_field(raw, F.col(raw)).cast("int") for raw in STUDY_COLUMNS if raw not in TEXT_COLUMNS]
    total = flags[0]
    for f in flags[1:]:
        total = total + f
    return total


def first_copy_order() -> Window:
    """Uploads of one file (site and file name) from earliest to latest arrival."""
    return Window.partitionBy("site_id", "file_name").orderBy(F.col("received_at").asc(), F.col("upload_id").asc())


def chosen_uploads(manifest: DataFrame) -> DataFrame:
    """The loaded upload of each file to keep: its earliest loaded copy.

    Failed uploads are ignored, so when the first copy of a file failed the
    earliest loaded resend is kept.  Returns upload_id, site_id, received_at.
    """
    loaded = manifest.where(F.col("status") == F.lit(LOADED))
    ranked = loaded.withColumn("_copy", F.row_number().over(first_copy_order()))
    return ranked.where(F.col("_copy") == 1).select("upload_id", "site_id", "received_at")


def load_lines(lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """Typed lines of the chosen uploads with their site and arrival time."""
    chosen = chosen_uploads(manifest)
    kept = lines.join(chosen, "upload_id", "inner")
    parsed = parse_lines(kept, keep=("upload_id", "line_no", "site_id", "received_at"))
    return parsed


def audit_uploads(lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """One row per upload: declared against present lines, bad fields and resends.

    ``resend`` is true when another upload of the same site and file name
    arrived earlier (or at the same time with a smaller id), whatever its
    status.  Lines are counted per upload before the join, so the join sees
    one row per upload.
    """
    per_upload = lines.groupBy("upload_id").agg(
        F.count(F.lit(1)).alias("lines_present"),
        F.sum(bad_field_count(lines)).alias("bad_fields"),
    )
    ranked = manifest.withColumn("_copy", F.row_number().over(first_copy_order()))
    out = ranked.join(per_upload, "upload_id", "left")
    present = F.coalesce(F.col("lines_present"), F.lit(0).cast("long"))
    return out.select(
        "upload_id",
        "site_id",
        "status",
        "declared_rows",
        present.alias("lines_present"),
        F.coalesce(F.col("bad_fields"), F.lit(0).cast("long")).alias("bad_fields"),
        (F.col("_copy") > 1).alias("resend"),
        (present == F.col("declared_rows")).alias("count_ok"),
    )


def intake_text_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every intake line of a data folder with its study columns typed."""
    return parse_lines(read_table(spark, base_dir, "intake_text"))


def intake_batch_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed lines of the loaded uploads, each file's first loaded copy only."""
    return load_lines(read_table(spark, base_dir, "intake_text"), read_table(spark, base_dir, "upload_batches"))


def intake_upload_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per upload: status, declared and present lines, bad numeric fields, resend flag."""
    return audit_uploads(read_table(spark, base_dir, "intake_text"), read_table(spark, base_dir, "upload_batches"))


# DuckDB statements of the same results, over views named after the tables.
def _field_sql(c: str) -> str:
    unquoted = f"CASE WHEN length({c}) >= 2 AND {c} LIKE '\"%\"' THEN substr({c}, 2, length({c}) - 2) ELSE {c} END"
    tokens = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)
    return f"CASE WHEN ({unquoted}) IN ({tokens}) THEN NULL ELSE ({unquoted}) END"


def _number_sql(raw: str) -> str:
    t = f"regexp_replace({_field_sql(raw)}, '^ +| +$', '', 'g')"
    return (f"CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
              f"AND isfinite(TRY_CAST({t} AS DOUBLE)) THEN TRY_CAST({t} AS DOUBLE) END")


def _typed_sql(raw: str) -> str:
    if raw in TEXT_COLUMNS:
        return _field_sql(raw)
    number = _number_sql(raw)
    if raw not in INTEGER_COLUMNS:
        return number
    t = f"regexp_replace({_field_sql(raw)}, '^ +| +$', '', 'g')"
    return (f"CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN TRY_CAST({t} AS BIGINT) "
            f"WHEN {number} = floor({number}) AND abs({number}) < 9.223372036854775e18 "
            f"THEN CAST({number} AS BIGINT) END")


_TYPED_COLUMNS = ", ".join(f"{_typed_sql(c)} AS {c}" for c in STUDY_COLUMNS)
_BAD_FIELDS = " + ".join(
    f"CAST(({_field_sql(c)}) IS NOT NULL AND ({_number_sql(c)}) IS NULL AS INTEGER)"
    for c in STUDY_COLUMNS if c not in TEXT_COLUMNS
)
_CHOSEN_SQL = """chosen AS (SELECT upload_id, site_id, received_at FROM (
    SELECT *, row_number() OVER (PARTITION BY site_id, file_name ORDER BY received_at, upload_id) AS k
    FROM upload_batches WHERE status = 'loaded') WHERE k = 1)"""

INTAKE_TEXT_PARSE_SQL = f"""
SELECT upload_id, line_no, {_TYPED_COLUMNS} FROM intake_text
"""

INTAKE_BATCH_LOAD_SQL = f"""
WITH {_CHOSEN_SQL}
SELECT l.upload_id, l.line_no, c.site_id, c.received_at, {_TYPED_COLUMNS}
FROM intake_text l JOIN chosen c USING (upload_id)
"""

INTAKE_UPLOAD_AUDIT_SQL = f"""
WITH p AS (SELECT upload_id, count(*) AS lines_present, sum({_BAD_FIELDS}) AS bad_fields
           FROM intake_text GROUP BY upload_id),
m AS (SELECT *, row_number() OVER (PARTITION BY site_id, file_name ORDER BY received_at, upload_id) AS k
      FROM upload_batches)
SELECT m.upload_id, m.site_id, m.status, m.declared_rows, coalesce(p.lines_present, 0) AS lines_present,
       CAST(coalesce(p.bad_fields, 0) AS BIGINT) AS bad_fields, m.k > 1 AS resend,
       coalesce(p.lines_present, 0) = m.declared_rows AS count_ok
FROM m LEFT JOIN p USING (upload_id)
"""
