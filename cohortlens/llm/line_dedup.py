"""Removal of boilerplate lines that many sites share.

A line is boilerplate if enough sites have it in documents that are otherwise different. Copies and
near copies of a document repeat its lines on many sites too; they are left to document-level
deduplication. So each use of a shared line is named by its surroundings: the nearest line of the document
that few sites have. Uses with the same surroundings count as one, on one site. Where at least three
quarters of a document are shared lines, it is a copy, and its surroundings are the least hash of these
lines, which its other copies have too. Neither the number of copies nor the length of a repeated
passage changes the count. Of a boilerplate line the first occurrence stays, and all others go.

For each line a HyperLogLog sketch of its sites is merged over the corpus. It rules out lines that are
clearly on too few sites; for the others the sites are counted exactly.

A line of one or two short words, such as "Yes.", is on many sites by chance. It is compared together
with the line above and with the line below, and goes if one of these pairs is boilerplate.

Defined cases: lines are compared without white space at both ends, so line endings don't matter; blank lines stay; a null site counts for nothing; a null text stays null; equal rows lose the same lines; documents
without an id are one document if their texts are equal; a column named `removed_lines` is replaced; only the
hashes of lines are shuffled, however long a text is; an empty table gives no row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.session import materialize
from cohortlens.sources.tables import read_table

LEAST_SITES = 5
#: A line with so many words or bytes is compared by itself.
LEAST_WORDS, LEAST_BYTES = 3, 9
#: A document with at least this share of its bytes in shared lines is a copy.
COPIED_SHARE = 0.75
WHITE_SPACE = " \t\n\v\f\r"
SKETCH_BITS = 12
#: Five standard errors of a sketch with 2^12 registers.
SKETCH_MARGIN = 5 * 1.04 / 2 ** (SKETCH_BITS / 2)


def _pair(one: Column, two: Column, side: int) -> Column:
    """The hash of two lines in a row that are long enough with the break between them, for the line on one side."""
    enough = (one["words"] + two["words"] >= LEAST_WORDS) | (one["bytes"] + 1 + two["bytes"] >= LEAST_BYTES)
    return F.when((one["bytes"] > 0) & (two["bytes"] > 0) & enough, F.xxhash64(one["line"], two["line"], F.lit(side)))


def site_lines(documents: DataFrame) -> DataFrame:
    """One row per line: its document, position, length, hash and site; short lines have a row for each neighbour."""
    bare = lambda line: F.btrim(line, F.lit(WHITE_SPACE))
    parts = F.transform(F.split("text", "\n"), lambda x: F.struct(F.xxhash64(bare(x)).alias("line"), F.size(F.split(bare(x), r"\s+")).alias("words"), F.octet_length(bare(x)).alias("bytes")))

    def keys(x: Column, i: Column) -> Column:
        pairs = F.array_compact(F.array(_pair(F.get("parts", i - 1), x, 1), _pair(x, F.get("parts", i + 1), 0)))
        long = (x["words"] >= LEAST_WORDS) | (x["bytes"] >= LEAST_BYTES)
        return F.struct(i.alias("place"), x["bytes"].alias("bytes"), F.when(long, F.array(x["line"])).otherwise(pairs).alias("keys"))

    lines = documents.select("doc_id", F.xxhash64("text").alias("version"), F.col("source").alias("site"), parts.alias("parts"))
    lines = lines.select("doc_id", "version", "site", F.inline(F.transform("parts", keys)))
    return lines.select("doc_id", "version", "site", "place", "bytes", F.explode("keys").alias("line"))


def widespread_lines(lines: DataFrame, least_sites: int) -> DataFrame:
    """(line, first) of every line that may be on `least_sites` sites; `first` is its first occurrence."""
    often = lines.groupBy("line").agg(F.count("site").alias("uses"), F.min("site").alias("a"), F.max("site").alias("b"), F.min(F.struct("doc_id", "version", "place")).alias("first"))
    often = often.where((F.col("uses") >= least_sites) & ((F.col("a") != F.col("b")) | F.lit(least_sites < 2))).select("line", "first")
    sites = lines.join(often.select("line"), "line").groupBy("line").agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", SKETCH_BITS)).alias("sites"))
    return often.join(sites.where(F.col("sites") >= least_sites * (1 - SKETCH_MARGIN) - 1), "line").select("line", "first")


def surroundings(lines: DataFrame, spread: DataFrame) -> DataFrame:
    """(line, site, around) of each use of the lines in `spread`; `around` is the same in copies of a document."""
    marked = lines.join(spread.select("line", F.lit(True).alias("shared")), "line", "left")
    document = Window.partitionBy("doc_id", "version")
    own, shared = F.col("shared").isNull(), F.col("shared").isNotNull()
    above = F.last(F.when(own, F.col("line")), ignorenulls=True).over(document.orderBy("place").rowsBetween(Window.unboundedPreceding, -1))
    first_own = F.min(F.when(own, F.struct("place", "line"))).over(document)["line"]
    copied = F.sum(F.when(shared, F.col("bytes"))).over(document) >= COPIED_SHARE * F.sum("bytes").over(document)
    around = F.when(copied, F.min(F.when(shared, F.col("line"))).over(document)).otherwise(F.coalesce(above, first_own))
    return marked.select("line", "site", "shared", around.alias("around")).where("shared and site is not null").drop("shared")


def boilerplate_lines(lines: DataFrame, least_sites: int = LEAST_SITES) -> DataFrame:
    """(line, first) of every line that different documents of at least `least_sites` sites have."""
    spread = materialize(widespread_lines(lines, least_sites), "line-spread")
    votes = surroundings(lines, spread).groupBy("line", "around").agg(F.min("site").alias("site"))
    counted = votes.select("line", "site").distinct().groupBy("line").agg(F.count("*").alias("sites")).where(F.col("sites") >= least_sites)
    return spread.join(counted, "line").select("line", "first")


def remove_boilerplate(documents: DataFrame, least_sites: int = LEAST_SITES) -> DataFrame:
    """`documents` with shared lines taken out of `text`, and `removed_lines`, the number taken out."""
    plain = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"), "text")
    lines = materialize(site_lines(plain), "lines")
    found = lines.join(boilerplate_lines(lines, least_sites), "line").where(F.struct("doc_id", "version", "place") != F.col("first"))
    dropped = found.groupBy("doc_id", "version").agg(F.collect_set("place").alias("places")).select(F.col("doc_id").alias("_doc"), F.col("version").alias("_version"), F.col("places").alias("_places"))
    same = documents["doc_id"].eqNullSafe(F.col("_doc")) & (F.xxhash64(documents["text"]) == F.col("_version"))
    text = F.expr("if(_places is null, text, array_join(filter(split(text, '\\n'), (x, i) -> not array_contains(_places, i)), '\\n'))")
    out = documents.join(dropped, same, "left").withColumn("text", text)
    return out.withColumn("removed_lines", F.coalesce(F.size("_places"), F.lit(0))).select(*[x for x in documents.columns if x != "removed_lines"], "removed_lines")


def deduplicated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored corpus without lines that many sites share."""
    return remove_boilerplate(read_table(spark, base_dir, "documents")).select("doc_id", "source", "text", "removed_lines")
