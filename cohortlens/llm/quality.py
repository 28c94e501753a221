"""A quality filter: perplexity under an interpolated modified Kneser-Ney model of trusted text.

The model reads text as symbols of an alphabet of 64: letters, an upper-case letter, digits, marks,
classes of non-ASCII bytes, and one symbol for a word that repeats the word before it. Its n-grams have
six symbols. All trusted documents but the part that sets the thresholds are counted, so the model
grows with the trusted text. No task and no driver ever holds all of it.

Whole texts are read twice and never shuffled:

1. Each block of stored documents yields its distinct n-grams, with their counts in trusted text.
2. Counts, continuation counts and context totals are grouped by n-gram and by context. A context has at
   most 64 n-grams, so none of these groups is large. Joins from the shortest n-grams to the longest give
   each n-gram its interpolated probability.
3. The probabilities are joined to the blocks that hold the n-grams and stored by block.
4. Each block is read again and its documents are scored with the n-grams of that block alone.

Perplexity is per symbol of the whole text, with a repeated word counted at its full length, so noise
has a high one and endless repetition a low one. A document is kept if its perplexity lies within
the limits of its language. They follow from both quantiles of trusted documents that the model has
not seen. Languages with few such documents use the limits of all.

Defined cases: a null or blank text has no perplexity and is not kept; a null language is a language of
its own; without any trusted document every text is kept; equal rows get equal results.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.llm.files import read_part
from cohortlens.llm.hashindex import HashIndex
from cohortlens.llm.textscan import NOT_SPACE, Texts, mix, scan, slices
from cohortlens.session import materialize, scratch_path
from cohortlens.sources.tables import read_table

ORDER = 6
SYMBOL_BITS = 6
SYMBOLS = 1 << SYMBOL_BITS
START, UPPER, NUMBER, BLANK, NEW_LINE, REPEATED, OTHER_MARK = 0, 27, 28, 29, 30, 31, 51
MARKS = ".,;:!?'\"-()|/&%$#@*"

SYMBOL_OF = np.full(256, OTHER_MARK, dtype=np.uint8)
SYMBOL_OF[:33] = BLANK
SYMBOL_OF[10] = NEW_LINE
SYMBOL_OF[48:58] = NUMBER
SYMBOL_OF[65:91] = UPPER
SYMBOL_OF[97:123] = np.arange(1, 27)
SYMBOL_OF[[ord(x) for x in MARKS]] = np.arange(32, 32 + len(MARKS))
SYMBOL_OF[128:192] = 52 + np.arange(64) % 8
SYMBOL_OF[192:196], SYMBOL_OF[196:224], SYMBOL_OF[224:240], SYMBOL_OF[240:] = 60, 61, 62, 63

#: The share of held-out trusted documents beyond either quantile is 1 - QUANTILE.
QUANTILE = 0.99
#: A document is rejected beyond so many times the distance from the language's mean to a quantile.
TOLERANCE = 3.0
#: One in so many trusted documents sets the thresholds instead of being counted.
HELD_OUT = 5
#: A short text is scored as if so many symbols of average text came with it.
PRIOR_SYMBOLS = 150
#: Languages with fewer held-out documents use the thresholds of all.
LEAST_DOCUMENTS = 20
#: Consecutive rows of a file that share one table of n-grams.
BLOCK_ROWS = 16_384
#: Bytes of text scanned at a time. The n-gram codes of a slice take some fifty times as much memory.
SCAN_BYTES = 1 << 19
#: A task passes its n-grams on whenever it holds so many; the shuffle combines them.
HELD_GRAMS = 4_000_000

GRAMS = "block long, gram long, n long"
SCORE = "doc_id long, lang string, symbols long, log_likelihood double"


def ngram_codes(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """The code of the n-gram that ends at each symbol, and the bounds of each text's symbols."""
    words = scan(texts, NOT_SPACE, lower=False)
    same = np.zeros(len(words.hashes), dtype=bool)
    same[1:] = words.hashes[1:] == words.hashes[:-1]
    same[words.first[:-1][words.counts > 0]] = False
    symbols = SYMBOL_OF[texts.data]
    begin, end = words.starts[same], words.ends[same]
    symbols[begin] = REPEATED
    step = np.zeros(len(symbols) + 2, np.int8)
    np.add.at(step, begin + 1, 1)
    np.add.at(step, end, -1)
    keep = np.cumsum(step[: len(symbols)], dtype=np.int8) == 0
    bounds = np.concatenate([[0], np.cumsum(keep)])[texts.offsets]
    symbols = symbols[keep].astype(np.int64)
    firsts = bounds[:-1][np.diff(bounds) > 0]
    codes, earlier = symbols.copy(), symbols
    for back in range(1, ORDER):
        earlier = np.concatenate([[START], earlier[:-1]]).astype(np.int64)
        earlier[firsts] = START
        codes |= earlier << (SYMBOL_BITS * back)
    return codes, bounds


def in_blocks(documents: DataFrame) -> DataFrame:
    """`documents` with the block that each row is stored in; rows that are not read from Parquet are stored first."""
    block = F.xxhash64("_metadata.file_path", F.floor(F.col("_metadata.row_index") / BLOCK_ROWS)).alias("block")
    try:
        return documents.select("*", block)
    except AnalysisException:
        return materialize(documents, "texts").select("*", block)


def by_block(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    """The runs of rows that lie in one block."""

    def runs() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            blocks = batch["block"].to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(blocks)) + 1).tolist(), len(blocks)]
            yield from ((int(blocks[a]), batch.slice(a, b - a)) for a, b in zip(cuts, cuts[1:]) if b > a)

    for block, found in groupby(runs(), key=lambda run: run[0]):
        yield block, (batch for _, batch in found)


def summed(grams: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams in ascending order with their added counts."""
    grams, counts = np.concatenate(grams), np.concatenate(counts)
    order = np.argsort(grams, kind="stable")
    grams, counts = grams[order], counts[order]
    first = np.flatnonzero(np.diff(grams, prepend=-1))
    return grams[first], np.add.reduceat(counts, first) if len(first) else counts


def block_grams(trusted: str) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The distinct n-grams of each block with their uses in the trusted documents stored under `trusted`."""

    def emit(block: int, grams: np.ndarray, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
        for at in range(0, len(grams), 100_000):
            part = slice(at, at + 100_000)
            yield pa.record_batch({"block": pa.array(np.full(len(grams[part]), block)), "gram": pa.array(grams[part]), "n": pa.array(counts[part])})

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, rows in by_block(batches):
            known = read_part(trusted, "block", block, ["doc_id"])
            known = np.unique(known["doc_id"].to_numpy()) if known else np.zeros(0, np.int64)
            grams, counts = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for batch in rows:
                ids = batch["doc_id"].to_pandas()
                good = (ids.isin(known) & ids.notna()).to_numpy()
                for begin, end, texts in slices(batch["text"], SCAN_BYTES):
                    codes, bounds = ngram_codes(texts)
                    counted = np.repeat(good[begin:end], np.diff(bounds))
                    learnt, uses = np.unique(codes[counted], return_counts=True)
                    others = np.unique(codes[~counted])
                    grams += [learnt, others]
                    counts += [uses.astype(np.int64), np.zeros(len(others), np.int64)]
                    if sum(map(len, grams)) > HELD_GRAMS:
                        merged, total = summed(grams, counts)
                        grams, counts = [merged], [total]
                        if len(merged) > HELD_GRAMS // 2:
                            yield from emit(block, merged, total)
                            grams, counts = [merged[:0]], [total[:0]]
            yield from emit(block, *summed(grams, counts))

    return run


def discounts(grams: DataFrame) -> list[float]:
    """The discounts of modified Kneser-Ney smoothing for counts of one, two, and three and more."""
    row = grams.agg(*[F.count_if(F.col("n") == i) for i in range(1, 5)]).first()
    n1, n2, n3, n4 = (max(x, 1) for x in row)
    share = n1 / (n1 + 2 * n2)
    return [min(max(x, 0.1), i + 0.9) for i, x in enumerate((1 - 2 * share * n2 / n1, 2 - 3 * share * n3 / n2, 3 - 4 * share * n4 / n3))]


def probabilities(grams: DataFrame) -> DataFrame:
    """The probability of the last symbol of each n-gram (gram, n) after the others; n is 0 if it was never learnt."""
    levels = [materialize(grams.groupBy("gram").agg(F.sum("n").alias("n")), "ngrams")]
    for order in range(ORDER - 1, 0, -1):
        tail = F.col("gram").bitwiseAND(SYMBOLS**order - 1).alias("gram")
        levels.append(materialize(levels[-1].groupBy(tail).agg(F.count_if(F.col("n") > 0).alias("n")), "ngrams"))
    context = Window.partitionBy(F.shiftright("gram", SYMBOL_BITS))
    shorter = None
    for order, level in enumerate(reversed(levels), 1):
        one, two, more = discounts(level)
        discount = F.when(F.col("n") == 0, 0.0).when(F.col("n") == 1, one).when(F.col("n") == 2, two).otherwise(more)
        total = F.sum("n").over(context)
        rows = level.withColumn("discount", discount).select(
            "gram",
            F.when(total > 0, (F.col("n") - F.col("discount")) / total).otherwise(0.0).alias("share"),
            F.when(total > 0, F.sum("discount").over(context) / total).otherwise(1.0).alias("back_off"),
        )
        if shorter is None:
            rows = rows.withColumn("below", F.lit(1 / SYMBOLS))
        else:
            rows = rows.withColumn("tail", F.col("gram").bitwiseAND(SYMBOLS ** (order - 1) - 1)).join(shorter, "tail")
        found = F.col("share") + F.col("back_off") * F.col("below")
        shorter = rows.select(F.col("gram").alias("tail"), found.alias("below"))
    return shorter.select(F.col("tail").alias("gram"), F.col("below").alias("probability"))


def score(rows: DataFrame, tables: str) -> DataFrame:
    """The number of symbols of each text and their log-likelihood, by the n-gram tables stored by block under `tables`."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, found in by_block(batches):
            table = read_part(tables, "block", block, ["gram", "value"])
            grams, at = np.unique(table["gram"].to_numpy(), return_index=True) if table else (np.zeros(0, np.int64), np.zeros(0, np.int64))
            index = HashIndex(mix(grams.astype(np.uint64)))
            values = table["value"].to_numpy()[at] if table else np.zeros(0, np.float32)
            for batch in found:
                for begin, end, texts in slices(batch["text"], SCAN_BYTES):
                    codes, bounds = ngram_codes(texts)
                    full = np.diff(bounds) > 0
                    sums = np.zeros(len(texts))
                    if full.any():
                        place = index.find(mix(codes.astype(np.uint64)))
                        if (place < 0).any():
                            raise RuntimeError(f"block {block} changed while it was scored")
                        sums[full] = np.add.reduceat(values[place], bounds[:-1][full], dtype=np.float64)
                    yield pa.record_batch({"doc_id": batch["doc_id"][begin:end], "lang": batch["lang"][begin:end], "symbols": pa.array(np.diff(texts.offsets)), "log_likelihood": pa.array(sums)})

    return rows.select("doc_id", "lang", "text", "block").mapInArrow(run, SCORE)


def likelihoods(documents: DataFrame, trusted: DataFrame) -> DataFrame:
    """Score every row of `documents` (doc_id, lang, text) by a model of those whose doc_id is in `trusted`."""
    spark = documents.sparkSession
    rows = in_blocks(documents)
    known, tables = scratch_path(spark, "trusted"), scratch_path(spark, "ngram-tables")
    rows.select("doc_id", "block").join(trusted, "doc_id", "left_semi").repartition("block").write.partitionBy("block").parquet(known)
    grams = materialize(rows.select("doc_id", "text", "block").mapInArrow(block_grams(known), GRAMS), "block-ngrams")
    values = probabilities(grams).select("gram", F.log("probability").cast("float").alias("value"))
    grams.select("block", "gram").join(values, "gram").repartition("block", F.col("gram") % 4).write.partitionBy("block").parquet(tables)
    return score(rows, tables)


def judge_quality(documents: DataFrame, trusted: DataFrame, quantile: float = QUANTILE) -> DataFrame:
    """Per row of `documents` (doc_id, lang, text): doc_id, lang, perplexity, lowest, highest, kept.

    `trusted` holds the doc_id of documents known to be good; a repeated id counts once.
    """
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("lang").cast("string").alias("lang"), "text")
    good = trusted.select(F.col("doc_id").cast("long").alias("doc_id")).where("doc_id is not null").distinct()
    held_out = F.pmod(F.xxhash64("doc_id"), F.lit(HELD_OUT)) == 0
    scores = materialize(likelihoods(rows, good.where(~held_out)), "likelihoods")
    known = materialize(scores.join(good.where(held_out), "doc_id", "left_semi").where("symbols > 0"), "held-out")

    mean = (-F.sum("log_likelihood") / F.sum("symbols")).alias("mean")
    entropy = (PRIOR_SYMBOLS * F.col("mean") - F.col("log_likelihood")) / (PRIOR_SYMBOLS + F.col("symbols"))
    limits = lambda rows, *keys: rows.groupBy(*keys).agg(F.first("mean").alias("mean"), F.expr(f"percentile_approx(entropy - mean, array({1 - quantile}, {quantile}), 10000)").alias("off"), F.count("*").alias("n"))
    everything = known.agg(mean).first()["mean"]
    if everything is None:
        return scores.select("doc_id", "lang", F.when(F.col("symbols") > 0, F.exp(-F.col("log_likelihood") / F.col("symbols"))).alias("perplexity"), *[F.lit(None).cast("double").alias(x) for x in ("lowest", "highest")], (F.col("symbols") > 0).alias("kept"))
    overall = limits(known.withColumn("mean", F.lit(everything)).withColumn("entropy", entropy)).first()
    means = known.groupBy(F.col("lang").alias("of")).agg(mean)
    own = limits(known.join(means, F.col("lang").eqNullSafe(F.col("of"))).withColumn("entropy", entropy), "of").where(F.col("n") >= LEAST_DOCUMENTS)

    out = scores.join(own.select("of", "mean", "off"), F.col("lang").eqNullSafe(F.col("of")), "left")
    out = out.withColumn("off", F.coalesce("off", F.array(*map(F.lit, overall["off"])))).withColumn("mean", F.coalesce("mean", F.lit(everything))).withColumn("entropy", entropy)
    bound = lambda i: F.exp(F.col("mean") + TOLERANCE * F.col("off")[i])
    out = out.select("doc_id", "lang", F.when(F.col("symbols") > 0, F.exp("entropy")).alias("perplexity"), bound(0).alias("lowest"), bound(1).alias("highest"))
    return out.withColumn("kept", F.coalesce(F.col("perplexity").between(F.col("lowest"), F.col("highest")), F.lit(False)))


def trusted_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ids of stored documents that reviewers labelled as good text."""
    return read_table(spark, base_dir, "labels").where("quality = 1").select("doc_id")


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Perplexity and verdict for every stored document."""
    return judge_quality(read_table(spark, base_dir, "documents"), trusted_documents(spark, base_dir))
