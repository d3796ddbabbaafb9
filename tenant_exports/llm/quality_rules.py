"""Rule-based document quality with cutoffs whose false rejections are bounded.

Fixed base rules drop very short and highly repetitive documents.  For the
other measures a cutoff is *learned* per stratum (language) from labelled
documents: the strictest one for which an exact binomial test shows that it
rejects no more than its share of ``max_false_rejection``.  The measures have
equal shares, so all of them together reject at most that part of the good
documents.  The tests share one error probability over all strata and measures
(Bonferroni); within one measure cutoffs are tested from lenient to strict,
which costs nothing more because rejections only grow.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenant_exports.llm.common import let, stored, words_of

WINDOW_WORDS = 5
SYMBOLS = "[#*$%&|<>]"
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20

# Candidate cutoffs per measure, lenient to strict; a document is rejected above its cutoff.
CUTOFFS = {
    "symbol_share": (0.5, 0.2, 0.1, 0.05, 0.02),
    "exclamation_share": (0.5, 0.2, 0.1, 0.05, 0.02),
    "repeated_share": (0.15, 0.1, 0.05),
    "duplicate_line_share": (0.8, 0.6, 0.4, 0.3),
}


def _window_codes(words: Column) -> Column:
    """A 64-bit hash of each window of five words, in text order."""
    starts = F.slice(words, F.lit(1), F.greatest(F.size(words) - (WINDOW_WORDS - 1), F.lit(0)))
    return F.transform(starts, lambda word, at: F.xxhash64(
        word, *(F.get(words, at + ahead) for ahead in range(1, WINDOW_WORDS))))


def _covered_words(codes: Column) -> Column:
    """Words covered by windows that occur twice or more.

    Code and position are packed into one long (the code rounded down to a
    multiple of the number of windows, plus the position), so that one sort of
    plain longs brings equal windows together in linear memory.  The rounding
    also makes some different codes agree, so where it does, full codes are compared.
    """
    count = F.size(codes)
    bucket = lambda packed: packed - F.pmod(packed, count)
    packed = F.sort_array(F.transform(codes, lambda code, at: bucket(F.shiftright(code, 1)) + at))

    def starts(ordered: Column) -> Column:
        same = lambda here, other: F.coalesce(bucket(here) == bucket(other), F.lit(False))
        alike = F.filter(ordered, lambda here, at: same(here, F.get(ordered, at - 1)) | same(here, F.get(ordered, at + 1)))
        whole = F.sort_array(F.transform(alike, lambda here: F.struct(
            F.get(codes, F.pmod(here, count).cast("int")).alias("code"), F.pmod(here, count).alias("at"))))
        return let(whole, repeated)

    def repeated(ordered: Column) -> Column:
        same = lambda here, at: F.coalesce(here["code"] == F.get(ordered, at)["code"], F.lit(False))
        return F.sort_array(F.transform(F.filter(ordered, lambda here, at: same(here, at - 1) | same(here, at + 1)), lambda here: here["at"]))

    def covered(at: Column) -> Column:
        steps = F.transform(at, lambda here, i: F.least(
            F.lit(WINDOW_WORDS).cast("long"), F.coalesce(F.get(at, i + 1) - here, F.lit(WINDOW_WORDS).cast("long"))))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda total, step: total + step)

    return let(packed, lambda ordered: let(starts(ordered), covered))


def repeated_words(words: Column) -> Column:
    """The number of words inside five-word windows found at least twice in the text."""
    return let(_window_codes(words), lambda codes: F.when(
        F.size(F.array_distinct(codes)) == F.size(codes), F.lit(0).cast("long")).otherwise(_covered_words(codes)))


def text_measures(docs: DataFrame, stratum: str = "lang") -> DataFrame:
    """Counts over every whole text: one row per row of ``docs``.

    A NULL or empty text has no words and no lines.  ``stratum`` is kept for the cutoffs.
    """
    text = F.coalesce(F.col("text"), F.lit(""))

    def counts(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            repeated_words(words).alias("n_repeat_words"))

    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    symbols = F.when(text.rlike(SYMBOLS), F.regexp_count(text, F.lit(SYMBOLS))).otherwise(0)
    measured = docs.select(
        "doc_id", F.col(stratum).cast("string").alias("stratum"), let(words_of(F.col("text")), counts).alias("counts"),
        symbols.cast("long").alias("n_symbols"),
        let(lines, lambda found: F.struct(
            F.size(found).cast("long").alias("all"),
            (F.size(found) - F.size(F.array_distinct(found))).cast("long").alias("repeated"))).alias("lines"),
        F.when(F.contains(text, F.lit("!")), F.regexp_count(text, F.lit("!"))).otherwise(0).alias("exclamations"))
    share = lambda part, whole: F.when(whole > 0, part / whole).otherwise(0.0)
    return measured.select(
        "doc_id", "stratum", "counts.n_words", "counts.word_chars", "n_symbols",
        F.col("lines.repeated").alias("n_dup_lines"), "counts.n_repeat_words",
        share(F.col("n_symbols"), F.col("counts.word_chars")).alias("symbol_share"),
        share(F.col("exclamations"), F.col("counts.word_chars")).alias("exclamation_share"),
        share(F.col("counts.n_repeat_words"), F.col("counts.n_words")).alias("repeated_share"),
        share(F.col("lines.repeated"), F.col("lines.all")).alias("duplicate_line_share"))


def base_failed() -> Column:
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))


def _log_gamma(x: Column) -> Column:
    """ln Γ(x) for x >= 1: Stirling's series at x + 7 and the recurrence back."""
    y = x + 7
    series = (y - 0.5) * F.log(y) - y + 0.5 * math.log(2 * math.pi) + 1 / (12 * y) - 1 / (360 * y * y * y)
    product = x
    for step in range(1, 7):
        product = product * (x + step)
    return series - F.log(product)


def binomial_tail(rejected: Column, trials: Column, rate: float) -> Column:
    """P(X <= rejected) for X ~ Binomial(trials, rate): how surprising so few rejections are."""
    n = trials.cast("double")
    term = lambda j: F.exp(
        _log_gamma(n + 1) - _log_gamma(j + 1) - _log_gamma(n - j + 1)
        + j * math.log(rate) + (n - j) * math.log1p(-rate))
    return F.aggregate(F.sequence(F.lit(0).cast("long"), rejected), F.lit(0.0), lambda total, j: total + term(j.cast("double")))


def learn_cutoffs(measures: DataFrame, good: DataFrame, max_false_rejection: float = 0.02,
                  error_probability: float = 0.05) -> DataFrame:
    """The strictest proven cutoff per stratum and measure; NULL where too few labels prove any.

    ``good`` holds the ``doc_id`` of documents labelled good.  Those that fail the base rules are left out.
    """
    held = measures.where(~base_failed()).join(good.select("doc_id").distinct(), "doc_id", "left_semi")
    columns = [(name, cutoff) for name, cutoffs in CUTOFFS.items() for cutoff in cutoffs]
    counted = held.groupBy("stratum").agg(
        F.count("*").alias("n"),
        F.array(*(F.struct(F.lit(name).alias("measure"), F.lit(cutoff).alias("cutoff"),
                           F.count_if(F.col(name) > cutoff).alias("rejected")) for name, cutoff in columns)).alias("tests"))
    tests = counted.select("stratum", "n", F.count("*").over(Window.partitionBy(F.lit(0))).alias("strata"), F.inline("tests"))
    level = error_probability / (len(CUTOFFS) * F.col("strata"))
    share = max_false_rejection / len(CUTOFFS)
    few = F.col("rejected") < share * F.col("n")
    proven = F.when(few, binomial_tail(F.when(few, F.col("rejected")).otherwise(0), F.col("n"), share) <= level)
    return tests.groupBy("stratum").agg(*(
        F.min(F.when((F.col("measure") == name) & proven, F.col("cutoff"))).alias(f"{name}_cutoff") for name in CUTOFFS))


def judge_documents(docs: DataFrame, labels: DataFrame, **risk: float) -> DataFrame:
    """Measures, base verdict and final verdict of every document.

    ``labels`` (doc_id, quality) marks good documents with 1; one labelled both
    ways is not good.  Unlabelled strata are judged by the base rules alone.
    Repeated rows are judged alike; a document with a NULL ``doc_id`` is judged
    but never used for learning.
    """
    measures = stored(text_measures(docs), "text-measures")
    good = labels.groupBy("doc_id").agg(F.min("quality").alias("worst")).where("worst = 1")
    cutoffs = stored(learn_cutoffs(measures, good, **risk), "quality-cutoffs")
    keyed = cutoffs.withColumnRenamed("stratum", "learned_for")
    judged = measures.join(keyed, F.col("stratum").eqNullSafe(F.col("learned_for")), "left")
    passes = F.lit(True)
    for name in CUTOFFS:
        passes = passes & ~F.coalesce(F.col(name) > F.col(f"{name}_cutoff"), F.lit(False))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failed().alias("base_failed"), (~base_failed() & passes).alias("kept"))
