"""Mix document sources to target weights with Pareto order sampling.

Targets are shares of the wanted total in words, never above ``max_copies``
times what a source holds.  Each document first gets its certain whole copies;
the fraction left is its inclusion probability p for one more.  With a
reproducible random u per document, the ranking value is the odds of u over
the odds of p, and the smallest values are taken until the source's words are
reached.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenant_exports.llm.common import stored

WORD = r"[^\x20\x09-\x0D]+"
RANK_SLICES = 4096
# Documents above this share of their source's words are drawn first; the many others then fill up to the target.
LARGE_SHARE = 0.02


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sized: DataFrame, weights: Sequence[float] = (5, 2, 1), total_share: float = 1.5,
                   max_copies: int = 2) -> DataFrame:
    """Target words per source, from rows of (source, size).

    Sources in code-point order (NULL last) take ``weights`` in turn.  Each
    wants its weight's share of ``total_share`` times all words, but at most
    ``max_copies`` times its own; what is cut off is shared again by weight.
    So all sources below their limit get the same words per weight, and that
    level follows from running sums over the sources by limit per weight.
    """
    everywhere = Window.partitionBy(F.lit(0))
    by_name = everywhere.orderBy(F.col("source").asc_nulls_last())
    ranked = sized.groupBy("source").agg(F.sum("size").alias("source_size")).select(
        "source", "source_size", F.array(*(F.lit(float(w)) for w in weights))[
            (F.row_number().over(by_name) - 1) % len(weights)].alias("weight"))
    limited = ranked.withColumn("limit", max_copies * F.col("source_size").cast("double"))
    by_limit = everywhere.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1)
    left = lambda name: F.coalesce(F.sum(name).over(by_limit), F.lit(0.0))
    levels = limited.select("*", F.try_divide(
        total_share * F.sum("source_size").over(everywhere) - left("limit"),
        F.sum("weight").over(everywhere) - left("weight")).alias("level"))
    unlimited = F.col("level") * F.col("weight") <= F.col("limit")
    common = F.min_by("level", F.when(unlimited, F.col("limit") / F.col("weight"))).over(everywhere)
    return levels.select("source", "source_size", F.least(
        "limit", F.coalesce(common * F.col("weight"), F.col("limit"))).alias("target"))


def _rank_order(*keys: str):
    return Window.partitionBy(*keys).orderBy("rank_value", "doc_id", "size")


def _taken_up_to(budget: Column, before: Column | int, *keys: str) -> Column:
    """Whether a document is taken: at least half of it lies within the budget."""
    upto = before + F.sum("size").over(_rank_order(*keys).rowsBetween(Window.unboundedPreceding, 0))
    return upto - F.col("size") / 2 <= budget


def _draw_many(drawn: DataFrame) -> DataFrame:
    """Take documents by rank until the ``budget`` of their source is used up.

    Words are summed per source and slice of the ranking first; only in the
    slice where the budget runs out are documents ordered one by one.
    """
    running = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = drawn.groupBy("source", "slice").agg(F.sum("size").alias("slice_words")).select(
        F.col("source").alias("of_source"), F.col("slice").alias("of_slice"), "slice_words",
        F.coalesce(F.sum("slice_words").over(running), F.lit(0)).alias("before"))
    placed = drawn.join(stored(slices, "mix-slices"), F.col("source").eqNullSafe(F.col("of_source"))
                        & (F.col("slice") == F.col("of_slice")))
    whole = F.col("before") + F.col("slice_words") <= F.col("budget")
    partly = ~whole & (F.col("before") < F.col("budget"))
    return (placed.where(~partly).select(*drawn.columns, whole.alias("taken"))
            .unionByName(placed.where(partly).select(
                *drawn.columns, _taken_up_to(F.col("budget"), F.col("before"), "source", "slice").alias("taken"))))


def mix_documents(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), total_share: float = 1.5,
                  max_copies: int = 2, seed: int = 0, importance: str | None = None) -> DataFrame:
    """Copies of every document in the mix: one row per row of ``docs``.

    Returns doc_id, source, text_key (a hash of the text), size, source_size,
    target and copies (0 to ``max_copies``).  ``importance`` names a column of
    positive numbers that make documents likelier in proportion; without it
    all documents of a source are equally likely.  Documents without words
    have size 0 and cost nothing.  The same rows and seed give the same mix.
    """
    text_key = F.xxhash64(F.coalesce("text", F.lit("")))
    sized = stored(docs.select(
        "doc_id", "source", text_key.alias("text_key"), word_count(F.col("text")).alias("size"),
        (F.col(importance).cast("double") if importance else F.lit(1.0)).alias("importance"),
        ((F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", text_key), 11) + 0.5) / 2.0 ** 53).alias("u")),
        "mix-sizes")
    mean = sized.groupBy("source").agg(F.try_divide(F.sum(F.col("size") * F.col("importance")), F.sum("size")).alias("mean_importance"))
    targets = source_targets(sized, weights, total_share, max_copies)
    per_source = stored(targets.join(mean.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s"))).select(
        F.col("source").alias("target_of"), "source_size", "target", "mean_importance"), "mix-targets")
    wanted = F.coalesce(F.try_divide(F.col("target") * F.col("importance"), F.col("source_size") * F.col("mean_importance")), F.lit(0.0))
    documents = sized.join(per_source, F.col("source").eqNullSafe(F.col("target_of"))).withColumn(
        "wanted", F.least(wanted, F.lit(float(max_copies)))).withColumn("certain", F.floor("wanted"))
    p = F.col("wanted") - F.col("certain")
    odds = lambda x: x / (1 - x)
    value = F.when(p > 0, odds(F.col("u")) / odds(p))
    ranked = documents.select(
        "doc_id", "source", "text_key", "size", "source_size", "target", "certain", p.alias("p"),
        value.alias("rank_value"), F.floor(RANK_SLICES * value / (1 + value)).alias("slice"),
        (F.col("size") > LARGE_SHARE * F.col("source_size")).alias("large"))
    open_ = F.col("rank_value").isNotNull()
    words = ranked.groupBy("source").agg(F.sum(F.col("certain") * F.col("size")).alias("certain_words"),
                                         F.sum(F.when(F.col("large"), F.col("p") * F.col("size"))).alias("large_budget"))
    words = stored(words.withColumnRenamed("source", "words_of"), "mix-budgets")
    large = stored(ranked.where(open_ & F.col("large")).join(words, F.col("source").eqNullSafe(F.col("words_of"))).select(
        *ranked.columns, _taken_up_to(F.col("large_budget"), 0, "source").alias("taken")), "mix-large")
    spent = words.join(
        large.where("taken").groupBy(F.col("source").alias("s")).agg(F.sum("size").alias("large_words")),
        F.col("words_of").eqNullSafe(F.col("s")), "left").select(
            "words_of", (F.col("certain_words") + F.coalesce("large_words", F.lit(0))).alias("spent"))
    spent = stored(spent, "mix-spent")
    small = ranked.where(open_ & ~F.col("large")).join(spent, F.col("source").eqNullSafe(F.col("words_of"))).select(
        *ranked.columns, (F.col("target") - F.col("spent")).alias("budget"))
    drawn = (_draw_many(small).select(*ranked.columns, "taken").unionByName(large)
             .unionByName(ranked.where(~open_).withColumn("taken", F.lit(False))))
    return drawn.select("doc_id", "source", "text_key", "size", "source_size", "target",
                        (F.col("certain") + F.col("taken").cast("int")).cast("int").alias("copies"))


def mixed_corpus(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: the rows of ``docs``, each repeated as often as the mix takes it."""
    copies = mix_documents(docs, **options).where("copies > 0").groupBy(
        F.col("doc_id").alias("mixed_id"), F.col("text_key").alias("mixed_key")).agg(F.max("copies").alias("mixed_copies"))
    taken = docs.join(copies, F.col("doc_id").eqNullSafe(F.col("mixed_id"))
                      & (F.xxhash64(F.coalesce("text", F.lit(""))) == F.col("mixed_key")))
    return taken.withColumn("mixed_copies", F.explode(F.sequence(F.lit(1), F.col("mixed_copies")))).select(*docs.columns)
