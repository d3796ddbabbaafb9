"""Quality votes and rules, decontamination and source mixing on small made-up rows."""

import os
import random
from math import comb

import pytest
from pyspark.sql import functions as F

from tenant_exports.llm import decontamination, mixing, quality_rules, quality_votes
from tenant_exports.llm.queries import quality_scores

ITEM = "the quick auburn fox reads seven newspapers before it walks to the harbour at dawn"


def test_held_out_documents_are_judged_well(spark):
    root = f"{os.environ['TEST_DATA_DIR']}/sf0.01"
    scored = quality_scores(spark, root).where("held_out").join(spark.read.parquet(f"{root}/labels.parquet"), "doc_id")
    right, total = scored.agg(F.count_if(F.col("predicted") == F.col("quality")), F.count("*")).first()
    assert total > 50 and right >= 0.95 * total


def test_scores_of_odd_texts(spark, make_docs):
    labels = spark.createDataFrame([(0, 1), (1, 0), (1, 1), (2, None), (None, 1)], "doc_id long, quality int")
    docs = make_docs("A plain sentence, as people write.", "$$$ *** BUY!!! $$$ *** BUY!!!", None, "", "x" * 200_000, (None, "A plain sentence."))
    model = quality_votes.fit_quality(docs, labels)
    scores = {r.doc_id: r.score for r in quality_votes.score_quality(docs, model).collect()}
    assert scores[0] > 0.5 > scores[1] and scores[2] == scores[3] == 0.5 and all(0 <= s <= 1 for s in scores.values())
    assert quality_votes.keep_good(docs, model, 0.3).columns == docs.columns
    blank = quality_votes.fit_quality(docs, labels.limit(0))
    assert {r.score for r in quality_votes.score_quality(docs, blank).collect()} == {0.5}
    assert quality_votes.keep_good(docs, blank, 0.3).count() == docs.count()
    assert quality_votes.score_quality(docs.limit(0), quality_votes.fit_quality(docs.limit(0), labels.limit(0))).isEmpty()


def test_benchmark_items_with_edits(spark, make_docs):
    filler = " ".join(random.Random(1).choice(["lamp", "river", "stone", "under", "cloud"]) for _ in range(400))
    edited = ITEM.replace("auburn", "auborn").replace("seven", "sevn")
    docs = make_docs(filler, f"{filler} {ITEM.upper()} {filler}", f"{filler}\n{edited}", ITEM.replace(" ", "\n"), ITEM[:40] + filler, None, "",
                     (None, ITEM), (3, ITEM))
    benchmark = spark.createDataFrame([(1, ITEM), (2, "short"), (3, None), (4, ITEM)], "item_id long, text string")
    found = decontamination.find_benchmark_items(docs, benchmark).select("doc_id", "item_id", "n_edits").collect()
    once = {(i, e) for i, item, e in map(tuple, found) if item == 1}
    assert once == {(1, 0), (2, 2), (3, 0), (None, 0)} and {item for _, item, _ in map(tuple, found)} == {1, 4}
    clean = decontamination.without_contaminated(docs, benchmark)
    assert sorted(r.doc_id for r in clean.collect()) == [0, 4, 5, 6] and clean.columns == docs.columns
    assert decontamination.without_contaminated(docs, benchmark.limit(0)).count() == docs.count()


def test_short_items_beside_a_long_one():
    pick = random.Random(3)
    words = lambda n: " ".join("".join(pick.choices("abcdefgh", k=6)) for _ in range(n)).encode()
    long, short = words(700), words(9)
    texts = [words(30) + b" " + short, short, short + b" " + words(30), words(5), short[:20] + b"x" + short[20:], long, words(3)]
    found = decontamination.BenchmarkIndex.build([(1, long), (2, short)]).search(texts)
    assert sorted(found) == [(0, 2, 0, len(texts[0])), (1, 2, 0, 62), (2, 2, 0, 62), (4, 2, 1, 63), (5, 1, 0, len(long))]


def test_short_items_are_found_unchanged_and_as_whole_words(spark, make_docs):
    question, phrase, unspaced = "What is the capital of Australia?", "art of war", "澳大利亚的首都"
    docs = make_docs(f"Quiz\n“{question.upper()}” Sydney", "What is the capitol of Australia?", "the start of war", "the art of warfare", "Art of War",
                     "start of war, then _art of war_", f"请问{unspaced}是什么", "Yes", f"{question}2")
    benchmark = spark.createDataFrame([(1, question), (2, f" {phrase}\n"), (3, unspaced), (4, "Yes"), (5, None)], "item_id long, text string")
    with pytest.warns(UserWarning, match="2 benchmark items"):
        found = decontamination.find_benchmark_items(docs, benchmark)
    assert sorted(map(tuple, found.collect())) == [(0, 1, 0, 41), (4, 2, 0, 10), (5, 2, 0, 30), (6, 3, 0, 27), (8, 1, 0, 33)]
    assert [r.item_id for r in decontamination.unsearched_items(benchmark).collect()] == [4, 5]
    with pytest.warns(UserWarning):
        assert sorted(r.doc_id for r in decontamination.without_contaminated(docs, benchmark).collect()) == [1, 2, 3, 7]


def test_mix_meets_targets(spark, make_docs):
    pick = random.Random(2)
    docs = make_docs(None, "", *("w " * pick.randint(1, 60) for _ in range(900)), (5, "w w"), (5, "w w"))
    mixed = mixing.mix_documents(docs)
    first, again = (sorted(map(tuple, run.collect()), key=str) for run in (mixed, mixing.mix_documents(docs)))
    assert first == again and len(first) == docs.count()
    sources = mixed.groupBy("source").agg(F.sum(F.col("size") * F.col("copies")).alias("taken"), F.first("target").alias("target"),
                                          F.first("source_size").alias("held"), F.max("copies").alias("most")).collect()
    assert sum(s.target for s in sources) == pytest.approx(1.5 * sum(s.held for s in sources))
    assert all(abs(s.taken - s.target) <= 0.02 * s.held + 1 and s.target <= 2 * s.held + 1e-6 and s.most <= 2 for s in sources)
    assert mixing.mixed_corpus(docs).columns == docs.columns
    assert mixing.mix_documents(docs.limit(0)).isEmpty()


def test_binomial_tail_is_exact(spark):
    cases = [(0, 10), (3, 50), (1, 1), (20, 2000)]
    rows = spark.createDataFrame(cases, "k long, n long").select("k", "n", quality_rules.binomial_tail(F.col("k"), F.col("n"), 0.02).alias("p")).collect()
    for k, n, p in map(tuple, rows):
        assert p == pytest.approx(sum(comb(n, j) * 0.02 ** j * 0.98 ** (n - j) for j in range(k + 1)), rel=1e-6)


def test_close_window_codes_are_no_repeats(spark):
    codes = [4000, 4002, 9000, -7000, 4004, 100, 200, 300, 9000, 500]
    rows = spark.createDataFrame([(codes,), ([1, 1, 1, 1],)], "codes array<long>")
    assert [r.n for r in rows.select(quality_rules._covered_words(F.col("codes")).alias("n")).collect()] == [10, 8]


def test_rules_reject_few_good_documents_in_all(spark, make_docs):
    # Each of four faults is in 1.5% of the good documents, another one each time.
    plain = lambda at: " ".join(f"w{at}x{n}" for n in range(60))
    faults = [lambda at: plain(at) + " #" * 60, lambda at: plain(at) + " !" * 60, lambda at: plain(at) + "\nsame line" * 30,
              lambda at: plain(at) + " one two three four five six one two three four five six"]
    docs = make_docs(*(faults[at % 4](at) if at % 50 < 3 else plain(at) for at in range(4000)))
    judged = quality_rules.judge_documents(docs, docs.select("doc_id", F.lit(1).alias("quality"))).where("NOT base_failed")
    assert judged.where("NOT kept").count() <= 0.02 * judged.count()
