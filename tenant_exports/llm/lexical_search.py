"""Ranked full-text search for a set of queries over a whole corpus.

Every task holds some of the documents and, for each term, the list of their
scores, highest first.  It reads the lists from the top, level by level (no
random access): what was read of a document is the lower bound of its score,
and that plus the highest unread score of each term it was not yet met in the
upper one.  Reading goes on until no other document can reach the best ones
and the scores of these are complete.  As every document lies in one task, the
best of each task hold the best of all, and only those are shuffled.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tenant_exports.llm.common import stored

# Queries are answered in groups with at most this many terms (about 10 MB), as tasks hold the terms of their group.
TERMS_AT_ONCE = 100_000
NO_ID = (1 << 63) - 1

# Terms are runs of letters, digits and everything outside ASCII; only A-Z is lower-cased.
_FOLDED = bytes(ord(chr(byte).lower()) if chr(byte).isalnum() else 32 for byte in range(128)) + bytes(range(128, 256))


def terms_of(text: bytes) -> list[bytes]:
    return text.translate(_FOLDED).split()


@dataclass(frozen=True)
class Query:
    """A query: its number and how often it holds each term (by the term's number)."""

    number: int
    terms: tuple[tuple[int, int], ...]


def _index(docs: DataFrame, known: dict[bytes, int]) -> DataFrame:
    """doc, length and the numbers and counts of the ``known`` terms of every document with a term."""
    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column("doc").to_pylist(), batch.column("text")):
                words = terms_of(text.as_py())
                if words:
                    counts = Counter(known[word] for word in words if word in known)
                    rows.append((doc, len(words), list(counts), list(counts.values())))
            columns = zip(*rows) if rows else ((),) * 4
            types = (pa.int64(), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(columns, types)], ["doc", "length", "terms", "counts"])

    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc"), F.encode(F.coalesce("text", F.lit("")), "UTF-8").alias("text"))
    return texts.mapInArrow(listed, "doc long, length long, terms array<int>, counts array<long>")


def best_scores(lists: list[tuple[np.ndarray, np.ndarray]], n_docs: int, top: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """The documents with the ``top`` highest sums over ``lists``, ties included, and their sums.

    Each list holds documents (numbers below ``n_docs``) and scores above 0,
    highest first.  Sums below ``least`` are of no interest.
    """
    low = np.zeros(n_docs, np.int64)
    met = np.zeros((len(lists), n_docs), bool)
    read = [0] * len(lists)
    falling = [-scores for _, scores in lists]
    level = max((scores[0] for _, scores in lists), default=0)
    while True:
        level //= 2
        for at, (docs, scores) in enumerate(lists):
            until = int(np.searchsorted(falling[at], -level))  # every score above the level
            part = slice(read[at], until)
            low[docs[part]] += scores[part]
            met[at, docs[part]] = True
            read[at] = until
        unread = np.array([scores[at] if at < len(scores) else 0 for (_, scores), at in zip(lists, read)], np.int64)
        bar = max(least, int(np.partition(low, -top)[-top]) if n_docs >= top else 0, 1)
        open_docs = np.flatnonzero(low + unread.sum() >= bar)
        missing = unread @ ~met[:, open_docs]
        chosen = low[open_docs] + missing >= bar
        if not missing[chosen].any():
            return open_docs[chosen], low[open_docs[chosen]]


def _search(index: DataFrame, queries: list[Query], weights: np.ndarray, n_docs: int, total: int, top: int) -> DataFrame:
    """query, doc and score of the best documents of every task."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = {query.number: (np.empty(0, np.int64), np.empty(0, np.int64)) for query in queries}
        for batch in batches:
            docs, length = (batch.column(name).to_numpy() for name in ("doc", "length"))
            owner = np.repeat(np.arange(len(docs)), batch.column("terms").value_lengths().to_numpy())
            term, count = (batch.column(name).flatten().to_numpy() for name in ("terms", "counts"))
            norm = 75 + 25 * length * n_docs // total
            score = weights[term] * (1_000_000_000 * count // (1000 * count + 12 * norm[owner]))
            order = np.lexsort((-score, term))
            order = order[score[order] > 0]
            term, owner, score = term[order], owner[order], score[order]
            begins = np.searchsorted(term, np.arange(len(weights) + 1))
            for query in queries:
                held = [(slice(begins[t], begins[t + 1]), times) for t, times in query.terms if begins[t] < begins[t + 1]]
                if not held:
                    continue
                before, reached = best[query.number]
                bar = int(reached.min()) if len(reached) >= top else 0
                found, scores = best_scores([(owner[part], times * score[part]) for part, times in held], len(docs), top, bar)
                ids, scores = np.append(before, docs[found]), np.append(reached, scores)
                first = np.lexsort((ids, -scores))[:top]
                best[query.number] = ids[first], scores[first]
        for number, (ids, scores) in best.items():
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ids), number)), pa.array(ids), pa.array(scores)], ["query", "doc", "score"])

    return index.mapInArrow(search, "query long, doc long, score long")


def _query_groups(queries: DataFrame) -> Iterator[list[tuple[object, Counter]]]:
    """The queries with terms, as (item_id, counted terms), in groups of at most ``TERMS_AT_ONCE`` terms."""
    group, size = [], 0
    for row in queries.select("item_id", "text").distinct().toLocalIterator():
        terms = Counter(terms_of((row.text or "").encode()))
        if group and size + len(terms) > TERMS_AT_ONCE:
            yield group
            group, size = [], 0
        if terms:
            group.append((row.item_id, terms))
            size += len(terms)
    if group:
        yield group


def ranked_documents(docs: DataFrame, queries: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` documents for each query: item_id, rank, doc_id and score, above 0 only.

    ``docs`` has doc_id and text, ``queries`` item_id and text.  The score of a
    document sums over the terms of the query, repeats included, a weight for
    rare terms times a share that grows with the term's count and shrinks with
    the document's length.  Equal scores rank by ascending doc_id, NULL last.
    Repeated documents are documents of their own; equal queries count once.
    Without terms a document or query finds nothing.
    """
    spark = docs.sparkSession
    item = queries.schema["item_id"].dataType.simpleString()
    result = spark.createDataFrame([], f"item_id {item}, rank int, doc_id long, score long")
    for group in _query_groups(queries):
        known = {term: number for number, term in enumerate(sorted({term for _, terms in group for term in terms}))}
        index = stored(_index(docs, known), "search-index")
        size = index.agg(F.count("*").alias("docs"), F.coalesce(F.sum("length"), F.lit(0)).alias("terms")).first()
        weights = np.zeros(len(known), np.int64)
        for row in index.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # one row per known term
            weights[row.term] = math.floor(1000 * math.log((2 * size.docs + 2) / (2 * row["count"] + 1)))
        numbered = [Query(number, tuple((known[term], times) for term, times in terms.items())) for number, (_, terms) in enumerate(group)]
        ranking = Window.partitionBy("query").orderBy(F.desc("score"), "doc")
        best = _search(index, numbered, weights, size.docs, size.terms, top).withColumn("rank", F.row_number().over(ranking)).where(F.col("rank") <= top)
        names = spark.createDataFrame([(number, name) for number, (name, _) in enumerate(group)], f"query long, item_id {item}")
        result = result.unionByName(best.join(names, "query").select("item_id", "rank", F.nullif("doc", F.lit(NO_ID)).alias("doc_id"), "score"))
    return result
