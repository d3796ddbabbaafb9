"""Find token windows that also start earlier in a corpus, without one row per window.

Windows are grouped into runs with a common anchor (see ``windows``).  Runs
with the same anchor and content are settled at once: all but the earliest are
repeats.  Only where one anchor continues in different ways are its earliest
runs looked at again, with longer anchors, and in the end window by window.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenant_exports.llm.common import stored
from tenant_exports.llm.windows import Sequence, byte_tokens, window_runs, word_tokens

# Texts are laid end to end up to this size, so that short ones don't cost a numpy call each.
CHUNK_BYTES = 1 << 20
NO_ID = (1 << 63) - 1
RUNS = "anchor long, content long, doc long, text_key long, first long, n_windows int, covered boolean"


@dataclass(frozen=True)
class Repeats:
    """What counts as a repeat: windows of ``length`` tokens, words or bytes.

    ``anchors`` are the lengths of the anchors tried in turn; the last equals
    ``length``.  With ``within_document`` an earlier start in the same document
    counts too, otherwise only one in a document with a smaller id.
    """

    words: bool
    length: int
    anchors: tuple[int, ...]
    within_document: bool


def _chunks(texts: list[bytes]) -> Iterator[tuple[int, int]]:
    start = size = 0
    for at, text in enumerate(texts):
        size += len(text)
        if size >= CHUNK_BYTES:
            yield start, at + 1
            start, size = at + 1, 0
    if start < len(texts):
        yield start, len(texts)


def _runs_of(texts: list[bytes], kind: Repeats, anchor: int, wanted: list[np.ndarray] | None) -> tuple[np.ndarray, ...]:
    """Text number, anchor, content, first window and window count of all runs (of the ``wanted`` windows)."""
    joined = b" " + b" ".join(texts) + b" "
    begins = np.cumsum([1] + [len(text) + 1 for text in texts])
    if kind.words:
        tokens, starts, _ = word_tokens(joined)
        begins = np.searchsorted(starts, begins)
        ends = begins[1:]
    else:
        tokens, ends = byte_tokens(joined), begins[1:] - 1
    allowed = None
    if wanted is not None:
        allowed = np.zeros(len(tokens) + 1, bool)
        for begin, windows in zip(begins, wanted):
            allowed[begin + windows] = True
    runs = window_runs(Sequence(tokens), begins[:-1], ends, kind.length, anchor, allowed)
    text = np.searchsorted(begins, runs.first, "right") - 1
    return text, runs.anchor, runs.content, runs.first - begins[text], runs.count


def _settled_here(doc: np.ndarray, runs: tuple[np.ndarray, ...], within_document: bool) -> np.ndarray:
    """Runs that an equal run of the same chunk precedes; only the others need the rest of the corpus."""
    _, anchor, content, first, _ = runs
    order = np.lexsort((first, doc, content, anchor))
    same = np.zeros(len(order), bool)
    same[1:] = (anchor[order][1:] == anchor[order][:-1]) & (content[order][1:] == content[order][:-1])
    leader = np.maximum.accumulate(np.where(same, 0, np.arange(len(order))))
    earlier = doc[order][leader] < doc[order]
    if within_document:
        earlier |= (doc[order][leader] == doc[order]) & (first[order][leader] < first[order])
    covered = np.empty(len(order), bool)
    covered[order] = earlier
    return covered


def _run_finder(kind: Repeats, anchor: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            docs, keys = (batch.column(name).to_numpy(zero_copy_only=False) for name in ("doc", "text_key"))
            again = batch.column("again").to_pylist() if "again" in batch.schema.names else None
            for start, end in _chunks(texts):
                wanted = again and [np.concatenate([np.arange(run["first"], run["first"] + run["n_windows"]) for run in runs])
                                    for runs in again[start:end]]
                runs = _runs_of(texts[start:end], kind, anchor, wanted)
                text, found, content, first, count = runs
                doc = docs[start:end][text]
                covered = _settled_here(doc, runs, kind.within_document)
                # Settled runs need no comparison: they travel by document instead of by anchor.
                key = keys[start:end][text]
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.where(covered, key + first, found.view(np.int64))), pa.array(content.view(np.int64)), pa.array(doc),
                    pa.array(key), pa.array(first), pa.array(count.astype(np.int32)), pa.array(covered)],
                    ["anchor", "content", "doc", "text_key", "first", "n_windows", "covered"])

    return find


def _settle(runs: DataFrame, within_document: bool) -> DataFrame:
    """Mark runs that an equal one precedes (``covered``) and the others whose anchor has several contents (``open``)."""
    place = F.struct("doc", "first") if within_document else F.col("doc")
    group = ("anchor", "covered")
    compared = runs.select(
        "doc", "text_key", "first", "n_windows", "covered",
        F.min(place).over(Window.partitionBy(*group, "content")).alias("earliest"), place.alias("place"),
        (F.min("content").over(Window.partitionBy(*group)) != F.max("content").over(Window.partitionBy(*group))).alias("several"))
    covered = F.col("covered") | (F.col("earliest") < F.col("place"))
    return compared.select("doc", "text_key", "first", "n_windows", covered.alias("covered"),
                           (~covered & F.col("several")).alias("open")).where("covered or open")


def keyed_texts(docs: DataFrame, *more: Column) -> DataFrame:
    """doc (the id, NULL last), text_key (tells texts with one id apart), the text as bytes (NULL: empty) and ``more``."""
    text = F.coalesce("text", F.lit(""))
    return docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc"), F.xxhash64(text).alias("text_key"),
                       F.encode(text, "UTF-8").alias("text"), *more)


def repeated_windows(docs: DataFrame, kind: Repeats) -> DataFrame:
    """doc, text_key and ``runs`` (array of first window and window count) of all texts with repeated windows."""
    texts = keyed_texts(docs)
    first, *longer = kind.anchors
    settled = stored(_settle(texts.mapInArrow(_run_finder(kind, first), RUNS), kind.within_document), "repeats")
    levels = [settled]
    for anchor in longer:
        again = levels[-1].where("open").groupBy("doc", "text_key").agg(F.collect_set(F.struct("first", "n_windows")).alias("again"))
        runs = texts.join(again, ["doc", "text_key"]).mapInArrow(_run_finder(kind, anchor), RUNS)
        levels.append(stored(_settle(runs, kind.within_document), "repeats"))
    covered = levels[0].where("covered")
    for level in levels[1:]:
        covered = covered.unionByName(level.where("covered"))
    return covered.groupBy("doc", "text_key").agg(F.collect_set(F.struct("first", "n_windows")).alias("runs"))


def covered_tokens(n_tokens: int, runs: list[dict], length: int) -> np.ndarray:
    """Which tokens of a text lie in one of the windows."""
    edges = np.zeros(n_tokens + 1, np.int64)
    if runs:
        first = np.array([run["first"] for run in runs])
        np.add.at(edges, first, 1)
        np.add.at(edges, first + np.array([run["n_windows"] for run in runs]) - 1 + length, -1)
    return np.cumsum(edges[:-1]) > 0
