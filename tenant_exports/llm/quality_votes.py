"""Document quality by votes of the most similar labelled documents.

A text becomes a vector of counts of character-class trigrams (letters, case,
digits, kinds of punctuation) plus one count of words that repeat the word
before them.  Counts are damped, weighted by rarity and projected onto the
main latent directions of the labelled documents (latent semantic analysis).
The labelled vectors travel to every task; each document is compared with all
of them in blocks, and its nearest neighbours vote by similarity.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Labelled documents used: the bound of what is fitted on the driver and sent to tasks (about 1 MB).
SAMPLE_ROWS = 4000
LATENT_DIRECTIONS = 48
NEIGHBOURS = 5
# Similarities are near 1 for most pairs; the power keeps only close neighbours' votes.
VOTE_POWER = 8
TERMS = 16 ** 3
REPEATS_WEIGHT = 8.0


def _character_classes() -> np.ndarray:
    groups = {0: " \t\r", 4: "0123456789", 5: "\n", 6: ".,", 7: "!?", 8: "#*$%&", 9: "|<>{}[]", 10: "'\"-:;()/"}
    classes = np.full(256, 11, np.int32)
    classes[128:] = 3
    classes[ord("a"):ord("z") + 1] = 1
    classes[ord("A"):ord("Z") + 1] = 2
    for number, characters in groups.items():
        classes[[ord(c) for c in characters]] = number
    return classes


CLASSES = _character_classes()


def term_counts(text: bytes) -> np.ndarray:
    """Counts of class trigrams and, last, of words equal to the one before."""
    classes = CLASSES[np.frombuffer(text, np.uint8)]
    counts = np.zeros(TERMS + 1, np.float32)
    if len(classes) > 2:
        counts[:TERMS] = np.bincount(classes[:-2] * 256 + classes[1:-1] * 16 + classes[2:], minlength=TERMS)
    words = text.split()
    counts[TERMS] = REPEATS_WEIGHT * sum(map(bytes.__eq__, words, words[1:]))
    return counts


@dataclass(frozen=True)
class QualityModel:
    """Labelled latent vectors and what turns a text into such a vector."""

    rarity: np.ndarray
    directions: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def latent(self, counts: np.ndarray) -> np.ndarray:
        vectors = (np.log1p(counts) * self.rarity) @ self.directions
        return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)

    def score(self, texts: list[bytes]) -> np.ndarray:
        """The share of similarity-weighted votes for label 1; the sample's share for texts without any term.

        A model that has seen no label gives every text 0.5.
        """
        if not len(self.labels):
            return np.full(len(texts), 0.5)
        prior = float(self.labels.mean())
        cosine = np.maximum(self.latent(np.stack([term_counts(text) for text in texts])) @ self.vectors.T, 0)
        near = min(NEIGHBOURS, cosine.shape[1])
        nearest = np.argpartition(-cosine, near - 1, axis=1)[:, :near]
        votes = np.take_along_axis(cosine, nearest, axis=1).astype(np.float64) ** VOTE_POWER
        total = votes.sum(axis=1)
        return np.where(total > 1e-9, (votes * self.labels[nearest]).sum(axis=1) / np.maximum(total, 1e-9), prior)


def fit_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> QualityModel:
    """Fit the model on at most ``sample_rows`` labelled documents, picked by a hash of their id.

    ``labels`` holds doc_id and quality (0 or 1); rows without a usable label
    or id are ignored, and a document labelled twice counts with its lower label.
    Without any usable label the model gives every document the score 0.5.
    """
    usable = labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(
        F.min("quality").alias("quality"))
    picked = usable.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(picked), "doc_id").select(
        "doc_id", F.encode("text", "UTF-8").alias("text"), "quality")

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [zlib.compress(term_counts(text).tobytes(), 1) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(counts, pa.binary()), batch.column("quality").cast(pa.int32())],
                                             ["doc_id", "counts", "quality"])

    sample = sorted(rows.mapInArrow(counted, "doc_id long, counts binary, quality int").collect())
    if not sample:
        return QualityModel(*(np.empty(0, np.float32),) * 4)
    counts = np.empty((len(sample), TERMS + 1), np.float32)
    for at, row in enumerate(sample):
        counts[at] = np.frombuffer(zlib.decompress(row.counts), np.float32)
    # Most trigrams never occur; the directions are found among the others only.
    documents = (counts > 0).sum(axis=0)
    rarity = (np.log((1 + len(sample)) / (1 + documents)) + 1).astype(np.float32)
    found = np.flatnonzero(documents)
    weighted = np.log1p(counts[:, found]) * rarity[found]
    weighted /= np.maximum(np.linalg.norm(weighted, axis=1, keepdims=True), 1e-9)
    directions = np.zeros((TERMS + 1, min(LATENT_DIRECTIONS, len(found))), np.float32)
    directions[found] = np.linalg.eigh(weighted.T @ weighted)[1][:, ::-1][:, :LATENT_DIRECTIONS]
    labels = np.array([float(row.quality) for row in sample])
    model = QualityModel(rarity, directions, np.empty(0), labels)
    vectors = np.concatenate([model.latent(counts[at:at + 500]) for at in range(0, len(sample), 500)])
    return QualityModel(rarity, directions, vectors, labels)


def score_quality(docs: DataFrame, model: QualityModel, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` of every row of ``docs`` and its ``score`` from 0 to 1.

    Only the whole text decides the score.  NULL and empty texts get the share of good documents in the sample.
    """
    rows = docs.select(*keep, F.encode(F.coalesce("text", F.lit("")), "UTF-8").alias("scored_text"))
    schema = rows.drop("scored_text").withColumn("score", F.lit(0.0)).schema

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 1024):
                batch = whole.slice(start, 1024)
                scores = model.score(batch.column("scored_text").to_pylist())
                yield pa.RecordBatch.from_arrays([*(batch.column(i) for i in range(len(keep))), pa.array(scores, pa.float64())],
                                                 [*keep, "score"])

    return rows.mapInArrow(scored, schema)


def keep_good(docs: DataFrame, model: QualityModel, least: float) -> DataFrame:
    """The rows of ``docs`` that score at least ``least``."""
    place = docs.columns.index("text")

    def good(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 1024):
                batch = whole.slice(start, 1024)
                texts = [text or b"" for text in batch.column(place).cast(pa.binary()).to_pylist()]
                yield batch.filter(pa.array(model.score(texts) >= least))

    return docs.mapInArrow(good, docs.schema)


def is_held_out(doc_id: Column, folds: int = 5) -> Column:
    """Whether a document is kept from learning: its id's checksum is divisible by ``folds``."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % folds == 0


