"""Clean and mix a text corpus in five stages.

Low-quality documents go, of each group of near copies one document stays,
passages that earlier documents hold are cut out, documents with benchmark
items go, and the sources are mixed to their target weights.  Each stage takes
(spark, docs, tables_dir) and works on all documents the one before kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenant_exports.llm import decontamination, mixing, passage_dedup, quality_votes, similarity
from tenant_exports.llm.common import stored
from tenant_exports.llm.queries import MIN_QUALITY
from tenant_exports.sources.tables import read_table


def good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    labels = read_table(spark, tables_dir, "labels").where(~quality_votes.is_held_out(F.col("doc_id")))
    return quality_votes.keep_good(docs, quality_votes.fit_quality(docs, labels), MIN_QUALITY)


def distinct_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return similarity.one_per_group(docs)


def distinct_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    cut = passage_dedup.remove_repeated_passages(docs).select("row.*", "text")
    return cut.withColumns({"n_chars": F.length("text").cast("long")} if "n_chars" in docs.columns else {}).select(*docs.columns)


def uncontaminated_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return decontamination.without_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def mixed_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return mixing.mixed_corpus(docs)


STAGES = [
    ("quality", good_documents),
    ("near copies", distinct_documents),
    ("repeated passages", distinct_passages),
    ("benchmark items", uncontaminated_documents),
    ("source mix", mixed_documents),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mixed corpus made from the documents table; every stage is written before the next begins."""
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), "corpus-stage")
    return docs
