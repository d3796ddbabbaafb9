"""Every corpus operator over the tables of a folder, as functions of (spark, tables_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenant_exports.llm import (
    decontamination, lexical_search, mixing, passage_dedup, quality_rules, quality_votes, secret_scan, similarity, suffix_dedup,
    token_counts, warc)
from tenant_exports.llm.common import words_of
from tenant_exports.session import run_folder
from tenant_exports.sources.tables import read_table

MIN_QUALITY = 0.3
TOKEN_LIMIT = 4096


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in documents: one row per document and item."""
    return decontamination.find_benchmark_items(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score per document, learned from the labelled documents that are not held out."""
    docs = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels").where(~quality_votes.is_held_out(F.col("doc_id")))
    scored = quality_votes.score_quality(docs, quality_votes.fit_quality(docs, labels))
    return scored.select("doc_id", quality_votes.is_held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= MIN_QUALITY).cast("int").alias("predicted"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words left in each document after passages of earlier documents are removed."""
    cut = passage_dedup.remove_repeated_passages(read_table(spark, tables_dir, "documents"))
    return cut.select("row.doc_id", "n_words", "n_removed", F.sha2(F.array_join(words_of(F.col("text")), " "), 256).alias("kept_sha256"))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies each document belongs to, by the smallest id in it."""
    return similarity.similar_groups(read_table(spark, tables_dir, "documents")).select("doc_id", "n_shingles", "component_id")


def repeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes left in each document after strings that stand earlier in the corpus are removed."""
    cut = suffix_dedup.remove_repeated_strings(read_table(spark, tables_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", F.size("cuts").cast("long").alias("n_spans"), F.sha2("content", 256).alias("kept_sha256"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words each document gives to a mix of 150% of all words, with sources weighted 5, 2, 1."""
    mixed = mixing.mix_documents(read_table(spark, tables_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")


def rule_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text measures of every document and whether the quality rules keep it."""
    return quality_rules.judge_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def document_tokens(spark: SparkSession, tables_dir: str, tokenizer_path: str | None = None,
                    cache_path: str | None = None) -> DataFrame:
    """Tokens of every document; the tokenizer defaults to one in ``$TOKENIZER_DIR``, the cache to a new one."""
    tokenizer = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    counted = token_counts.count_tokens(read_table(spark, tables_dir, "documents"), tokenizer,
                                        cache_path or run_folder(spark, "token-counts"))
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pages written to WARC archives, as read back from them."""
    archive = run_folder(spark, "warc")
    warc.write_warc(read_table(spark, tables_dir, "pages"), archive)
    return warc.read_warc(spark, archive).select(
        F.col("page_id").cast("long"), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast("long"))


def document_secrets(spark: SparkSession, tables_dir: str, ledger: str | None = None) -> DataFrame:
    """Secrets found in every document; ``ledger`` remembers what was scanned and defaults to a new one."""
    found = secret_scan.scan_secrets(read_table(spark, tables_dir, "documents"), ["doc_id"], ledger or run_folder(spark, "secret-ledger"))
    named = ("assign", "access", "hex")
    of_kind = lambda *kinds: F.filter("secrets", lambda each: each["kind"].isin(*kinds))
    return found.select("doc_id", *(F.size(of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in named),
                        F.sha2(secret_scan.span_list(of_kind(*named)), 256).alias("base_sha256"),
                        secret_scan.span_list(F.col("secrets")).alias("spans"))


def ranked_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 best documents for every benchmark item."""
    return lexical_search.ranked_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
