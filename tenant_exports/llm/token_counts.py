"""Token counts of whole texts, through a cache of counts by content digest.

The cache is a folder of Parquet files with the digest of a text, the digest
of the tokenizer file and the count.  Only texts the cache does not hold are
encoded, each distinct text once, and their counts are appended.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CACHE_SCHEMA = "text_digest binary, tokenizer string, n_tokens long"
# Distinct words whose counts one task remembers at a time; longer ones, such as passages without blanks, hardly come back.
REMEMBERED_WORDS = 500_000
REMEMBERED_CHARS = 50


class _WordCounts(dict):
    """Token counts of words with their leading blanks, encoded on first use."""

    def __init__(self, encode: Callable[[str], list]):
        super().__init__()
        self.encode = encode

    def __missing__(self, word: str) -> int:
        # The encoder puts one blank before what it is given, so one is taken off.
        count = len(self.encode(word[1:])) if word != " " else 1
        if len(word) <= REMEMBERED_CHARS:
            if len(self) >= REMEMBERED_WORDS:
                self.clear()
            self[word] = count
        return count


def _splits_at_blanks(model) -> bool:
    """Whether no piece continues past a blank, so that words can be counted one by one."""
    pieces = (model.id_to_piece(i) for i in range(model.get_piece_size()) if not model.is_control(i))
    plain = model.encode("a  b ", out_type=str)
    return not any("▁" in piece.lstrip("▁") for piece in pieces) and "".join(plain) == "▁a▁▁b▁"


def _counter(model: bytes, kind: str) -> Callable[[list[str]], list[int]]:
    """A function that counts the tokens of a batch of texts."""
    if kind == ".json":
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(model.decode())
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return lambda texts: [len(e) for e in tokenizer.encode_batch(texts, add_special_tokens=False)]
    from sentencepiece import SentencePieceProcessor

    processor = SentencePieceProcessor(model_proto=model)
    if not _splits_at_blanks(processor):
        return lambda texts: [len(ids) for ids in processor.encode(texts, num_threads=1)]
    counts, word = _WordCounts(processor.encode), re.compile(" +[^ ]*")
    return lambda texts: [sum(map(counts.__getitem__, word.findall(" " + text))) if text else 0 for text in texts]


def text_digest(text: Column) -> Column:
    """The content digest; a NULL text counts as empty."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def _read_cache(spark: SparkSession, path: str) -> DataFrame:
    try:
        return spark.read.schema(CACHE_SCHEMA).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], CACHE_SCHEMA)


def count_tokens(docs: DataFrame, tokenizer_path: str, cache_path: str) -> DataFrame:
    """doc_id, n_bytes (UTF-8) and n_tokens of every row of ``docs``.

    ``tokenizer_path`` is a SentencePiece ``.model`` or a tokenizers ``.json``
    file the driver can read; its content travels with the tasks.  No begin,
    end or other special tokens are added, nothing is cut or padded.  NULL
    texts count as empty; repeated texts are encoded once.
    """
    path = Path(tokenizer_path)
    model, kind = path.read_bytes(), path.suffix
    version = hashlib.sha256(model).hexdigest()
    spark = docs.sparkSession
    known = _read_cache(spark, cache_path).where(F.col("tokenizer") == version).select("text_digest")
    texts = docs.select(text_digest(F.col("text")).alias("text_digest"), F.coalesce("text", F.lit("")).alias("text"))
    misses = texts.join(known, "text_digest", "left_anti").groupBy("text_digest").agg(F.first("text").alias("text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = _counter(model, kind)
        for batch in batches:
            counts = count(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch.column("text_digest"), pa.array([version] * len(counts), pa.string()), pa.array(counts, pa.int64())],
                ["text_digest", "tokenizer", "n_tokens"])

    misses.mapInArrow(encode, CACHE_SCHEMA).write.mode("append").parquet(cache_path)
    # Two jobs may have added the same text at once; their counts are equal.
    counts = _read_cache(spark, cache_path).where(F.col("tokenizer") == version).groupBy("text_digest").agg(
        F.first("n_tokens").alias("n_tokens"))
    sized = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                        text_digest(F.col("text")).alias("text_digest"))
    return sized.join(counts, "text_digest").select("doc_id", "n_bytes", "n_tokens")
