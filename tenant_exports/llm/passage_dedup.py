"""Remove word passages that an earlier document also has, by hashes of their windows.

Every window is filed under its anchor, the word k-mer in it with the smallest
hash.  Neighbouring windows with one anchor form a run, settled by one
comparison; only where an anchor continues in different ways are longer k-mers
and finally single windows compared.  A De Bruijn graph would need a row for
every word of the corpus.  Windows count as equal if their 64-bit hashes are;
their words are not compared again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tenant_exports.llm.repeats import Repeats, covered_tokens, keyed_texts, repeated_windows
from tenant_exports.llm.windows import word_bounds

PASSAGE_WORDS = 50
EDGE_WORDS = 10


def remove_repeated_passages(docs: DataFrame, passage_words: int = PASSAGE_WORDS) -> DataFrame:
    """Cut every word covered by ``passage_words`` words that also start in a document with a smaller id.

    Returns the new text, n_words and n_removed, and the other columns as ``row``, one
    row per row of ``docs``.  What is left keeps its own white space.  NULL and shorter texts lose nothing; a NULL id counts as
    the largest, and rows with the same id don't shorten each other.
    """
    kind = Repeats(words=True, length=passage_words, anchors=(min(EDGE_WORDS, passage_words), passage_words), within_document=False)
    row = F.struct(*(docs[name] for name in docs.columns if name != "text")).alias("row")
    marked = keyed_texts(docs, row).join(repeated_windows(docs, kind), ["doc", "text_key"], "left")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, words, removed = [], [], []
            for text, runs in zip(batch.column("text").to_pylist(), batch.column("runs").to_pylist()):
                starts, _ = word_bounds(b" " + text + b" ")
                gone = covered_tokens(len(starts), runs, passage_words)
                if gone.any():
                    # A removed word goes with the white space after it.
                    places = np.append(starts - 1, len(text))
                    edges = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]]).astype(np.int8)))
                    cuts = [0, *places[edges].tolist(), len(text)]
                    text = b"".join(text[a:b] for a, b in zip(cuts[::2], cuts[1::2]))
                kept.append(text.decode())
                words.append(len(starts))
                removed.append(int(gone.sum()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(kept, pa.string()), pa.array(words, pa.int64()), pa.array(removed, pa.int64())],
                ["row", "text", "n_words", "n_removed"])

    return marked.mapInArrow(cut, StructType([
        marked.schema["row"], StructField("text", StringType()), StructField("n_words", LongType()), StructField("n_removed", LongType())]))
