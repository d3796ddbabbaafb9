"""Remove byte strings that a corpus holds earlier, by sorting sampled suffixes.

Suffixes are sampled where the text itself has a local minimum (the smallest
k-gram of a window), sorted by Spark with spilling to disk, and compared with
their neighbours.  Where neighbours agree only in part, the order is induced
again with longer k-grams, up to the full string length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenant_exports.llm.repeats import NO_ID, Repeats, covered_tokens, keyed_texts, repeated_windows

STRING_BYTES = 100
SAMPLE_GRAMS = (20, 64)


def remove_repeated_strings(docs: DataFrame, string_bytes: int = STRING_BYTES) -> DataFrame:
    """Cut every byte covered by ``string_bytes`` bytes that also start earlier.

    Earlier means in a document with a smaller id, or further left in the same.
    Returns doc_id, the remaining ``content`` (bytes: a cut may split a
    character), n_bytes, n_removed and ``cuts`` (start and end of each removed
    part), one row per row of ``docs``.  NULL texts count as empty, a NULL id as
    the largest; repeated rows don't shorten each other.
    """
    grams = tuple(size for size in SAMPLE_GRAMS if size < string_bytes)
    kind = Repeats(words=False, length=string_bytes, anchors=(*grams, string_bytes), within_document=True)
    marked = keyed_texts(docs).join(repeated_windows(docs, kind), ["doc", "text_key"], "left")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, sizes, removed, cuts = [], [], [], []
            for text, runs in zip(batch.column("text").to_pylist(), batch.column("runs").to_pylist()):
                gone = covered_tokens(len(text), runs, string_bytes)
                edges = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]]).astype(np.int8))).tolist()
                ends = [0, *edges, len(text)]
                kept.append(b"".join(text[a:b] for a, b in zip(ends[::2], ends[1::2])))
                sizes.append(len(text))
                removed.append(int(gone.sum()))
                cuts.append([{"start": a, "end": b} for a, b in zip(edges[::2], edges[1::2])])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc"), pa.array(kept, pa.binary()), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(cuts, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))],
                ["doc", "content", "n_bytes", "n_removed", "cuts"])

    done = marked.mapInArrow(cut, "doc long, content binary, n_bytes long, n_removed long, cuts array<struct<start: long, end: long>>")
    return done.select(F.nullif("doc", F.lit(NO_ID)).alias("doc_id"), "content", "n_bytes", "n_removed", "cuts")
