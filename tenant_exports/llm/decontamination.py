"""Find benchmark items inside documents, also with a few edits.

A text that holds an item of m characters with at most k edits shares at least
``m - q + 1 - k * q`` q-grams with it (the q-gram lemma), all on alignment
diagonals at most k apart.  Shared q-grams are counted in overlapping bands of
diagonals; only regions that reach this bound are aligned with the item, in a
band just as wide.  Short items count only where they stand unchanged and as
whole words.  Characters are UTF-8 bytes; case of A-Z and kind of white space do
not matter, nor does white space around an item.
"""

from __future__ import annotations

import re
import unicodedata
import warnings
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from tenant_exports.llm.common import WORD_GAPS

# Items under this size, such as "Yes" or "42", stand in any text and say nothing about a leak.
Q = 10
# Edits allowed per character of an item.
EDIT_RATE = 0.07
# With edits, shorter items would also be found in ordinary phrases; they have to match exactly.
MIN_EDITED_BYTES = 40
# Benchmarks above this size are searched in several passes, so that a task never holds more of it.
MAX_INDEX_BYTES = 8 << 20
BLOCK_BYTES = 1 << 20
FILTER_BITS = 20

# Scripts that put no blanks between words: Thai to Tibetan, Burmese, Khmer, kana and Chinese characters.
_UNSPACED = re.compile("[\u0e00-\u0fff\u1000-\u109f\u1780-\u17ff\u3005-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")
_FOLD = bytes.maketrans(bytes(range(65, 91)) + b"\t\n\x0b\x0c\r", bytes(range(97, 123)) + b" " * 5)


def fold(text: bytes) -> bytes:
    return text.translate(_FOLD)


def _grams(block: bytes) -> np.ndarray:
    """A 64-bit code of the q-gram that starts at each byte (all but the last Q - 1)."""
    count = len(block) - Q + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    eight = np.empty(len(block) - 7, np.uint64)
    for shift in range(min(8, len(eight))):
        part = eight[shift::8]
        part[:] = np.frombuffer(block, "<u8", len(part), shift)
    codes = eight[:count] * np.uint64(0x9E3779B97F4A7C15)
    codes ^= eight[Q - 8:Q - 8 + count]
    codes *= np.uint64(0xD6E8FEB86659FD93)
    return codes


def banded_edits(item: bytes, region: bytes, budget: int) -> tuple[int, int] | None:
    """The fewest edits (at most ``budget``) that turn ``item`` into a part of ``region``, and where that part ends."""
    at = region.find(item)
    if at >= 0:
        return 0, at + len(item)
    text = np.frombuffer(region, np.uint8)
    places = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, np.int32)
    for done, byte in enumerate(item, 1):
        change = row[:-1] + (text != byte)
        best = np.empty_like(row)
        best[0] = done
        np.minimum(change, row[1:] + 1, out=best[1:])
        # Insertions run along the row: a running minimum of the value minus its place.
        row = np.minimum.accumulate(best - places) + places
        if row.min() > budget:
            return None
    end = int(row.argmin())
    return int(row[end]), end


def _one_word(before: str, after: str) -> bool:
    """Whether two neighbouring characters belong to one word."""
    return all(char and unicodedata.category(char)[0] in "LMN" and not _UNSPACED.match(char) for char in (before, after))


def whole_words(item: bytes, joined: bytes, low: int, high: int) -> int | None:
    """Where ``item`` first ends in ``joined[low:high]`` without cutting a word of ``joined`` apart."""
    text = item.decode("utf-8", "ignore")
    at = joined.find(item, low, high)
    while at >= 0:
        end = at + len(item)
        before = joined[max(at - 4, 0):at].decode("utf-8", "ignore")[-1:]
        after = joined[end:end + 4].decode("utf-8", "ignore")[:1]
        if not _one_word(before, text[:1]) and not _one_word(text[-1:], after):
            return end
        at = joined.find(item, at + 1, high)
    return None


@dataclass(frozen=True)
class BenchmarkIndex:
    """The q-grams of folded benchmark items, sorted by code."""

    ids: list[int]
    items: list[bytes]
    codes: np.ndarray
    owners: np.ndarray
    offsets: np.ndarray
    present: np.ndarray

    @classmethod
    def build(cls, rows: list[tuple[int, bytes]]) -> BenchmarkIndex:
        items = [fold(text).strip(b" ") for _, text in rows]
        grams = [_grams(item) for item in items]
        codes = np.concatenate(grams)
        owners = np.repeat(np.arange(len(items)), [len(g) for g in grams])
        offsets = np.concatenate([np.arange(len(g)) for g in grams])
        order = np.argsort(codes, kind="stable")
        present = np.zeros(1 << FILTER_BITS, bool)
        present[codes >> np.uint64(64 - FILTER_BITS)] = True
        return cls([i for i, _ in rows], items, codes[order], owners[order], offsets[order], present)

    def shared_grams(self, joined: bytes, starts: np.ndarray, gap: int) -> tuple[np.ndarray, np.ndarray]:
        """Diagonal and item of every shared q-gram.

        The diagonal is the place in ``joined`` minus the offset in the item, plus
        ``gap`` for each of the texts that began up to there.
        """
        diagonals, owners = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for start in range(0, len(joined), BLOCK_BYTES):
            codes = _grams(joined[start:start + BLOCK_BYTES + Q - 1])
            places = np.flatnonzero(self.present[codes >> np.uint64(64 - FILTER_BITS)])
            wanted = codes[places]
            first = np.searchsorted(self.codes, wanted)
            hit = self.codes[np.minimum(first, len(self.codes) - 1)] == wanted
            places, wanted, first = places[hit], wanted[hit], first[hit]
            times = np.searchsorted(self.codes, wanted, "right") - first
            entry = np.repeat(first - np.cumsum(times) + times, times) + np.arange(times.sum())
            places += start
            places += gap * np.searchsorted(starts, places, "right")
            diagonals.append(np.repeat(places, times) - self.offsets[entry])
            owners.append(self.owners[entry])
        return np.concatenate(diagonals), np.concatenate(owners)

    def search(self, texts: list[bytes]) -> list[tuple[int, int, int, int]]:
        """(text number, item id, edits, end of the passage in bytes) of every item found in a text."""
        joined = fold(b"\0".join(texts))
        starts = np.cumsum([0] + [len(text) + 1 for text in texts])
        sizes = np.array([len(item) for item in self.items])
        budgets = np.where(sizes < MIN_EDITED_BYTES, 0, np.minimum((sizes * EDIT_RATE).astype(np.int64), (sizes - Q) // Q))
        # Bands are two cells wide and overlap by one, so any diagonals within an item's budget share a band.
        widths = budgets + 1
        # Every text has diagonals of its own, so far from those of the next text that no band holds both.
        gap = int(sizes.max() + 2 * widths.max())
        own = starts[:-1] + gap * np.arange(len(texts))
        diagonals, owners = self.shared_grams(joined, starts[:-1], gap)
        stride = len(joined) + gap * (len(texts) + 1)
        cells, counts = np.unique(owners * stride + diagonals // widths[owners], return_counts=True)
        after = np.searchsorted(cells, cells + 1)
        together = counts + np.where(np.append(cells, -1)[after] == cells + 1, np.append(counts, 0)[after], 0)
        item = cells // stride
        enough = together >= sizes[item] - Q + 1 - budgets[item] * Q
        found = {}
        for cell, number in zip(cells[enough], item[enough]):
            size, budget, width = int(sizes[number]), int(budgets[number]), int(widths[number])
            begin = int(cell % stride) * width
            text = int(np.searchsorted(own, begin + width - 1, "right")) - 1
            begin -= gap * (text + 1)
            low = max(begin - budget, int(starts[text]))
            high = min(begin + 2 * width + size + budget, int(starts[text + 1]) - 1)
            if size < MIN_EDITED_BYTES:
                end = whole_words(self.items[number], joined, low, high)
                match = None if end is None else (0, end - low)
            else:
                match = banded_edits(self.items[number], joined[low:high], budget)
            if match and match[0] <= found.get((text, number), (budget + 1,))[0]:
                found[text, number] = match[0], low + match[1] - int(starts[text])
        return [(text, self.ids[number], edits, end) for (text, number), (edits, end) in found.items()]


def _is_searched() -> Column:
    return F.coalesce(F.octet_length(F.btrim("text", F.lit(WORD_GAPS))) >= Q, F.lit(False))


def unsearched_items(benchmark: DataFrame) -> DataFrame:
    """The benchmark items that are too short to be searched: under ``Q`` bytes without the white space around them, or NULL."""
    return benchmark.where(~_is_searched())


def _index_blocks(benchmark: DataFrame) -> Iterator[BenchmarkIndex]:
    """Indexes of at most about ``MAX_INDEX_BYTES`` of items each, which together hold all items that can be searched.

    Warns if there are others.
    """
    total, skipped = benchmark.agg(F.sum(F.octet_length("text")), F.count_if(~_is_searched())).first()
    if skipped:
        warnings.warn(f"{skipped} benchmark items are empty or under {Q} bytes and are not searched; unsearched_items lists them", stacklevel=3)
    items = benchmark.where(_is_searched()).select("item_id", F.encode("text", "UTF-8").alias("text"))
    blocks = (total or 0) // MAX_INDEX_BYTES + 1
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        if rows:
            yield BenchmarkIndex.build([(row.item_id, bytes(row.text)) for row in rows])


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and benchmark item found in it.

    Returns doc_id, item_id, n_edits (of the best match) and end_byte (where it
    ends in the text).  NULL and empty texts hold no item.  Items under
    ``MIN_EDITED_BYTES`` bytes are found without edits only; those that
    ``unsearched_items`` lists are not searched.  Repeated rows give repeated matches.
    """
    schema = StructType([docs.schema["doc_id"], benchmark.schema["item_id"], StructField("n_edits", IntegerType()), StructField("end_byte", LongType())])
    texts = docs.select("doc_id", F.encode("text", "UTF-8").alias("text")).where(F.octet_length("text") >= Q)
    found = docs.sparkSession.createDataFrame([], schema)
    for index in _index_blocks(benchmark):
        found = found.unionByName(texts.mapInArrow(_searcher(index, schema.names), schema))
    return found


def _searcher(index: BenchmarkIndex, names: list[str]):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 1000):
                batch = whole.slice(start, 1000)
                matches = index.search(batch.column("text").to_pylist())
                if matches:
                    rows, items, edits, ends = map(list, zip(*matches))
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("doc_id").take(pa.array(rows)), pa.array(items, pa.int64()), pa.array(edits, pa.int32()),
                         pa.array(ends, pa.int64())], names)

    return search


def without_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` in which no benchmark item was found."""
    for index in _index_blocks(benchmark):
        docs = docs.mapInArrow(_cleaner(index, docs.columns.index("text")), docs.schema)
    return docs


def _cleaner(index: BenchmarkIndex, place: int):
    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 1000):
                batch = whole.slice(start, 1000)
                texts = [text or b"" for text in batch.column(place).cast(pa.binary()).to_pylist()]
                leaking = {text for text, *_ in index.search(texts)}
                yield batch.filter(pa.array([text not in leaking for text in range(len(texts))], pa.bool_()))

    return clean
