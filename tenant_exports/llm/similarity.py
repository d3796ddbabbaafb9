"""Group documents whose sets of word shingles are similar (exact Jaccard join).

Signatures follow PartEnum with the feature domain cut as finely as possible,
one feature per partition, which makes it prefix filtering: of two sets that share 75% of their union, each has
at least ``ceil(0.75 * size)`` features in common with the other, so any
``floor(size / 4) + 1`` partitions taken in one common order hold a shared one.
Partitions that many documents fill come last in that order, which keeps
documents apart that only share a well-known passage; the order decides how
much is compared, never the result.

Documents under one signature are first compared with one of them.  What these
links leave in separate groups is then compared pair by pair if few documents
have the signature, and in blocks if many have: then each document is sent once
for each pair of blocks, not once per candidate, and the pairs are made inside
the task.  No link between groups is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from tenant_exports.llm.common import WORD_GAPS, stored
from tenant_exports.llm.repeats import NO_ID, _chunks, keyed_texts
from tenant_exports.llm.windows import Sequence, word_tokens

SHINGLE_WORDS = 5
THRESHOLD_PERCENT = 75
# One text in so many is looked at to find features that many documents share, and at most so many are put last.
SAMPLED_TEXTS = 64
COMMON_FEATURES = 200_000
# Comparisons with one text that one task makes.
GROUP_ROWS = 2000
# Of signatures that more documents share, the documents are compared in blocks instead of pair by pair.
PAIRED_DOCUMENTS = 512
# Shingles in a block of documents that are compared with each other (8 MB), and words of 64 bits in a document's bitmap.
BLOCK_SHINGLES = 1_000_000
BITMAP_WORDS = 128


def shingle_sets(texts: list[bytes]) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text; all words as one shingle if there are fewer than five."""
    joined = b" " + b" ".join(texts).lower() + b" "
    tokens, starts, _ = word_tokens(joined)
    begins = np.searchsorted(starts, np.cumsum([1] + [len(text) + 1 for text in texts]))
    sequence = Sequence(tokens)
    codes = sequence.all_hashes(SHINGLE_WORDS) if len(tokens) >= SHINGLE_WORDS else tokens[:0]
    sets = []
    for begin, end in zip(begins[:-1].tolist(), begins[1:].tolist()):
        if end - begin >= SHINGLE_WORDS:
            sets.append(np.unique(codes[begin:end - SHINGLE_WORDS + 1]))
        elif end > begin:
            sets.append(sequence.hashes(np.array([begin]), np.array([end])))
        else:
            sets.append(tokens[:0])
    return sets


def similar(one: np.ndarray, other: np.ndarray) -> bool:
    """Whether the sorted sets share at least 75% of their union."""
    both = np.concatenate([one, other])
    both.sort()
    shared = int((both[1:] == both[:-1]).sum())
    return shared > 0 and 100 * shared >= THRESHOLD_PERCENT * (len(both) - shared)


def links_among(sets: list[np.ndarray], groups: list[int]) -> list[tuple[int, int]]:
    """Enough pairs of similar sets to connect all groups that such pairs connect.

    Each set also marks its shingles in a small bitmap.  Bitmaps that differ in
    n places come from sets that differ in n shingles or more, which settles
    most pairs; only the others are compared in full.
    """
    group, size = np.array(groups), np.array([len(each) for each in sets])
    bitmaps = np.zeros((len(sets), BITMAP_WORDS * 64), bool)
    for bitmap, features in zip(bitmaps, sets):
        bitmap[features % np.uint64(bitmaps.shape[1])] = True
    bitmaps = np.packbits(bitmaps, axis=1).view(np.uint64)
    links = []
    for at in range(1, len(sets)):
        others = np.flatnonzero((group[:at] != group[at]) & (100 * np.minimum(size[:at], size[at]) >= THRESHOLD_PERCENT * np.maximum(size[:at], size[at])))
        both, differ = size[others] + size[at], np.bitwise_count(bitmaps[others] ^ bitmaps[at]).sum(axis=1, dtype=np.int64)
        near = 100 * (both - differ) >= THRESHOLD_PERCENT * (both + differ)
        others = others[near][np.argsort(differ[near])]
        while len(others):
            other, others = others[0], others[1:]
            if similar(sets[at], sets[other]):
                links.append((at, int(other)))
                group[group == group[other]] = group[at]
                others = others[group[others] != group[at]]
    return links


def _common_features(texts: DataFrame) -> np.ndarray:
    """Features found several times in a sample of the distinct texts."""
    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column("text").to_pylist()
            for start, end in _chunks(rows):
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(shingle_sets(rows[start:end])).view(np.int64))], ["feature"])

    sample = texts.where(F.pmod("text_key", F.lit(SAMPLED_TEXTS)) == 0).select("text")
    often = sample.mapInArrow(listed, "feature long").groupBy("feature").count().where("count >= 3")
    rows = often.orderBy(F.desc("count"), "feature").limit(COMMON_FEATURES).select("feature").collect()
    return np.sort(np.array([row.feature for row in rows], np.int64).view(np.uint64))


def _signatures(texts: DataFrame, common: np.ndarray) -> DataFrame:
    """doc, text_key, n_shingles and the signatures of every text (NULL if its batch has the same text before)."""
    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, keys, seen = batch.column("text").to_pylist(), batch.column("text_key").to_pylist(), set()
            sizes, signatures = [], []
            for start, end in _chunks(rows):
                for key, features in zip(keys[start:end], shingle_sets(rows[start:end])):
                    sizes.append(len(features))
                    if key in seen or not len(features):
                        signatures.append(None)
                        continue
                    seen.add(key)
                    wanted = len(features) - -(-THRESHOLD_PERCENT * len(features) // 100) + 1
                    if len(common):
                        known = common[np.minimum(np.searchsorted(common, features), len(common) - 1)] == features
                        features = np.concatenate([features[~known], features[known]])
                    signatures.append(features[:wanted].view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc"), batch.column("text_key"), pa.array(sizes, pa.int64()), pa.array(signatures, pa.list_(pa.int64()))],
                ["doc", "text_key", "n_shingles", "signatures"])

    return texts.mapInArrow(signed, "doc long, text_key long, n_shingles long, signatures array<long>")


def _verified(pairs: DataFrame, texts: DataFrame, origin: DataFrame) -> DataFrame:
    """The pairs (head, node) whose shingle sets are similar; ``origin`` names one document per text.

    Each head meets its nodes in groups of bounded size, so that one text with
    very many candidates is spread over tasks.
    """
    spread = pairs.withColumn("part", F.floor(F.count("*").over(Window.partitionBy("head")) / GROUP_ROWS).cast("int")).withColumn(
        "part", F.pmod(F.col("node"), F.col("part") + 1).cast("int"))
    members = spread.select("head", "part", F.col("node").alias("text_key")).unionByName(
        spread.select("head", "part", F.col("head").alias("text_key")).distinct())
    rows = members.join(origin, "text_key").join(texts, ["text_key", "doc"]).withColumn("member", F.col("text_key") != F.col("head"))
    grouped = rows.select("head", "part", "member", "text_key", "text").repartition("head", "part").sortWithinPartitions("head", "part", "member")

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        head, features = None, None
        for batch in batches:
            texts_, heads, keys = (batch.column(name).to_pylist() for name in ("text", "head", "text_key"))
            linked = []
            for start, end in _chunks(texts_):
                for at, found in enumerate(shingle_sets(texts_[start:end]), start):
                    if keys[at] == heads[at]:
                        head, features = heads[at], found
                    elif heads[at] == head and similar(features, found):
                        linked.append(at)
            yield batch.select(["head", "text_key"]).take(pa.array(linked, pa.int64())).rename_columns(["head", "node"])

    return grouped.mapInArrow(compared, "head long, node long").distinct()


def _verified_blocks(visits: DataFrame, texts: DataFrame, origin: DataFrame) -> DataFrame:
    """Links (head, node) among the documents that meet in each pair of blocks.

    ``visits`` names the documents of each ``meeting`` and the group each is in already.
    """
    rows = visits.join(origin, "text_key").join(texts, ["text_key", "doc"]).select("meeting", "text_key", "group", "text")

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        meeting, keys, groups, sets = None, [], [], []

        def links() -> pa.RecordBatch:
            found = links_among(sets, groups)
            return pa.RecordBatch.from_arrays([pa.array([keys[pair[side]] for pair in found], pa.int64()) for side in (0, 1)], ["head", "node"])

        for batch in batches:
            texts_, meetings, keys_, groups_ = (batch.column(name).to_pylist() for name in ("text", "meeting", "text_key", "group"))
            for start, end in _chunks(texts_):
                for at, features in enumerate(shingle_sets(texts_[start:end]), start):
                    if meetings[at] != meeting:
                        yield links()
                        meeting, keys, groups, sets = meetings[at], [], [], []
                    keys.append(keys_[at])
                    groups.append(groups_[at])
                    sets.append(features)
        yield links()

    return rows.repartition("meeting").sortWithinPartitions("meeting").mapInArrow(compared, "head long, node long").distinct()


def connected(links: DataFrame) -> DataFrame:
    """node and group (the smallest node reachable) for every node of ``links`` (head, node).

    Every round gives each node the smallest group among its neighbours and
    then that group's own group, so long chains shorten by halves.
    """
    edges = stored(links.select("head", "node").unionByName(links.select(F.col("node").alias("head"), F.col("head").alias("node"))).distinct(), "links")
    groups = stored(edges.groupBy("node").agg(F.least(F.min("head"), F.col("node")).alias("group")), "groups")
    while True:
        near = edges.join(groups.withColumnRenamed("node", "head"), "head").groupBy("node").agg(F.min("group").alias("near"))
        lower = groups.join(near, "node").select("node", F.least("group", "near").alias("group"), F.col("group").alias("before"))
        parent = groups.select(F.col("node").alias("group"), F.col("group").alias("above"))
        moved = stored(lower.join(parent, "group", "left").select("node", F.least("group", "above").alias("group"), "before"), "groups")
        groups = moved.select("node", "group")
        if moved.where("group < before").isEmpty():
            return groups


def similar_groups(docs: DataFrame) -> DataFrame:
    """The group of every document: one row per row of ``docs``.

    Returns doc_id, text_key, n_shingles, component_id, the smallest doc_id
    that links lead to, and group_key, which also tells groups apart whose ids
    are NULL or repeated (NULL without words).  Documents link when their distinct five-word shingles
    (A-Z in lower case) share at least 75% of their union.  Without words a
    document links with nothing, not even its own kind.  A NULL id counts as
    the largest; repeated rows fall into one group.
    """
    texts = keyed_texts(docs)
    sets = stored(_signatures(texts, _common_features(texts)), "signatures")
    postings = sets.where("signatures IS NOT NULL").select(F.col("text_key").alias("node"), F.col("n_shingles").alias("size"), F.explode("signatures").alias("signature"))
    postings = postings.repartition("signature").distinct()
    sharing = Window.partitionBy("signature")
    buckets = postings.select(
        "node", "size", F.min(F.struct("node", "size")).over(sharing).alias("first"), F.max("node").over(sharing).alias("last"),
        F.bit_xor("node").over(sharing).alias("members")).where("first.node != last")
    # Many signatures have the same documents; they are compared as one.
    buckets = stored(buckets.groupBy(F.col("first.node").alias("head"), F.col("first.size").alias("head_size"), "members", "node", "size").agg(
        F.count("*").alias("signatures")), "buckets")
    fits = lambda one, other: 100 * F.least(one, other) >= THRESHOLD_PERCENT * F.greatest(one, other)
    origin = stored(sets.where("n_shingles > 0").groupBy("text_key").agg(F.min("doc").alias("doc")), "origins")

    # First each document and the one it shares most signatures with, then what still lies in two groups.
    heads = stored(buckets.where((F.col("node") != F.col("head")) & fits(F.col("size"), F.col("head_size"))).groupBy("head", "node").agg(
        F.sum("signatures").alias("shared")), "candidates")
    nearest = heads.groupBy("node").agg(F.max_by("head", F.struct("shared", "head")).alias("head")).select("head", "node")
    links = stored(_verified(nearest, texts, origin), "links")
    groups = connected(links)
    group_of = lambda name: groups.select(F.col("node").alias(name), F.col("group").alias(f"{name}_group"))
    crossing = heads.join(group_of("head"), "head", "left").join(group_of("node"), "node", "left").where(
        F.coalesce("head_group", "head") != F.coalesce("node_group", "node")).select("head", "node")
    crossing = stored(crossing.join(nearest, ["head", "node"], "left_anti"), "candidates")
    if not crossing.isEmpty():
        links = stored(links.unionByName(_verified(crossing, texts, origin)), "links")
        groups = connected(links)

    placed = buckets.join(groups, "node", "left").withColumn("group", F.coalesce("group", "node")).select("head", "members", "node", "size", "signatures", "group")
    split = placed.groupBy("head", "members").agg(F.min("group").alias("low"), F.max("group").alias("high"), F.count("*").alias("documents")).where(
        "low != high").select("head", "members", "documents")
    rest = stored(placed.join(split, ["head", "members"]), "split-buckets")
    rounds = [links]
    small = rest.where(F.col("documents") <= PAIRED_DOCUMENTS)
    other = small.select("head", "members", F.col("node").alias("other"), F.col("size").alias("other_size"), F.col("group").alias("other_group"))
    apart = small.join(other, ["head", "members"]).where(
        (F.col("node") > F.col("other")) & (F.col("group") != F.col("other_group")) & fits(F.col("size"), F.col("other_size")))
    pairs = apart.groupBy(F.col("other").alias("head"), "node", "size", "other_size").agg(F.sum("signatures").alias("shared"))
    # Features after the signatures can all be shared at best; without enough shared signatures that is still too few.
    # Pairs that also share a large bucket may be dropped here: they meet in the blocks below.
    behind = F.greatest("size", "other_size") - F.floor(F.greatest("size", "other_size") * (100 - THRESHOLD_PERCENT) / 100) - 1
    enough = (100 + THRESHOLD_PERCENT) * (F.col("shared") + behind) >= THRESHOLD_PERCENT * (F.col("size") + F.col("other_size"))
    missing = stored(pairs.where(enough).select("head", "node").join(heads, ["head", "node"], "left_anti"), "candidates")
    if not missing.isEmpty():
        rounds.append(_verified(missing, texts, origin))

    large = rest.where(F.col("documents") > PAIRED_DOCUMENTS)
    if not large.isEmpty():
        # The documents that large buckets connect are dealt into blocks; each meets the blocks it shares a bucket with.
        clusters = connected(large.select("head", "node")).withColumnRenamed("group", "cluster")
        members = large.select("node", "size").distinct().join(clusters, "node")
        parts = members.groupBy("cluster").agg(F.ceil(F.sum("size") / BLOCK_SHINGLES).alias("parts"))
        blocks = stored(members.join(parts, "cluster").select("node", F.xxhash64("cluster", F.pmod("node", "parts")).alias("block")), "blocks")
        dealt = large.join(blocks, "node").select("head", "members", "node", "group", "block")
        near = dealt.select("head", "members", F.col("block").alias("other_block")).distinct()
        meeting = F.xxhash64(F.least("block", "other_block"), F.greatest("block", "other_block"))
        visits = dealt.join(near, ["head", "members"]).select(meeting.alias("meeting"), F.col("node").alias("text_key"), "group").distinct()
        rounds.append(_verified_blocks(stored(visits, "meetings"), texts, origin))
    if len(rounds) > 1:
        groups = connected(reduce(DataFrame.unionByName, rounds))

    grouped = sets.select("doc", "text_key", "n_shingles").join(groups.withColumnRenamed("node", "text_key"), "text_key", "left").withColumn(
        "group", F.when(F.col("n_shingles") > 0, F.coalesce("group", "text_key")))
    smallest = grouped.where("group IS NOT NULL").groupBy("group").agg(F.min("doc").alias("smallest"))
    known = lambda name: F.nullif(F.col(name), F.lit(NO_ID))
    return grouped.join(smallest, "group", "left").select(
        known("doc").alias("doc_id"), "text_key", "n_shingles", known("smallest").alias("found"), F.col("group").alias("group_key")).select(
            "doc_id", "text_key", "n_shingles", F.coalesce("found", "doc_id").alias("component_id"), "group_key")


def one_per_group(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` without near copies: of each group the one with the smallest id stays.

    Documents without words all stay.
    """
    groups = similar_groups(docs).where("n_shingles > 0")
    order = F.struct(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc"), "text_key")
    kept = stored(groups.groupBy("group_key").agg(F.min(order).alias("kept")).select("kept.*"), "kept-documents")
    wordless = F.btrim(F.coalesce("text", F.lit("")), F.lit(WORD_GAPS)) == ""
    keyed = docs.where(~wordless).select(
        F.struct(*docs.columns).alias("row"), F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc"),
        F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_key"))
    chosen = keyed.join(kept, ["doc", "text_key"], "left_semi").dropDuplicates(["doc", "text_key"])
    return chosen.select("row.*").unionByName(docs.where(wordless))
