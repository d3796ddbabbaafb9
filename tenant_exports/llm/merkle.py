"""Merkle trees over the rows of a dataset, with a proof for every row.

Each row is a leaf, the leaves of one group (say, a language) form a tree, and
the roots of all groups form another tree on top.  A parent's children are
spread into one column per slot by conditional aggregates: all columns
concatenated give the parent's hash, and all but a child's own column are the
siblings that its proof needs.  Whoever holds the root can check one row with
its proof, without the rest of the data.

Rows are numbered by range partitions, and a parent has at most ``FANOUT``
children, so a group that holds most of the rows is spread over all tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenant_exports.llm.common import stored

FANOUT = 8
SLOTS = [f"slot{slot}" for slot in range(FANOUT)]
NO_STEPS = "array<struct<before:string,after:string>>"


def row_digest(*columns: Column) -> Column:
    """The SHA-256 of a row's values, each written as its UTF-8 length, ``:`` and the value, or ``-`` if NULL."""
    written = (F.coalesce(F.concat(F.octet_length(text), F.lit(":"), text), F.lit("-"))
               for text in (column.cast("string") for column in columns))
    return F.sha2(F.concat(*written), 256)


def _numbered(rows: DataFrame, tree: str, *order: str) -> DataFrame:
    """``rows`` with ``place``, their place in their ``tree`` from 0, and ``width``, the number of rows there."""
    laid = stored(rows.repartitionByRange(tree, *order).withColumn("piece", F.spark_partition_id()), "ordered-rows")
    pieces = laid.groupBy(tree, "piece").count()
    earlier = Window.partitionBy(tree).orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    begins = pieces.select(tree, "piece", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("begin"),
                           F.sum("count").over(Window.partitionBy(tree)).alias("width"))
    here = F.row_number().over(Window.partitionBy(tree, "piece").orderBy(*order)) - 1
    return laid.withColumn("here", here).join(begins, [tree, "piece"]).withColumn(
        "place", F.col("begin") + F.col("here")).drop("piece", "begin", "here")


def _families(nodes: DataFrame, *carried: str) -> DataFrame:
    """The parents of ``nodes`` (tree, width, place, digest), with one column per child.

    A node that is alone in its tree is its own parent: its digest goes up unchanged.
    """
    child = F.struct("digest", *carried)
    slot = F.pmod("place", F.lit(FANOUT))
    spread = nodes.groupBy("tree", "width", F.floor(F.col("place") / FANOUT).alias("place")).agg(
        *(F.first(F.when(slot == at, child), ignorenulls=True).alias(name) for at, name in enumerate(SLOTS)))
    joined = F.concat(*(F.coalesce(F.col(name)["digest"], F.lit("")) for name in SLOTS))
    return spread.withColumn("digest", F.when(F.col("width") == 1, F.col("slot0")["digest"]).otherwise(F.sha2(joined, 256)))


def _climb(nodes: DataFrame, *carried: str) -> tuple[list[DataFrame], DataFrame]:
    """The families of every level from the leaves up, and the top node of each tree."""
    widest = nodes.agg(F.max("width")).first()[0] or 0
    levels = [stored(_families(nodes, *carried), "merkle-level")]
    while widest > FANOUT:
        widest = -(-widest // FANOUT)
        above = levels[-1].select("tree", F.ceil(F.col("width") / FANOUT).alias("width"), "place", "digest")
        levels.append(stored(_families(above), "merkle-level"))
    return levels, levels[-1].select("tree", "digest")


def _descend(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The leaves with their ``path``: the siblings on each side, level by level to the root.

    ``tops`` holds the path of each tree's top node.
    """
    paths = tops.select("tree", F.lit(0).cast("long").alias("place"), "path")
    for level in reversed(levels):
        digest = lambda name: F.coalesce(F.col(name)["digest"], F.lit(""))
        step = lambda at: F.array(F.struct(F.concat(F.lit(""), *map(digest, SLOTS[:at])).alias("before"),
                                           F.concat(F.lit(""), *map(digest, SLOTS[at + 1:])).alias("after")))
        children = F.array(*(F.struct(
            F.lit(at).alias("slot"), F.col(name).alias("child"),
            F.when(F.col("width") == 1, F.array().cast(NO_STEPS)).otherwise(step(at)).alias("step")) for at, name in enumerate(SLOTS)))
        families = level.join(paths, ["tree", "place"]).select(
            "tree", "place", "path", F.explode(F.filter(children, lambda each: each["child"].isNotNull())).alias("node"))
        paths = families.select("tree", (F.col("place") * FANOUT + F.col("node.slot")).alias("place"), "node.child",
                                F.concat("node.step", "path").alias("path"))
    return paths


def merkle_manifest(rows: DataFrame, group: str, key: str, leaf: Column, carry: Sequence[str] = ()) -> DataFrame:
    """The tree over ``rows``: one row per row, with its leaf and the proof that leads to the root.

    ``leaf`` is the digest of a row (see ``row_digest``).  Leaves of one
    ``group`` ascend by ``key``, groups by their names as UTF-8 bytes; NULL
    comes first in both.  Returns ``group``, ``key`` and the columns of
    ``carry``, with leaf, subroot (the root of the group), root and path, an
    array of the sibling digests before and after the node at each level.

    Every level takes up to ``FANOUT`` neighbours as one node, also a last one
    that is alone, until one node is left; a tree of one leaf is that leaf.
    Rows with equal keys follow by their digests; equal rows are leaves of
    their own.  An empty table gives no rows.
    """
    # Names get a mark in front, so that NULL is a tree of its own and comes first.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    carried = F.struct(F.col(group).alias("group"), F.col(key).alias("key"), *(F.col(name).alias(f"c{at}") for at, name in enumerate(carry)))
    leaves = rows.select(tree.alias("tree"), F.col(key).alias("key"), leaf.alias("digest"), carried.alias("row"))
    levels, subroots = _climb(_numbered(leaves, "tree", "key", "digest"), "row")

    upper = _numbered(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest"), "tree", "name")
    upper_levels, root = _climb(upper, "name")
    tops = _descend(upper_levels, root.select("tree", F.array().cast(NO_STEPS).alias("path"))).join(root, "tree").select(
        F.col("child.name").alias("tree"), F.col("child.digest").alias("subroot"), F.col("digest").alias("root"), "path")
    tops = stored(tops, "merkle-subroots")

    proven = _descend(levels, tops).join(tops.select("tree", "subroot", "root"), "tree")
    return proven.select(
        F.col("child.row.group").alias(group), F.col("child.row.key").alias(key),
        *(F.col(f"child.row.c{at}").alias(name) for at, name in enumerate(carry)),
        F.col("child.digest").alias("leaf"), "subroot", "root", "path")


def siblings(path: Column) -> Column:
    """All sibling digests of a proof as one text, from the leaf's level to the root's."""
    return F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), "")


def root_of(leaf: Column, path: Column) -> Column:
    """The root that a leaf digest leads to with a proof; it differs from the true root if the row was changed."""
    return F.aggregate(path, leaf, lambda digest, step: F.sha2(F.concat(step["before"], digest, step["after"]), 256))
