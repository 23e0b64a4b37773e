"""A Merkle manifest of a table: one digest that stands for all rows, and a proof for each row.

Rows are ordered within groups, and neighbouring digests are hashed together until one
is left. The tree is cut into aligned subtrees of at most ``2**HEIGHT`` leaves. A
subtree is one row of a stored table, its digests laid out in van Emde Boas order:
the upper half of its levels first, then each of the trees below, laid out the same way.
So a walk from leaf to root stays within few neighbouring places, whatever the size of
a cache line, and a digest's place follows from its level and index alone.
The roots of subtrees are the leaves of the next, smaller table of subtrees.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Mapping, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraudscope.session import stored

#: Levels above the leaves of a subtree.
HEIGHT = 10

_SUBTREE = "tree string, block long, size long, leaves long, height long, nodes binary, root string"
_PATH = "tree string, block long, above string, subroot string, root string"


def record_digest(columns: Sequence[Column]) -> Column:
    """SHA-256 (hex) of the columns' values as text, each after its length in bytes and a colon; ``-`` for a null."""
    text = lambda c: c.cast("string")
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(text(c)).cast("string"), F.lit(":"), text(c)), F.lit("-")) for c in columns)).cast("binary"), 256)


def joined_digest(digests: Sequence[str]) -> str:
    return hashlib.sha256("".join(digests).encode()).hexdigest()


@lru_cache(maxsize=None)
def places(height: int) -> tuple[np.ndarray, ...]:
    """For each depth below the root, the places of its digests in a subtree of ``height`` levels above the leaves."""
    levels = height + 1
    if levels == 1:
        return (np.zeros(1, dtype=np.int64),)
    top = places(levels // 2 - 1)
    below = places(levels - levels // 2 - 1)
    starts = (1 << levels // 2) - 1 + np.arange(1 << levels // 2) * ((1 << levels - levels // 2) - 1)
    return (*top, *((starts[:, None] + depth).ravel() for depth in below))


class Subtree:
    """Digests of a subtree with ``leaves`` leaves, read and written by level (0: leaves) and index."""

    def __init__(self, leaves: int, height: int, nodes: bytes | None = None):
        self.leaves, self.height = leaves, height
        self.places = [p.tolist() for p in reversed(places(height))]
        self.nodes = bytearray(32 * ((2 << height) - 1)) if nodes is None else nodes

    def get(self, level: int, index: int) -> str:
        at = 32 * self.places[level][index]
        return self.nodes[at : at + 32].hex()

    def put(self, level: int, index: int, digest: str) -> None:
        at = 32 * self.places[level][index]
        self.nodes[at : at + 32] = bytes.fromhex(digest)

    def build(self, digests: Sequence[str]) -> str:
        """Fill in the leaves and all levels above them, and return the root."""
        for level in range(self.height + 1):
            if level:
                digests = [joined_digest(digests[i : i + 2]) for i in range(0, len(digests), 2)]
            for i, digest in enumerate(digests):
                self.put(level, i, digest)
        return digests[0]

    def path(self, leaf: int) -> str:
        """The steps from a leaf to the root: a sibling on the left (``<``) or right (``>``), or none (``-``)."""
        steps = []
        for level in range(self.height):
            sibling, width = (leaf >> level) ^ 1, -(-self.leaves >> level)
            steps.append("<>"[sibling > leaf >> level] + self.get(level, sibling) if sibling < width else "-")
        return "".join(steps)


def _steps(path: str) -> Iterator[tuple[str, str]]:
    at = 0
    while at < len(path):
        end = at + (1 if path[at] == "-" else 65)
        yield path[at], path[at + 1 : end]
        at = end


def folded(digest: str, path: str) -> str:
    """The root that follows from a digest and the path above it."""
    for side, sibling in _steps(path):
        digest = joined_digest([sibling, digest] if side == "<" else [digest, sibling])
    return digest


def siblings_digest(path: str) -> str:
    """One digest over all siblings of a path, lowest first."""
    return joined_digest([sibling for _, sibling in _steps(path)])


def _placed(rows: DataFrame, order: Sequence[str], name: str) -> DataFrame:
    """``rows`` with ``place``, their number from 0 within ``tree`` in the given order, and the tree's ``size``.

    Rows are dealt into ranges, so a large tree spreads over many tasks; the ranges'
    counts tell how many rows come before each.
    """
    ranged = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    numbered = stored(ranged.withColumn("number", F.monotonically_increasing_id()), name).withColumn("part", F.shiftright("number", 33))
    trees = Window.partitionBy("tree")
    before = F.sum("n").over(trees.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    starts = numbered.groupBy("tree", "part").agg(F.min("number").alias("first"), F.count("*").alias("n")).select(
        "tree", "part", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"), F.sum("n").over(trees).alias("size"))
    return numbered.join(starts, ["tree", "part"]).withColumn("place", F.col("number") + F.col("shift")).drop("part", "number", "shift")


def _subtrees(leaves: DataFrame, name: str) -> DataFrame:
    """The subtrees over ``leaves`` (tree, place, size, digest), one per row.

    A tree of one subtree ends where one digest is left; subtrees below others all have the full height.
    """

    def build(group: pa.Table) -> pa.Table:
        group = group.sort_by("place")
        size = group["size"][0].as_py()
        height = (size - 1).bit_length() if size <= 1 << HEIGHT else HEIGHT
        subtree = Subtree(len(group), height)
        root = subtree.build(group["digest"].to_pylist())
        return pa.table({
            "tree": group["tree"][:1], "block": group["block"][:1], "size": group["size"][:1], "leaves": [len(group)], "height": [height],
            "nodes": pa.array([bytes(subtree.nodes)], pa.binary()), "root": [root]})

    blocks = leaves.select("tree", F.shiftright("place", HEIGHT).alias("block"), "place", "size", "digest")
    return stored(blocks.groupBy("tree", "block").applyInArrow(build, _SUBTREE), name)


def _levels(leaves: DataFrame, name: str) -> list[DataFrame]:
    """Tables of subtrees from the leaves up; in the last one each tree has one row."""
    levels = [_subtrees(leaves, name)]
    while levels[-1].where("block > 0").limit(1).count():
        size = F.ceil(F.col("size") / (1 << HEIGHT))
        levels.append(_subtrees(levels[-1].select("tree", F.col("block").alias("place"), size.alias("size"), F.col("root").alias("digest")), name))
    return levels


def _paths(levels: Sequence[DataFrame], roots: DataFrame) -> DataFrame:
    """For every leaf of ``levels`` the path above it: (tree, block, above, subroot, root), where ``block`` is its place.

    ``roots`` holds the same for the root of each tree, at block 0.
    """

    def descend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                subtree, n = Subtree(row["leaves"], row["height"], row["nodes"]), row["leaves"]
                first = row["block"] << HEIGHT
                yield pa.RecordBatch.from_pydict({
                    "tree": [row["tree"]] * n, "block": list(range(first, first + n)), "above": [subtree.path(i) + row["above"] for i in range(n)],
                    "subroot": [row["subroot"]] * n, "root": [row["root"]] * n})

    for level in reversed(levels):
        roots = level.drop("root").join(roots, ["tree", "block"]).mapInArrow(descend, _PATH)
    return roots


def merkle_proofs(
    records: DataFrame, columns: Sequence[str], received: Mapping[str, str] | None = None, group_col: str = "lang", id_col: str = "doc_id",
) -> DataFrame:
    """``(id_col, leaf, subroot, root, proof_sha256, folded_root, verified)`` for each record.

    The tree is built from ``columns``: within each value of ``group_col`` in order of
    ``id_col``, then over the groups' subroots in order of the group, null first.
    ``proof_sha256`` is a digest of the siblings on the way to the root. ``received``
    names, for some columns, others that hold what a reader of the record got;
    ``folded_root`` follows from that and the siblings, and equals the root if nothing was altered.

    Nulls count as values of their own in any column; a null id comes first. Repeated
    ids are ordered by their digests, and equal rows are leaves of their own. Without
    rows there is no root and the result is empty.
    """
    got = {**{c: c for c in columns}, **(received or {})}
    leaf = record_digest([F.col(c) for c in columns])
    same = F.lit(True)
    for c in received or {}:
        same &= F.col(c).eqNullSafe(F.col(got[c]))
    rows = records.select(
        F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit("")).alias("tree"), F.col(id_col).alias("id"), leaf.alias("digest"),
        F.when(~same, record_digest([F.col(got[c]) for c in columns])).alias("altered"))
    leaves = _placed(rows, ["id", "digest"], "merkle-leaves")
    levels = _levels(leaves, "merkle-subtrees")

    groups = _placed(levels[-1].select(F.lit("").alias("tree"), F.col("tree").alias("group"), F.col("root").alias("digest")), ["group"], "merkle-groups")
    upper = _levels(groups, "merkle-group-subtrees")
    top = upper[-1].select("tree", "block", F.lit("").alias("above"), F.lit("").alias("subroot"), "root")
    roots = groups.select(F.col("group").alias("tree"), F.col("place").alias("at"), F.col("digest").alias("subroot")).join(
        _paths(upper, top).select(F.col("block").alias("at"), "above", "root"), "at").select("tree", F.lit(0).cast("long").alias("block"), "above", "subroot", "root")
    subtrees = levels[0].drop("root").join(_paths(levels[1:], roots), ["tree", "block"])

    def prove(group: pa.Table, subtree: pa.Table) -> pa.Table:
        row = subtree.to_pylist()[0]
        nodes = Subtree(row["leaves"], row["height"], row["nodes"])
        paths = [nodes.path(place & ((1 << HEIGHT) - 1)) + row["above"] for place in group["place"].to_pylist()]
        found = [folded(altered or digest, path) for digest, altered, path in zip(group["digest"].to_pylist(), group["altered"].to_pylist(), paths)]
        return pa.table({
            id_col: group["id"], "leaf": group["digest"], "subroot": [row["subroot"]] * len(group), "root": [row["root"]] * len(group),
            "proof_sha256": [siblings_digest(path) for path in paths], "folded_root": found, "verified": [f == row["root"] for f in found]})

    kind = records.schema[id_col].dataType.simpleString()
    of_block = leaves.withColumn("block", F.shiftright("place", HEIGHT)).groupBy("tree", "block")
    return of_block.cogroup(subtrees.groupBy("tree", "block")).applyInArrow(
        prove, f"`{id_col}` {kind}, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean")
