"""Trie of conversations that begin with the same turns, built as a burst trie.

A turn becomes a 16-byte id and a conversation the string of its ids, its path. Paths lie
in containers. A container holding too many is burst: its paths move to containers of
their own by the next turn on which they differ. The turns before that form a trie head.
Shards then sort the containers that remain and sweep each into nodes. What a container
adds up to takes its place in the paths of the heads, which are swept in the same way.

Turns of one conversation are gathered in one row as ids; texts are not moved. Equal
conversations share one path, so many copies of one do not fill a container.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourwise.operators.sizing import small_side, stored

CONTAINER = 2000         # paths that one container may hold
ID = 16                  # bytes of a turn's id; the last four give the length of its text
SUMS = ["convs", "leaves", "saved", "children"]     # what a path carries besides its conversation
NODE = ("node binary, depth bigint, conv_id bigint, parent_conv_id bigint, n_convs bigint, "
        "n_children bigint, n_leaves bigint, saved_chars bigint, head binary")
NODES = pa.schema([(name, pa.binary() if kind == "binary" else pa.int64())
                   for name, kind in (column.split() for column in NODE.split(", "))])


def _turn_id(role: Column, text: Column) -> Column:
    role, text = F.coalesce(role, F.lit("")), F.coalesce(text, F.lit(""))
    digest = F.md5(F.concat_ws(":", F.length(role).cast("string"), role, text).cast("binary"))
    return F.concat(F.substring(digest, 1, 2 * (ID - 4)), F.lpad(F.hex(F.length(text)), 8, "0"))


def conversation_paths(turns: DataFrame) -> DataFrame:
    """Columns ``conv_id`` and ``path`` of a table with conv_id, turn, role and text.

    Turns go by number, null first; those of equal number by their ids. Null roles and texts
    are empty. Where both are null, the row only names its conversation and adds no turn.
    """
    real = F.col("role").isNotNull() | F.col("text").isNotNull()
    step = F.when(real, F.struct(F.col("turn"), _turn_id(F.col("role"), F.col("text")).alias("id")))
    return (turns.select("conv_id", step.alias("step")).groupBy("conv_id")
            .agg(F.array_sort(F.collect_list("step")).alias("steps"))
            .select("conv_id", F.unhex(F.array_join("steps.id", "")).alias("path")))


def _start(turns: Column) -> Column:
    """The path's first ``turns`` turns."""
    return F.col("path").substr(F.lit(1), turns * ID)


def _burst(rows: DataFrame, limit: int) -> DataFrame:
    """Give each path its container ``box``: its first ``taken`` turns, below a head of one less.

    ``parent`` is the least conversation of that head. Paths that end in a head get no
    container. Each round bursts every container that is too large, at the first turn on
    which its paths differ; turns that they all share cost no round.
    """
    rows = rows.withColumns({"taken": F.lit(0), "box": _start(F.lit(0)),
                             "parent": F.lit(None).cast("bigint")})
    while True:
        # All paths of a container share what its least and greatest share.
        turns = F.sequence(F.lit(0), F.floor(F.least(F.length("low"), F.length("high")) / ID).cast("int"))
        shared = F.array_max(F.filter(turns, lambda n: F.col("low").substr(F.lit(1), n * ID)
                                      == F.col("high").substr(F.lit(1), n * ID)))
        large = small_side(
            rows.where(F.col("box").isNotNull()).groupBy("box")
            .agg(F.count(F.lit(1)).alias("size"), F.min("conv").alias("least"),
                 F.min("path").alias("low"), F.max("path").alias("high"))
            .where(F.col("size") > limit).select("box", "least", shared.alias("shared")))
        if not large.limit(1).count():
            return rows
        burst = F.col("shared").isNotNull()
        longer = F.length("path") > F.col("shared") * ID
        rows = stored(rows.join(large, "box", "left").withColumns({
            "taken": F.when(burst, F.col("shared") + 1).otherwise(F.col("taken")),
            "box": F.when(~burst, F.col("box")).when(longer, _start(F.col("shared") + 1)),
            "parent": F.when(burst, F.col("least")).otherwise(F.col("parent"))})
            .select(rows.columns), "containers")


class _Node:
    """An open node of the sweep and what lies below it so far."""

    def __init__(self, digest, chars: int, conv: int):
        self.digest, self.chars, self.conv = digest, chars, conv
        self.convs = self.leaves = self.saved = self.children = 0
        self.places: list[int] = []        # of its children in the output


def _sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turn sorted paths into nodes, container by container, with a stack of open nodes."""
    stack: list[_Node] = []
    done: list[list] = []
    last = taken = parent = box = None

    def close(depth: int) -> None:
        """Finish the open nodes below ``depth``."""
        while stack and taken + len(stack) - 1 > depth:
            node = stack.pop()
            node.leaves = node.leaves or 1
            node.saved += (node.convs - 1) * node.chars
            for place in node.places:
                done[place][3] = node.conv
            top = not stack
            done.append([node.digest.digest(), taken + len(stack), node.conv, parent if top else None,
                         node.convs, node.children, node.leaves, node.saved,
                         last[:(taken - 1) * ID] if top and taken else None])
            if not top:
                above = stack[-1]
                above.places.append(len(done) - 1)
                above.conv = min(above.conv, node.conv)
                above.convs += node.convs
                above.leaves += node.leaves
                above.saved += node.saved
                above.children += 1

    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*done), NODES)],
                                          schema=NODES)

    for rows in batches:
        for row in rows.to_pylist():
            path = row["path"]
            if row["box"] != box:
                close(-1)
                if len(done) >= 10_000:
                    yield batch()
                    done.clear()
                box, taken, parent = row["box"], row["taken"], row["parent"]
                shared = taken - 1
            else:
                shared = 0
                while last[shared * ID:][:ID] == path[shared * ID:][:ID] != b"":
                    shared += 1
                close(shared)
            last = path
            for depth in range(shared + 1 if stack or taken else 0, len(path) // ID + 1):
                digest = stack[-1].digest.copy() if stack else hashlib.md5(path[:max(depth - 1, 0) * ID])
                turn = path[max(depth - 1, 0) * ID:depth * ID]
                digest.update(turn)
                stack.append(_Node(digest, int.from_bytes(turn[-4:], "big"), row["conv"]))
            end = stack[-1]
            end.conv = min(end.conv, row["conv"])
            for name in ("convs", "leaves", "saved", "children"):
                setattr(end, name, getattr(end, name) + row[name])
    close(-1)
    if done:
        yield batch()


def _merged(rows: DataFrame) -> DataFrame:
    """One row per path."""
    return rows.groupBy("path").agg(
        F.min("conv").alias("conv"), *(F.sum(c).alias(c) for c in SUMS))


def build_trie(paths: DataFrame, container: int = CONTAINER) -> DataFrame:
    """One row per node of the trie of ``paths`` (see ``conversation_paths``).

    ``node`` is the MD5 digest of the turn ids from the root to the node, so that of a whole
    path names the node at which its conversation ends. ``conv_id`` is the least member,
    ``parent_conv_id`` that of the parent (null for the root), ``n_convs`` the number of
    members, ``n_leaves`` that of childless nodes in the subtree. ``saved_chars`` adds up,
    over the subtree, the characters of each node's last turn that members after the first
    repeat. Conversations without turns belong to the root alone; rows without a conv_id are
    left out. Without conversations there is no node.
    """
    rows = _merged(paths.where("conv_id is not null").select(
        "path", F.col("conv_id").alias("conv"), F.lit(1).alias("convs"),
        *(F.lit(0).alias(c) for c in SUMS[1:])))
    levels = []
    while True:
        placed = _burst(stored(rows, "paths"), container)
        boxed = F.col("box").isNotNull()
        nodes = stored(placed.where(boxed).repartition("box").sortWithinPartitions("box", "path")
                       .mapInArrow(_sweep, NODE), "nodes")
        levels.append(nodes.drop("head"))
        below = nodes.where(F.col("head").isNotNull())
        if not below.limit(1).count():
            return reduce(DataFrame.unionByName, levels)
        rows = _merged(placed.where(~boxed).select("path", "conv", *SUMS).unionByName(below.select(
            F.col("head").alias("path"), F.col("conv_id").alias("conv"), F.col("n_convs").alias("convs"),
            F.col("n_leaves").alias("leaves"), F.col("saved_chars").alias("saved"),
            F.lit(1).alias("children"))))
