"""Merkle manifest of a dataset: one root that vouches for every row.

Each row is a leaf. Leaves of a source ascend by ``doc_id``; runs of ``WIDTH``
consecutive nodes are hashed into their parent until one node, the subroot of
the source, remains. The subroots, ordered by source, are reduced to the root in
the same way.

No tree is ever held in one place. A superblock covers seven levels below one node,
at most 2,187 nodes:

1. Every superblock of leaves is reduced to its top node. The tops are the leaves of a
   tree a thousandth in size, for which the same is done until each tree has one node.
2. On the way back, the nodes of a superblock are cogrouped with the outer nodes
   that their proofs need: the siblings between the superblock's top and the root.
   One function call then finishes the reduction inside, joins inner and outer
   siblings to a proof per node and folds the proofs.

A row of the manifest holds all that a reader needs to check that row against the
root. Rows as received elsewhere can be checked along with the manifest.

Defined cases: rows with null columns are leaves like others; sources without a
name form one source, ordered first; rows without an id come first in their source, rows
with equal ids by their digests; a lone leaf is its own subroot; an empty table
has an empty manifest. Extra columns are ignored.
"""

from __future__ import annotations

from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supplyscope.operators.joins import join_dimension
from supplyscope.operators.numbering import number_rows

WIDTH, LEVELS = 3, 7
PROOF = "siblings binary, steps string, root binary"


def row_digest(text: str = "text") -> Column:
    """SHA-256 over the columns of a document, each with its length in bytes."""
    def field(name: str) -> Column:
        value = F.col(name).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.unhex(F.sha2(F.concat(*map(field, ["doc_id", "source", "lang", "n_chars", text])), 256))


def parent(run: list[bytes]) -> bytes:
    """Digest of a run of nodes, which are joined in hexadecimal."""
    return sha256("".join([node.hex() for node in run]).encode()).digest()


def levels_above(nodes: list[bytes], size: int, height: int) -> list[list[bytes]]:
    """All levels of a superblock from ``nodes`` to its top.

    A tree of ``size`` nodes that fits into one superblock ends at its root, others ``height`` levels up.
    """
    levels = [nodes]
    while len(levels[-1]) > 1 or size > WIDTH ** height and len(levels) <= height:
        last = levels[-1]
        levels.append([parent(last[k:k + WIDTH]) for k in range(0, len(last), WIDTH)])
    return levels


def proof(levels: list[list[bytes]], at: int) -> tuple[bytes, str]:
    """Siblings of a node up to the top, and per level its place in the run and the run's length."""
    siblings, steps = [], ""
    for level in levels[:-1]:
        own = at % WIDTH
        run = level[at - own:at - own + WIDTH]
        siblings += run[:own] + run[own + 1:]
        steps += f"{own}{len(run)}"
        at //= WIDTH
    return b"".join(siblings), steps


def fold(node: bytes, siblings: bytes, steps: str) -> bytes:
    """The root that a node and its proof lead to."""
    at = 0
    for own, size in zip(steps[::2], steps[1::2]):
        end = at + 32 * (int(size) - 1)
        run = [siblings[k:k + 32] for k in range(at, end, 32)]
        run.insert(int(own), node)
        node, at = parent(run), end
    return node


def block_of(at: str, height: int) -> Column:
    return F.floor(F.col(at) / WIDTH ** height).alias("block")


def tops(nodes: DataFrame, height: int) -> DataFrame:
    """The top node of each superblock of ``nodes`` (``tree``, ``at``, ``size``, ``digest``), in the same form."""
    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("at")
        size = int(rows["size"].iloc[0])
        top = levels_above(rows["digest"].tolist(), size, height)[-1][0]
        return pd.DataFrame({"tree": [key[0]], "at": [key[1]], "size": [-(-size // WIDTH ** height)], "digest": [top]})

    return (nodes.groupBy("tree", block_of("at", height))
            .applyInPandas(run, "tree long, at long, size long, digest binary").checkpoint())


def with_proofs(nodes: DataFrame, outer: DataFrame, height: int, more: str = "") -> DataFrame:
    """Proof of each node up to where the ``outer`` proofs of the superblocks lead.

    ``more`` declares further columns to keep. ``received``, if among them, is folded
    with the proof of its node to ``folded``.
    """
    kept = [c.split()[0] for c in more.split(",") if c]

    def run(rows: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("at").reset_index(drop=True)
        levels = levels_above(rows["digest"].tolist(), int(rows["size"].iloc[0]), height)
        rest, end, root = above[["siblings", "steps", "root"]].iloc[0]
        inner = [proof(levels, k) for k in range(len(rows))]
        made = rows[["tree", "at", *kept]].assign(
            siblings=[p[0] + rest for p in inner], steps=[p[1] + end for p in inner], root=root)
        if "received" in kept:
            beyond = {}
            found = [fold(node, *p) for node, p in zip(rows["received"], inner)]
            for node in set(found):
                beyond[node] = fold(node, rest, end)
            made["folded"] = [beyond[node] for node in found]
        return made

    schema = f"tree long, at long, {more + ', ' if more else ''}{PROOF}{', folded binary' if 'received' in kept else ''}"
    return (nodes.groupBy("tree", block_of("at", height))
            .cogroup(outer.groupBy("tree", F.col("at").alias("block"))).applyInPandas(run, schema))


def climb(nodes: DataFrame, height: int) -> DataFrame:
    """Proof of each node (``tree``, ``at``, ``size``, ``digest``) up to the root of its tree."""
    if (nodes.agg(F.max("size")).first()[0] or 0) <= 1:
        return nodes.select("tree", "at", F.lit(b"").alias("siblings"), F.lit("").alias("steps"),
                            F.col("digest").alias("root"))
    return with_proofs(nodes, climb(tops(nodes, height), height), height)


def manifest(docs: DataFrame, received: str = "text", height: int = LEVELS) -> DataFrame:
    """``doc_id``, ``source``, ``leaf``, ``subroot``, ``root``, the proof and ``folded`` of every row.

    ``siblings`` joins the digests beside the way from leaf to root, ``steps`` has
    two digits a level: the node's place in its run and the run's length. ``received``
    names the column with the text as a reader has it; ``folded`` is the root that this
    text leads to, equal to ``root`` only if the row arrived unchanged. A superblock is
    ``height`` levels high.
    """
    # As text, ids survive pandas, which knows no whole numbers beside nulls.
    leaves = number_rows(docs.select("doc_id", "source", row_digest().alias("digest"),
                                     row_digest(received).alias("received")), "source", "doc_id", "digest")
    sources = leaves.groupBy(F.col("source").alias("_source")).agg(
        F.min("number").alias("tree"), F.count(F.lit(1)).alias("size")).checkpoint()
    leaves = (join_dimension(leaves.withColumn("doc_id", F.col("doc_id").cast("string")), sources, F.col("source").eqNullSafe(F.col("_source")), sources.count(), "inner")
              .withColumn("at", F.col("number") - F.col("tree")).drop("_source", "number"))
    inside = climb(tops(leaves.select("tree", "at", "size", "digest"), height), height).checkpoint()
    subroots = number_rows(inside.filter("at = 0").select("tree", F.col("root").alias("digest")), "tree", name="place")
    above = climb(subroots.select(F.lit(0).cast("long").alias("tree"), F.col("place").alias("at"),
                                  F.lit(subroots.count()).cast("long").alias("size"), "digest"), height)
    above = (above.join(subroots.select("place", F.col("tree").alias("_tree"), F.col("digest").alias("subroot")),
                        F.col("at") == F.col("place"))
             .select("_tree", "subroot", F.col("siblings").alias("_siblings"), F.col("steps").alias("_steps"),
                     F.col("root").alias("_root")).checkpoint())
    subtree = F.col("tree") == F.col("_tree")
    outer = join_dimension(inside, above, subtree, above.count(), "inner").select(
        "tree", "at", F.concat("siblings", "_siblings").alias("siblings"), F.concat("steps", "_steps").alias("steps"),
        F.col("_root").alias("root"))
    made = with_proofs(leaves, outer, height, "doc_id string, source string, digest binary, received binary")
    return join_dimension(made, above.select("_tree", "subroot"), subtree, above.count(), "inner").select(
        F.col("doc_id").cast(docs.schema["doc_id"].dataType).alias("doc_id"), "source",
        F.col("digest").alias("leaf"), "subroot", "root", "siblings", "steps", "folded")
