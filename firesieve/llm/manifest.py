"""Merkle trees over a table: one tree per group, and one over the groups' roots.

Every row is a leaf.  A group's leaves stand in the order of a key column; every
two consecutive nodes become the hash of both, a last single one the hash of
itself, until one node, the group's subroot, remains.  The subroots, ordered by
group, form the tree of the root in the same way.  With its proof (the siblings
on its way to the root) a row can later be checked without the other rows.

No task sees a whole group.  A group is cut into blocks of 1,024 consecutive
nodes.  Going up, each block shrinks to one node, and those nodes are cut into
blocks again.  Going down, a block's nodes are cogrouped with the one outer node
that they became, which brings the rest of the way to the root.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from firesieve.llm.common import store
from firesieve.sources.tables import read_table

BLOCK_LEVELS = 10
PROOFS = "key long, leaf string, subroot string, root string, proof array<string>, folded_root string"


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_hash(values: Iterable[Column]) -> Column:
    """SHA-256 over the values as text, each behind its length in bytes; a null counts as ``-``."""
    parts = [F.when(v.isNull(), "-").otherwise(F.concat(F.octet_length(v.cast("string")), F.lit(":"), v.cast("string")))
             for v in values]
    return F.sha2(F.concat(*parts), 256)


def step_up(nodes: list[str]) -> list[str]:
    return [digest("".join(nodes[i:i + 2])) for i in range(0, len(nodes), 2)]


def levels_within(size: int) -> int:
    """Levels that a block takes: all of a block's in a tree of several blocks, else up to the one node left."""
    return BLOCK_LEVELS if size > 1 << BLOCK_LEVELS else (size - 1).bit_length()


def fold(leaf: str, proof: Iterable[str]) -> str:
    """The root that a leaf and its proof lead to.

    A step of a proof is the sibling behind ``L`` or ``R``, the side on which it
    stands, or empty where the node had no sibling.
    """
    for step in proof:
        side, sibling = step[:1], step[1:]
        leaf = digest(sibling + leaf if side == "L" else leaf + sibling)
    return leaf


def steps_within(nodes: list[str], levels: int) -> list[list[str]]:
    """For each node of a block, its steps up to the block's one node."""
    steps: list[list[str]] = [[] for _ in nodes]
    for level in range(levels):
        for i, path in enumerate(steps):
            other = i >> level ^ 1
            path.append("" if other >= len(nodes) else "RL"[other < i >> level] + nodes[other])
        nodes = step_up(nodes)
    return steps


def numbered(nodes: DataFrame, order: list[str]) -> DataFrame:
    """Add each node's position in its tree (from 0, by ``order``) and the tree's size.

    The rows are sorted over all tasks, written, and counted by task and tree;
    a position is then the task's first one plus the row's place in the task.
    """
    row = F.monotonically_increasing_id()
    sorted_rows = (nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                   .withColumn("part", F.shiftright(row, 33)).withColumn("place", row))
    kept = store(sorted_rows, "manifest-order")
    runs = kept.groupBy("tree", "part").agg(F.count("*").alias("n"), F.min("place").alias("first"))
    before = "sum(n) OVER (PARTITION BY tree ORDER BY part ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - n"
    runs = runs.select("tree", "part", (F.expr(before) - F.col("first")).alias("shift"),
                       F.expr("sum(n) OVER (PARTITION BY tree)").alias("size"))
    return kept.join(runs, ["tree", "part"]).withColumn("position", F.col("place") + F.col("shift")).drop(
        "part", "place", "shift")


def shrink_block(rows: pd.DataFrame) -> pd.DataFrame:
    """One block's nodes become one node of the next table."""
    nodes, size = rows.sort_values("position")["node"].tolist(), int(rows["size"].iloc[0])
    for _ in range(levels_within(size)):
        nodes = step_up(nodes)
    return pd.DataFrame({"tree": rows["tree"].iloc[:1], "position": rows["block"].iloc[:1],
                         "size": -(-size >> BLOCK_LEVELS), "node": nodes})


def in_blocks(nodes: DataFrame) -> DataFrame:
    return nodes.withColumn("block", F.shiftright("position", BLOCK_LEVELS))


def climb(leaves: DataFrame) -> list[DataFrame]:
    """The tables of nodes from the leaves up, each up to 1,024 times shorter; the last has one node per tree."""
    tables = [leaves]
    largest = leaves.agg(F.max("size")).first()[0] or 0
    while len(tables) == 1 or largest > 1:
        up = in_blocks(tables[-1]).select("tree", "block", "size", "position", "node").groupBy("tree", "block") \
            .applyInPandas(shrink_block, "tree string, position long, size long, node string")
        tables.append(store(up, "manifest-nodes"))
        largest = -(-largest >> BLOCK_LEVELS)
    return tables


def join_outer(inner: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
    """Give a block's nodes their own steps, then those of the outer node that the block became."""
    inner, above = inner.sort_values("position"), outer.iloc[0]
    nodes, beyond = inner["node"].tolist(), list(above["proof"])
    proofs = [own + beyond for own in steps_within(nodes, levels_within(int(inner["size"].iloc[0])))]
    return pd.DataFrame({
        "tree": inner["tree"], "position": inner["position"], "key": inner["key"], "leaf": inner["node"],
        "subroot": above["subroot"], "root": above["root"], "proof": proofs,
        "folded_root": [claim and fold(claim, proof) for claim, proof in zip(inner["claimed"], proofs)]})


def descend(tables: list[DataFrame], outer: DataFrame) -> DataFrame:
    """Take the proofs of the trees' last nodes down to the leaves, table by table."""
    for inner in reversed(tables[:-1]):
        if "claimed" not in inner.columns:
            inner = inner.withColumns({"key": F.lit(None).cast("long"), "claimed": F.lit(None).cast("string")})
        blocks = outer.select("tree", F.col("position").alias("block"), "subroot", "root", "proof")
        outer = in_blocks(inner).groupBy("tree", "block").cogroup(blocks.groupBy("tree", "block")).applyInPandas(
            join_outer, "tree string, position long, " + PROOFS)
    return outer


def merkle_proofs(rows: DataFrame) -> DataFrame:
    """Trees over ``rows`` with the columns ``tree`` (a text), ``key`` (long), ``node`` and ``claimed`` (hashes).

    Returns, per row, ``key``, ``leaf``, its tree's ``subroot``, the ``root``, the
    ``proof`` (see ``fold``) and ``folded_root``, the root that the claimed leaf
    leads to; a claim that differs from the leaf doesn't lead to the root.
    Leaves with equal keys stand in the order of their hashes, null keys come
    first, and an empty table has no rows.
    """
    # Identical rows can be many; the row number lets them be split between tasks.
    leaves = store(rows.withColumn("copy", F.monotonically_increasing_id()), "manifest-leaves")
    trees = climb(numbered(leaves, ["key", "node", "copy"]).drop("copy"))
    groups = numbered(trees[-1].select(F.lit("").alias("tree"), F.col("tree").alias("group"), "node"), ["group"])
    forest = climb(groups.drop("group"))
    root = forest[-1].select("tree", "position", F.lit("").alias("subroot"), F.col("node").alias("root"),
                             F.array().cast("array<string>").alias("proof"))
    outer = descend(forest, root).join(groups.select("position", "group"), "position").select(
        F.col("group").alias("tree"), F.lit(0).cast("long").alias("position"), F.col("leaf").alias("subroot"),
        "root", "proof")
    return descend(trees, outer).drop("tree", "position")


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seal ``documents`` by language, and check a copy in which some character counts were raised by one.

    ``verified`` tells whether the copy's row still leads to the root; the digest
    of a proof covers its siblings from the leaf to the root.
    """
    docs = read_table(spark, data_dir, "documents")
    raised = F.col("n_chars") + F.when(F.crc32(F.col("doc_id").cast("string")) % 7 == 0, 1).otherwise(0)
    sealed = merkle_proofs(docs.select(
        # Null comes before every language.
        F.coalesce(F.concat(F.lit("="), "lang"), F.lit("-")).alias("tree"), F.col("doc_id").cast("long").alias("key"),
        leaf_hash([F.col(c) for c in ("doc_id", "source", "lang", "n_chars", "text")]).alias("node"),
        leaf_hash([F.col("doc_id"), F.col("source"), F.col("lang"), raised, F.col("text")]).alias("claimed")))
    siblings = F.array_join(F.transform("proof", lambda step: F.substring(step, 2, 64)), "")
    return sealed.select(F.col("key").alias("doc_id"), "leaf", "subroot", "root",
                         F.sha2(siblings, 256).alias("proof_sha256"), "folded_root",
                         (F.col("folded_root") == F.col("root")).alias("verified"))
