"""Merkle tree over a table, to prove that a row, or a changed copy of it, belongs to a dataset.

Every row's digest is a leaf. The leaves of each group form a tree whose parents digest three
children, and the groups' roots form a tree of their own. A digest reads its children in order, so a
parent keeps a copy of its hash state before each child: to fold a changed child, that state goes on
with the replacement and the children to its right, and what lies to the left is never read again.

Trees are cut into blocks of ``3**levels`` leaves. One task folds a block to its top node, and the
few nodes above all blocks are folded the same way, so no task sees a whole group.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from surgeline.llm.ordering import numbered
from surgeline.llm.storage import stored

ARITY = 3
LEVELS = 8  # levels that one task folds at a time: blocks of 6,561 leaves
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
STEPS = "array<struct<left: string, right: string>>"


def height(leaves: int) -> int:
    """Levels above the leaves of a tree; a single leaf is its own root."""
    levels = 0
    while leaves > 1:
        leaves, levels = -(-leaves // ARITY), levels + 1
    return levels


class Subtree:
    """Levels of digests over a run of leaves, with the hash state before every child."""

    def __init__(self, digests: list[str], levels: int):
        self.levels, self.states, nodes = [], [], [d.encode() for d in digests]
        for _ in range(levels):
            states, parents = [], []
            for start in range(0, len(nodes), ARITY):
                state = hashlib.sha256()
                for child in nodes[start:start + ARITY]:
                    states.append(state.copy())
                    state.update(child)
                parents.append(state.hexdigest().encode())
            self.levels.append(nodes)
            self.states.append(states)
            nodes = parents
        self.top = nodes[0].decode()

    def fold(self, leaf: int, digest: str) -> str:
        """The top node if the leaf had this digest."""
        for nodes, states in zip(self.levels, self.states):
            state = states[leaf].copy()
            state.update(b"".join([digest.encode(), *nodes[leaf + 1:leaf - leaf % ARITY + ARITY]]))
            digest, leaf = state.hexdigest(), leaf // ARITY
        return digest

    def steps(self, leaf: int) -> list[dict[str, str]]:
        """Siblings left and right of the leaf, and of each node above it."""
        found = []
        for nodes in self.levels:
            start = leaf - leaf % ARITY
            found.append({"left": b"".join(nodes[start:leaf]).decode(), "right": b"".join(nodes[leaf + 1:start + ARITY]).decode()})
            leaf //= ARITY
        return found


def _subtree(block: pa.Table, levels: int) -> tuple[pa.Table, Subtree]:
    block = block.sort_by("position")
    return block, Subtree(block["digest"].to_pylist(), min(levels, height(block["size"][0].as_py())))


def _blocks(nodes: DataFrame, levels: int) -> GroupedData:
    return nodes.groupBy("tree", F.expr(f"position div {ARITY ** levels}"))


def _block_tops(nodes: DataFrame, levels: int) -> DataFrame:
    """The top node of every block, as the nodes of the next tree up: (tree, position, digest, size)."""
    def top(block: pa.Table) -> pa.Table:
        first = block.slice(0, 1).to_pylist()[0]
        leaves = ARITY ** levels
        return pa.table({"tree": [first["tree"]], "position": [first["position"] // leaves], "digest": [_subtree(block, levels)[1].top],
                         "size": [-(-first["size"] // leaves)]})

    blocks = _blocks(nodes.select("tree", "position", "digest", "size"), levels)
    return stored(blocks.applyInArrow(top, "tree string, position long, digest string, size long"), "block-tops")


def _climb(nodes: DataFrame, levels: int) -> DataFrame:
    """(tree, position, root, steps) of every node: the siblings met on its way to the root."""
    if (nodes.agg(F.max("size")).first()[0] or 0) <= 1:
        return nodes.select("tree", "position", F.col("digest").alias("root"), F.array().cast(STEPS).alias("steps"))

    def extend(nodes: pa.Table, above: pa.Table) -> pa.Table:
        nodes, subtree = _subtree(nodes, levels)
        top = above.to_pylist()[0]
        return pa.table([nodes["tree"], nodes["position"], pa.array([top["root"]] * len(nodes)),
                         pa.array([subtree.steps(k) + top["steps"] for k in range(len(nodes))],
                                  pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())])))],
                        names=["tree", "position", "root", "steps"])

    above = _climb(_block_tops(nodes, levels), levels)
    return stored(_blocks(nodes.select("tree", "position", "digest", "size"), levels)
                  .cogroup(above.groupBy("tree", "position")).applyInArrow(extend, f"tree string, position long, root string, steps {STEPS}"), "steps")


def _prove(levels: int, leaves: pa.Table, above: pa.Table) -> pa.Table:
    """Proof and folded root of every leaf of a block, given the way from its top node to the root."""
    leaves, subtree = _subtree(leaves, levels)
    top = above.to_pylist()[0]
    rest = "".join(step["left"] + step["right"] for step in top["steps"]).encode()
    states = [hashlib.sha256(step["left"].encode()) for step in top["steps"]]
    rights = [step["right"] for step in top["steps"]]
    proofs, roots = [], []
    for k, received in enumerate(leaves["received"].to_pylist()):
        siblings = "".join(step["left"] + step["right"] for step in subtree.steps(k)).encode()
        proofs.append(hashlib.sha256(siblings + rest).hexdigest())
        digest = subtree.fold(k, received)
        for before, right in zip(states, rights):
            state = before.copy()
            state.update((digest + right).encode())
            digest = state.hexdigest()
        roots.append(digest)
    return pa.table([leaves["id"], leaves["digest"], pa.array([top["subroot"]] * len(leaves)), pa.array([top["root"]] * len(leaves)),
                     pa.array(proofs), pa.array(roots)], names=["id", "leaf", "subroot", "root", "proof_sha256", "folded_root"])


def row_digest(columns: list[Column]) -> Column:
    """SHA-256 of the columns' values, each with its length in bytes before it; null is a dash."""
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(c.cast("string")), F.lit(":"), c.cast("string")), F.lit("-")) for c in columns)), 256)


def merkle_manifest(docs: DataFrame, received: dict[str, Column] | None = None, columns: tuple[str, ...] = COLUMNS,
                    id_col: str = "doc_id", group_col: str = "source", levels: int = LEVELS) -> DataFrame:
    """One row per row of ``docs``: its id, ``leaf``, ``subroot`` (root of its group), ``root``,
    ``proof_sha256`` (digest of the siblings on its way up), ``folded_root`` and ``verified``.

    ``received`` gives the values of some columns in the copy to verify. The row's leaf is computed
    anew from them and folded with the siblings of the manifest; the copy is ``verified`` if that
    gives ``root``. Leaves are ordered by id, nulls first, then by digest, so repeated rows and ids
    have places of their own. A null group is a group, and comes first. Other columns are ignored;
    an empty table has no rows and no root.
    """
    received = received or {}
    group = F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit(""))
    leaves = stored(docs.select(group.alias("tree"), F.col(id_col).alias("id"), row_digest([F.col(c) for c in columns]).alias("digest"),
                                row_digest([received.get(c, F.col(c)) for c in columns]).alias("received")), "leaves")
    leaves = stored(numbered(leaves, ["tree"], ["id", "digest"]).withColumnRenamed("group_rows", "size"), "placed-leaves")

    tops = _climb(_block_tops(leaves, levels), levels).withColumnRenamed("root", "subroot")
    groups = numbered(tops.where("position = 0").select(F.lit("").alias("all"), "tree", F.col("subroot").alias("digest")), ["all"], ["tree"])
    groups = stored(groups.select("all", F.col("tree").alias("group"), "position", "digest", F.col("group_rows").alias("size")), "groups")
    roots = _climb(groups.withColumnRenamed("all", "tree"), levels).select("position", "root", F.col("steps").alias("upper"))
    above = (tops.join(groups.select(F.col("group").alias("tree"), F.col("position").alias("place")), "tree")
             .join(roots.withColumnRenamed("position", "place"), "place")
             .select("tree", "position", "subroot", "root", F.concat("steps", "upper").alias("steps")))
    id_type = docs.schema[id_col].dataType.simpleString()
    proven = (_blocks(leaves.select("tree", "position", "id", "digest", "received", "size"), levels)
              .cogroup(above.groupBy("tree", "position"))
              .applyInArrow(lambda block, top: _prove(levels, block, top), f"id {id_type}, leaf string, subroot string, root string, proof_sha256 string, folded_root string"))
    return proven.withColumnRenamed("id", id_col).withColumn("verified", F.col("folded_root") == F.col("root"))
