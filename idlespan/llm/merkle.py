"""A Merkle manifest of a dataset: one digest for all rows, and a proof for each.

Every row is a leaf, the SHA-256 of its fields. The leaves of each source, in key order, are hashed in runs of three
into parents until one is left, the source's subroot; the subroots form a tree of the same kind under
the root. A parent keeps a copy of its hash state from before each child. To check a row as it
was received, its digest is fed to the copy kept for its place, then the siblings to its right, and so on up to the root;
siblings to the left are never hashed again.

A task grows or checks a subtree over at most 2,187 neighbouring nodes, so a source with most of the rows is spread
over many tasks. Between tasks only digests move, never texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from idlespan.llm.common import Scratch
from idlespan.operators.ranks import saved_in_order, with_position

RUN = 3
#: Levels that a task grows at a time.
HEIGHT = 7

#: A step towards the root: the digests to the left and to the right of a node in its run.
_ABOVE = "above array<struct<left: array<string>, right: array<string>>>"
_ABOVE_TYPE = pa.list_(pa.struct([("left", pa.list_(pa.string())), ("right", pa.list_(pa.string()))]))


def leaf_digest(*fields: str | Column) -> Column:
    """SHA-256 of a row's fields, each written as ``-`` for NULL, else as UTF-8 byte count, ``:`` and value."""
    texts = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields]
    return F.sha2(F.concat(*[
        F.when(t.isNull(), F.lit("-")).otherwise(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t)) for t in texts]), 256)


class Parents:
    """The steps from each of some neighbouring nodes up to the node above them all.

    A step holds the parent's hash state from before the node, and the node's siblings to the left and right.
    """

    def __init__(self, nodes: list[str], height: int) -> None:
        self.levels = []
        for _ in range(height):
            level, above = [], []
            for at in range(0, len(nodes), RUN):
                run, state = nodes[at:at + RUN], sha256()
                for slot, node in enumerate(run):
                    level.append((state.copy(), run[:slot], run[slot + 1:]))
                    state.update(node.encode())
                above.append(state.hexdigest())
            self.levels.append(level)
            nodes = above
        self.top = nodes[0]

    def steps(self, node: int) -> list[tuple]:
        return [level[node // RUN ** up] for up, level in enumerate(self.levels)]


def fold(digest: str, steps: list[tuple]) -> str:
    """The root that results if ``digest`` stands where ``steps`` begin."""
    for before, _, right in steps:
        state = before.copy()
        state.update("".join([digest, *right]).encode())
        digest = state.hexdigest()
    return digest


def _levels(rows: int, height: int) -> int:
    """Levels to grow at a time, ``height`` at most, in a tree over ``rows`` nodes."""
    return next(h for h in range(height + 1) if h == height or RUN ** h >= rows)


def _grow(nodes: DataFrame, height: int, scratch: Scratch, name: str) -> list[DataFrame]:
    """Tables of nodes, from the given ones up to a single one for each branch.

    Columns are ``branch``, ``position``, ``rows`` (nodes of the branch at that level) and ``digest``.
    """
    def raised(table: pa.Table) -> pa.Table:
        table = table.sort_by("position")
        first = table.slice(0, 1).to_pylist()[0]
        top = Parents(table["digest"].to_pylist(), _levels(first["rows"], height)).top
        return pa.table({"branch": [first["branch"]], "position": pa.array([first["position"] // RUN ** height], pa.int64()),
                         "rows": pa.array([-(-first["rows"] // RUN ** height)], pa.int64()), "digest": [top]})

    levels = [nodes]
    while not levels[-1].where("rows > 1").isEmpty():
        groups = levels[-1].select("branch", "position", "rows", "digest").groupBy("branch", _subtree(height))
        levels.append(scratch.save(
            groups.applyInArrow(raised, "branch string, position bigint, rows bigint, digest string"), f"{name}-{len(levels)}"))
    return levels


def _subtree(height: int) -> Column:
    return F.floor(F.col("position") / RUN ** height).alias("subtree")


def _with_steps(nodes: DataFrame, tops: DataFrame, height: int, out, schema: str) -> DataFrame:
    """Apply ``out`` to the nodes of each subtree, their steps to the root, and the row of ``tops`` for the subtree.

    ``tops`` has ``branch``, ``position`` and ``above``, the steps from the subtree's own top to the root.
    """
    def run(table: pa.Table, top: pa.Table) -> pa.Table:
        table, top = table.sort_by("position"), top.to_pylist()[0]
        parents = Parents(table["digest"].to_pylist(), _levels(table["rows"][0].as_py(), height))
        above = [(sha256("".join(s["left"]).encode()), s["left"], s["right"]) for s in top["above"]]
        return out(table, [parents.steps(i) + above for i in range(len(table))], top)

    return (nodes.groupBy("branch", _subtree(height))
            .cogroup(tops.groupBy("branch", F.col("position").alias("subtree"))).applyInArrow(run, schema))


def _descend(nodes: DataFrame, tops: DataFrame, height: int) -> DataFrame:
    """The steps from each node to the root."""
    def out(table: pa.Table, steps: list[list[tuple]], top: dict) -> pa.Table:
        above = [[{"left": left, "right": right} for _, left, right in s] for s in steps]
        return pa.table({"branch": table["branch"], "position": table["position"], "above": pa.array(above, _ABOVE_TYPE),
                         "subroot": pa.array([top["subroot"]] * len(table), pa.string()), "root": [top["root"]] * len(table)})

    return _with_steps(nodes, tops, height, out, f"branch string, position bigint, {_ABOVE}, subroot string, root string")


def verified_rows(leaves: DataFrame, height: int = HEIGHT) -> DataFrame:
    """Build the manifest of ``leaves`` and check every row as received against its root.

    ``leaves`` has ``doc_id``, ``source``, ``leaf`` (the row's digest in the manifest) and ``received`` (its digest as found
    now). Returns ``doc_id, leaf, subroot, root, proof_sha256`` (of the siblings from the leaf to the root), ``folded_root``
    (what the received digest gives) and ``verified``. Rows without a source form a branch of their own, which comes first.
    Rows without a key come first in their branch; those that repeat a key are ordered by digest. No rows give none.
    A task holds ``3 ** height`` nodes.
    """
    scratch = Scratch(leaves.sparkSession, "merkle")
    # A NULL source sorts before all others, and can be joined on, as an empty branch name.
    branch = F.when(F.col("source").isNull(), F.lit("")).otherwise(F.concat(F.lit("="), F.col("source"))).alias("branch")
    found = scratch.save(leaves.select(branch, "doc_id", F.col("leaf").alias("digest"), "received"), "leaves")
    rows = with_position(saved_in_order(found, f"{scratch.folder}/ordered", ["doc_id", "digest", "received"], "branch"), "branch")
    levels = _grow(scratch.save(rows, "numbered"), height, scratch, "branch")

    subroots = levels[-1].select(F.col("branch").alias("name"), "digest")
    subroots = with_position(saved_in_order(subroots, f"{scratch.folder}/subroots", ["name"]))
    upper = _grow(subroots.withColumn("branch", F.lit("")), height, scratch, "trunk")
    tops = upper[-1].select("branch", "position", F.array().cast(_ABOVE.split(" ", 1)[1]).alias("above"),
                            F.lit(None).cast("string").alias("subroot"), F.col("digest").alias("root"))
    for nodes in reversed(upper[:-1]):
        tops = _descend(nodes, tops, height)
    tops = (subroots.join(tops.drop("branch", "subroot"), "position")
            .select(F.col("name").alias("branch"), F.lit(0).cast("bigint").alias("position"), "above", F.col("digest").alias("subroot"), "root"))
    for nodes in reversed(levels[1:-1]):
        tops = _descend(nodes, tops, height)

    def check(table: pa.Table, steps: list[list[tuple]], top: dict) -> pa.Table:
        proofs = [sha256("".join(d for _, left, right in s for d in left + right).encode()).hexdigest() for s in steps]
        folded = [fold(d, s) for d, s in zip(table["received"].to_pylist(), steps)]
        same = lambda value: pa.array([value] * len(table), pa.string())
        return pa.table({"doc_id": table["doc_id"], "leaf": table["digest"], "subroot": same(top["subroot"]), "root": same(top["root"]),
                         "proof_sha256": proofs, "folded_root": folded, "verified": [f == top["root"] for f in folded]})

    key = leaves.schema["doc_id"].dataType.simpleString()
    return _with_steps(levels[0], tops, height, check, f"doc_id {key}, leaf string, subroot string, root string, proof_sha256 string, "
                                               "folded_root string, verified boolean")
