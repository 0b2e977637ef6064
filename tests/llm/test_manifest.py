"""The Merkle manifest against trees hashed step by step in plain Python."""

from __future__ import annotations

import random
from collections import defaultdict
from hashlib import sha256

from idlespan.llm.merkle import Parents, fold, leaf_digest, verified_rows


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def climb(nodes: list[str], at: int, node: str) -> tuple[str, list[str]]:
    """The top that results from ``node`` in place ``at``, and the siblings met on the way."""
    siblings = []
    while len(nodes) > 1:
        first = at // 3 * 3
        run = nodes[first:first + 3]
        run[at - first] = ""
        siblings += [d for d in run if d]
        run[at - first] = node
        nodes = [digest(*nodes[i:i + 3]) for i in range(0, len(nodes), 3)]
        node, at = digest(*run), at // 3
    return node, siblings


def test_rows_fold_to_the_root(spark):
    """With nine nodes in a task, so that a small source takes several levels of tasks."""
    rng = random.Random(4)
    sources = [None, "", "a", "é", "Z"]
    rows = [(i, rng.choice(["a"] * 6 + sources), digest(str(i)), digest(str(i), "x" * (i % 2))) for i in range(150)]
    rng.shuffle(rows)
    found = {r.doc_id: r for r in verified_rows(
        spark.createDataFrame(rows, "doc_id bigint, source string, leaf string, received string").repartition(5), height=2).collect()}
    assert len(found) == len(rows)
    branches = defaultdict(list)
    for row in sorted(rows):
        branches[row[1]].append(row)
    names = sorted(branches, key=lambda s: (s is not None, (s or "").encode()))
    subroots = [climb([r[2] for r in branches[n]], 0, branches[n][0][2])[0] for n in names]
    root = climb(subroots, 0, subroots[0])[0]
    for number, name in enumerate(names):
        for at, (key, _, leaf, received) in enumerate(branches[name]):
            top, below = climb([r[2] for r in branches[name]], at, received)
            folded, above = climb(subroots, number, top)
            assert tuple(found[key]) == (key, leaf, subroots[number], root, digest(*below, *above), folded, folded == root)
            assert found[key].verified == (leaf == received)


def test_a_copied_state_resumes_before_its_child():
    nodes = [digest(str(i)) for i in range(8)]
    parents = Parents(nodes, 2)
    for i, node in enumerate(nodes):
        assert fold(node, parents.steps(i)) == parents.top
        assert fold(digest("other"), parents.steps(i)) == climb(nodes, i, digest("other"))[0]


def test_odd_documents(spark, documents, no_documents, texts):
    leaves = lambda docs: docs.select("doc_id", "source", leaf_digest("doc_id", "text").alias("leaf"), leaf_digest("doc_id", "text").alias("received"))
    rows = verified_rows(leaves(documents.unionByName(documents))).collect()  # every key twice
    assert len(rows) == 2 * len(texts) and all(r.verified for r in rows) and len({r.root for r in rows}) == 1
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    assert {r.doc_id: r.leaf for r in rows} == {i: digest(field(i), field(t)) for i, t in texts.items()}
    lone = verified_rows(leaves(documents.where("doc_id = 4"))).first()
    assert lone.root == lone.subroot == lone.leaf and lone.proof_sha256 == digest("")
    assert verified_rows(leaves(documents.selectExpr("CAST(NULL AS bigint) AS doc_id", "source", "text"))).count() == len(texts)
    assert verified_rows(leaves(no_documents)).count() == 0
