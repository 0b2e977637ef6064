"""Source mixing and not-modified captures."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from idlespan.llm.mixing import mixed_documents, mixed_sizes, source_targets
from idlespan.llm.revisits import canonical_url, resolve_revisits


def filled(sizes: dict, weights: dict) -> dict:
    """Targets by filling sources up one after another."""
    targets, left = {}, float(sum(sizes.values()))
    while True:
        open_ = [s for s in sizes if s not in targets]
        share = {s: left * weights[s] / sum(weights[o] for o in open_) for s in open_}
        full = [s for s in open_ if share[s] > 3 * sizes[s]]
        if not full:
            return targets | share
        for s in full:
            targets[s] = 3.0 * sizes[s]
            left -= targets[s]


def test_targets_stop_at_three_times_a_source(spark):
    sizes = {"Z": 10, "a": 1000, "b": 5, "é": 2000, None: 40}
    rows = source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long")).collect()
    wanted = filled(sizes, {"Z": 5, "a": 2, "b": 1, "é": 5, None: 2})
    assert {r.source: r.target for r in rows} == pytest.approx(wanted)


def test_mix_meets_its_targets(documents, no_documents, texts):
    rows = mixed_sizes(documents).collect()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, mixed_sizes(documents).collect()))
    taken: dict[float, list] = {}
    for r in rows:
        assert r["size"] == len(re.findall(r"[^\x20\x09-\x0D]+", texts[r.doc_id] or "")) and r.taken <= 3 * r["size"]
        taken.setdefault(r.target, []).append(r)
    for target, members in taken.items():
        assert abs(sum(r.taken for r in members) - target) <= max(r["size"] for r in members)
    mixed = mixed_documents(documents)
    assert mixed.columns == documents.columns
    assert sum(len((r.text or "").split()) for r in mixed.collect()) == pytest.approx(sum(r.taken for r in rows), abs=5)
    assert mixed_sizes(no_documents).count() == 0


def test_canonical_urls(spark):
    pairs = [("HTTP://Example.com:80/A?b=2&a=1#x", "http://example.com/A?a=1&b=2"), ("https://e.org", "https://e.org/"), (None, None), (" odd ", "odd")]
    rows = spark.createDataFrame(pairs, "url string, wanted string").select(canonical_url(F.col("url")), "wanted")
    assert all(r[0] == r[1] for r in rows.collect())


def test_revisits_take_the_latest_earlier_response(spark):
    # Captures made up for the test.
    rows = [
        (1, "http://e.org/a", 10, 200, {"ETag": '"x"', "Content-Length": "5", "Age": "1"}),
        (2, "http://E.org/a#t", 20, 304, {"etag": 'W/"x"', "Content-Length": "0", "AGE": "9"}),
        (3, "http://e.org/a", 30, 200, {"ETag": '"y"'}),
        (4, "http://e.org/a", 30, 304, {"etag": '"x"'}),
        (5, "http://e.org/a", 40, 304, {"etag": '"x"'}),
        (6, "http://e.org/a", 50, 304, None),
        (7, "http://e.org/b", 50, 304, {}),
        (8, None, 60, 304, {}), (9, "http://e.org/a", None, 304, {}), (10, "http://e.org/a", 70, 404, {}),
    ]
    captures = spark.createDataFrame(rows, "record_id long, url string, t long, status int, headers map<string,string>").selectExpr(
        "record_id", "url", "timestamp_seconds(t) captured_at", "status", "headers")
    found = {r.record_id: r for r in resolve_revisits(captures).collect()}
    assert {i: (r.outcome, r.response_id) for i, r in found.items()} == {
        2: ("resolved", 1), 4: ("resolved", 1), 5: ("changed", None), 6: ("resolved", 3), 7: ("no response", None),
        8: ("no response", None), 9: ("no response", None)}
    assert found[2].headers == {"etag": 'W/"x"', "content-length": "5", "age": "9"}
    assert resolve_revisits(captures.limit(0)).count() == 0
