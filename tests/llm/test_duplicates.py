"""Near duplicates and benchmark leaks against all pairs compared in plain Python."""

from __future__ import annotations

import re

from idlespan.llm.decontamination import clean_documents, leaks
from idlespan.llm.jaccard_join import distinct_documents, near_duplicates
from tests.llm.conftest import prose


def shingle_set(text: str | None) -> set[tuple[str, ...]]:
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, min(len(words), 1)))}


def test_links_and_classes(documents, no_documents, texts):
    sets = {i: shingle_set(t) for i, t in texts.items()}
    linked = lambda a, b: bool(sets[a] and sets[b]) and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])
    found = {r.doc_id: r for r in near_duplicates(documents).collect()}
    assert sorted(found) == sorted(texts)
    for i in texts:
        partners = [j for j in texts if j != i and linked(i, j)]
        assert found[i].n_links == len(partners)
        assert found[i].class_id == min([i, *partners])
    kept = distinct_documents(documents)
    assert kept.columns == documents.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, r in found.items() if r.class_id == i}
    assert near_duplicates(no_documents).count() == 0


def test_pairs_whose_ids_have_equal_hash_sums(spark):
    """The hashes of 585 and 4014, cut to 40 bits and a sign, add up to the same number as those of 2346 and 3142."""
    rows = [(585, prose(7, 80)), (4014, prose(7, 80) + " end"), (2346, prose(8, 80)), (3142, prose(8, 80) + " end")]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {r.doc_id: r.class_id for r in found} == {585: 585, 4014: 585, 2346: 2346, 3142: 2346}


def test_leaked_items(spark, documents, no_documents, texts):
    items = {1: prose(2, 60)[20:200], 2: prose(99, 30), 3: "one two", 4: None, 5: (texts[12] or "")[9000:9150].upper(), 6: "", 7: "two, THREE",
             8: "one three", 9: "字字", 10: "字字字字字字", 11: "one"}
    benchmark = spark.createDataFrame(list(items.items()), "item_id bigint, text string")

    def runs(text: str | None, n: int) -> set[tuple[str, ...]]:
        words = re.findall(r"字|[^\W_字]+", (text or "").lower())
        return {tuple(words[i:i + n]) for i in range(len(words) - n + 1)}

    def leaked(text: str | None, item: str | None) -> bool:
        n = min(5, len(re.findall(r"字|[^\W_字]+", item or "")))
        return n > 0 and len(runs(text, n) & runs((item or "").lower(), n)) >= 0.8 * len(runs(item, n))

    wanted = {(d, i) for d, text in texts.items() for i, item in items.items() if leaked(text, item)}
    assert {(9, 1), (10, 1), (12, 5), (8, 3), (8, 7), (11, 9), (11, 10), (7, 11), (8, 11)} <= wanted and (8, 8) not in wanted
    assert {(r.doc_id, r.item_id) for r in leaks(documents, benchmark).collect()} == wanted
    clean = clean_documents(documents, benchmark)
    assert clean.columns == documents.columns
    assert {r.doc_id for r in clean.collect()} == set(texts) - {d for d, _ in wanted}
    assert leaks(no_documents, benchmark).count() == 0 and leaks(documents, benchmark.limit(0)).count() == 0
