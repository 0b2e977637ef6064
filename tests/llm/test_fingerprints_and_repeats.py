"""Fingerprints and repeated passages against plain Python."""

from __future__ import annotations

import hashlib
import random
import struct

import numpy as np
import xxhash

from idlespan.llm.repeated_passages import LENGTH, without_repeats
from idlespan.llm.suffix_arrays import common_prefixes, packed, suffix_array
from idlespan.llm.winnowing import GRAM, WINDOW, edited_likeness, with_fingerprint
from tests.llm.conftest import prose


def test_edited_texts_and_likeness(documents, no_documents, texts):
    found = {r.doc_id: r for r in edited_likeness(documents).collect()}
    ids = sorted(texts)
    assert sorted(found) == ids
    for i, after in zip(ids, ids[1:] + ids[:1]):
        text, following = texts[i] or "", texts[after] or ""
        cut = len(text) // 4
        edited = text[:len(text) - cut] + following[:cut]
        assert found[i].n_chars == len(text)
        assert found[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
    assert found[1].fingerprint == found[2].fingerprint and found[1].near_next == 1.0
    assert found[2].near_next > 0.8 and found[12].near_next == 0.0
    assert 0.4 < found[12].near_edited < 0.8
    assert edited_likeness(no_documents).count() == 0


def test_shared_tokens_share_a_kept_gram(spark):
    shared = " ".join(f"w{i}" for i in range(GRAM + WINDOW - 1))
    rows = [(f"start {shared} x y z",), (f"other words before {shared} end",)]
    kept = [{m.hash for m in r.marks} for r in with_fingerprint(spark.createDataFrame(rows, "t string"), "t", "marks").collect()]
    assert kept[0] & kept[1]


def test_rightmost_of_equal_minima_is_kept(spark):
    row = with_fingerprint(spark.createDataFrame([("a " * 11,)], "t string"), "t", "marks").first()
    assert [m.position for m in row.marks] == list(range(WINDOW - 1, 11 - GRAM + 1))


def plain_winnowing(text: str) -> list[tuple[int, int]]:
    """Positions and hashes of the kept grams, one window after another."""
    turn = lambda x, by: (x << by | x >> 64 - by) & (1 << 64) - 1
    tokens = [xxhash.xxh64_intdigest(t.encode(), 42) for t in text.split()]
    tokens += [0] * (GRAM - len(tokens)) if tokens else []
    hashes = []
    for at in range(len(tokens) - GRAM + 1):
        value = 0
        for token in tokens[at:at + GRAM]:
            value = turn(value, 1) ^ token
        hashes.append(value)
    rank = lambda i: (xxhash.xxh64_intdigest(struct.pack("<Q", hashes[i]), 42) >> 33, -i)
    kept = [min(range(at, min(at + WINDOW, len(hashes))), key=rank) for at in range(max(len(hashes) - WINDOW + 1, min(len(hashes), 1)))]
    return [(i, hashes[i]) for i in dict.fromkeys(kept)]


def test_fingerprints_equal_plain_winnowing(spark):
    rng = random.Random(9)
    texts = [" ".join(rng.choice("abcdefgh") for _ in range(n)) for n in range(21) for _ in range(6)]
    rows = with_fingerprint(spark.createDataFrame([(t,) for t in texts], "t string"), "t", "marks").collect()
    for row in rows:
        assert [(m.position, m.hash % (1 << 64)) for m in row.marks] == plain_winnowing(row.t)


def test_suffix_array_is_sorted():
    rng = np.random.default_rng(3)
    for size in (1, 2, 30, 200):
        text = np.append(rng.integers(0, 4, size), 0).astype(np.uint16)
        keys = packed(text)
        order = suffix_array(text, keys, 300)
        until = lambda i: text[i:].tolist()[:text[i:].tolist().index(0) + 1]
        suffixes = [until(i) for i in order]
        assert sorted(order) == list(range(len(text))) and suffixes == sorted(suffixes)
        for i, n in enumerate(common_prefixes(text, keys, order, 9)[1:], 1):
            a, b = text[order[i - 1]:].tolist(), text[order[i]:].tolist()
            assert n == next((j for j, (x, y) in enumerate(zip(a, b)) if x != y or j == 9), min(len(a), len(b), 9))


def assert_repeats_removed(found, texts):
    """Compare with a search for every string among all strings before it."""
    seen: set[bytes] = set()
    for i in sorted(texts):
        data = (texts[i] or "").encode()
        gone = np.zeros(len(data), bool)
        for at in range(len(data) - LENGTH + 1):
            string = data[at:at + LENGTH]
            gone[at:at + LENGTH] |= string in seen
            seen.add(string)
        kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
        runs = int((np.diff(np.append(0, gone.astype(int))) == 1).sum())
        assert (found[i].n_bytes, found[i].n_removed, found[i].n_spans) == (len(data), gone.sum(), runs)
        assert bytes(found[i].kept) == kept and found[i].kept_sha256 == hashlib.sha256(kept).hexdigest()


def test_repeats_are_removed_byte_for_byte(documents, no_documents, texts):
    assert_repeats_removed({r.doc_id: r for r in without_repeats(documents).collect()}, texts)
    assert without_repeats(no_documents).count() == 0


def test_repeats_of_a_very_common_passage(spark):
    """All texts open with the same words, enough for the sample to find their anchor common; some hold all they say twice."""
    opening = prose(2, 60)[:95]
    texts = {i: (opening + prose(100 + i, 25)) * (2 if i % 50 == 0 else 1) for i in range(1000)}
    rows = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string").repartition(3)
    assert_repeats_removed({r.doc_id: r for r in without_repeats(rows).collect()}, texts)
