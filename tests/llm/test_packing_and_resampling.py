"""Packed sequences put together again, and the draw against plain Python."""

from __future__ import annotations

import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
from tokenizers import Tokenizer

from idlespan.llm.packing import packed_documents, sequences
from idlespan.llm.resampling import WordBuckets, batch_features, resampled
from idlespan.llm.tokenizing import TextEncoder


def assert_packed(pieces, ids: dict, size: int) -> None:
    """Pieces lie gapless in full sequences and give back every document's ids."""
    windows, documents = defaultdict(list), defaultdict(list)
    for p in pieces:
        windows[p.sequence_id].append(p)
        documents[p.doc_id].append(p)
    for window in windows.values():
        at = 0
        for p in sorted(window, key=lambda p: p.offset):
            assert p.offset == at and p.length > 0
            at += p.length
        assert at == size or at < size and at & (at - 1) == 0
    assert sum(sum(p.length for p in w) < size for w in windows.values()) < size.bit_length()
    assert set(documents) == set(ids)
    for key, own in documents.items():
        own.sort(key=lambda p: p.start)
        assert b"".join(bytes(p.ids) for p in own) == ids[key].tobytes()
        assert [p.start for p in own] == np.cumsum([0, *(p.length for p in own)])[:-1].tolist()
        assert {p.doc_tokens for p in own} == {len(ids[key])}


def test_sequences_hold_every_id_once(spark):
    rng = random.Random(8)
    ids = {i: np.arange(rng.choice([1, 3, 20, 63, 64, 65, 400]), dtype="<u2") + i for i in range(400)}
    rows = spark.createDataFrame([(i, bytearray(x.tobytes())) for i, x in ids.items()], "doc_id bigint, ids binary")
    for tasks in (1, 40):  # 40 tasks' open windows are merged twice
        assert_packed(sequences(rows.repartition(tasks), 2, size=64, open_windows=3).collect(), ids, 64)


def test_documents_are_cut_only_where_none_fits(spark):
    rows = spark.createDataFrame([(i, bytearray(2 * n)) for i, n in enumerate([40, 30, 24, 34])], "doc_id bigint, ids binary").coalesce(1)
    pieces = sequences(rows, 2, size=64, open_windows=2).collect()
    assert sorted((p.doc_id, p.length) for p in pieces) == [(0, 40), (1, 30), (2, 24), (3, 34)]


def test_packed_documents(documents, no_documents, texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    found = defaultdict(list)
    for p in packed_documents(documents).collect():
        found[p.doc_id].append(p)
    assert set(found) == set(texts)
    for i, text in texts.items():
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        assert sum(p.length for p in found[i]) == len(ids)
        assert all(p.ids_crc32 == zlib.crc32(ids[p.start:p.start + p.length].tobytes()) for p in found[i])
    assert packed_documents(no_documents).count() == 0


def test_pieces_give_the_tokenizers_ids():
    """Rare characters, which Python and the tokenizers cut or lower-case differently, included."""
    rng = random.Random(6)
    letters = lambda: chr(rng.choice([rng.randrange(1, 0x250), rng.randrange(0x370, 0x3000), 32, 32, 10, 65, 97, 0x3A3]))
    odd = ["".join(letters() for _ in range(50)) for _ in range(1500)] + ["ΑΣ ΣΑ", "½² x\x1c !\x1c!", "é 'LL <|endoftext|>"]
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        encoder = TextEncoder(os.path.join(os.environ["TOKENIZER_DIR"], name))
        expected = [np.array(encoder.tokenizer.encode(t, add_special_tokens=False).ids, "<u2").tobytes() for t in odd]
        assert encoder(odd) == expected


def words_of(text: str | None) -> list[str]:
    return re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def test_word_runs_stay_in_their_text(texts):
    cases = [t or "" for t in texts.values()]
    for longest in (1, 3):
        found, starts, n_words = batch_features([t.encode() for t in cases], WordBuckets(1000), longest)
        for i, text in enumerate(cases):
            words = words_of(text)
            runs = [" ".join(words[a:a + n]) for n in range(1, longest + 1) for a in range(len(words) - n + 1)]
            assert found[starts[i]:starts[i + 1]].tolist() == [zlib.crc32(r.encode()) % 1000 for r in runs]
            assert n_words[i] == len(words)


def test_draw_equals_plain_python(spark, documents, no_documents, texts):
    target = spark.createDataFrame([(texts[9],), (None,), ("one two",)], "text string")
    bucket = lambda w: zlib.crc32(w.encode()) % 10_000
    features = {i: [bucket(w) for w in words_of(t)] for i, t in texts.items()}
    s = Counter(b for f in features.values() for b in f)
    t = Counter(bucket(w) for text in (texts[9], "one two") for w in words_of(text))
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10_000) / ((s[b] + 1) * (t.total() + 10_000))))
    wanted = {}
    for i, f in features.items():
        h = int(sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, f))
        wanted[i] = [len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None]
    order = sorted((i for i in wanted if wanted[i][0] >= 20), key=lambda i: (-wanted[i][2], i))
    for rank, i in enumerate(order[:len(order) // 2], 1):
        wanted[i][3] = rank
    assert {r.doc_id: list(r)[1:] for r in resampled(documents, target, percent=50).collect()} == wanted
    assert resampled(no_documents, target).count() == 0
    assert all(r.rank is None for r in resampled(documents, target.limit(0), percent=0).collect())
    twice = [r.rank for r in resampled(documents.unionByName(documents), target, percent=100).collect()]
    assert sorted(r for r in twice if r) == list(range(1, 2 * len(order) + 1))
