"""Token files, their number coding, and counts from flat files."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest

from idlespan.llm.separators import document_counts
from idlespan.llm.token_files import decode_numbers, encode_numbers, tokenized_documents


@pytest.mark.parametrize("numbers", [[], [0], [255, 256, 65535, 65536, 2**24, 2**32 - 1, 7]])
def test_numbers_round_trip(numbers):
    controls, data = encode_numbers(np.array(numbers, np.uint32))
    assert decode_numbers(controls, data, len(numbers)).tolist() == numbers


def test_files_hold_what_the_tokenizer_says(documents, no_documents, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer, start = Tokenizer.from_file(path), 0
    found = {r.doc_id: r for r in tokenized_documents(documents, path).collect()}
    for i in sorted(texts):
        ids = [*tokenizer.encode(texts[i] or "", add_special_tokens=False).ids, 0]
        assert (found[i].start, found[i].n_tokens) == (start, len(ids))
        assert found[i].ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    assert tokenized_documents(no_documents, path).count() == 0


def test_documents_span_blocks(spark, tmp_path):
    files = {"a": [1, 2, 9, 9, 3, 4, 5, 6, 7, 8, 9], "b": [1] * 20, "c": [], "d": [9]}
    for name, ids in files.items():
        np.array(ids, "<u2").tofile(tmp_path / name)
    np.array([1, 9] * 5, "<u2").tofile(tmp_path / "_left by a task that failed")
    rows = document_counts(spark, str(tmp_path), separator=9, block_bytes=6).orderBy("file", "doc").collect()
    assert [tuple(r) for r in rows] == [
        ("a", 0, 0, 3, True), ("a", 1, 3, 1, True), ("a", 2, 4, 7, True), ("b", 0, 0, 20, False), ("d", 0, 0, 1, True)]
