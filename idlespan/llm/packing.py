"""Packing documents into sequences of a fixed number of tokens, without padding.

Each task keeps a few windows open while documents pass by. A document goes whole into the window that it
fills best. If none has room for it, the fullest window is topped up with the document's first ids and emitted, so
every emitted window is full and only the documents at its end are cut. The windows still open when a task ends are merged:
their pieces are packed again, by fewer and fewer tasks, until one is left. What then remains is less than a
sequence; it is cut into sequences whose lengths are powers of two, which need no padding either.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idlespan.llm.common import Scratch
from idlespan.llm.token_files import token_ids
from idlespan.llm.tokenizing import text_encoder

SEQUENCE = 4096
OPEN_WINDOWS = 32
END_ID = 2
#: Tasks whose open windows one task merges.
MERGED = 32

PIECES = ("doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, "
          "offset bigint, task bigint")


@dataclass(frozen=True)
class Piece:
    """Consecutive ids of a document, from its id number ``start`` on."""

    doc_id: int | None
    start: int
    ids: np.ndarray
    doc_tokens: int

    def cut(self, at: int) -> tuple[Piece, Piece]:
        return replace(self, ids=self.ids[:at]), replace(self, start=self.start + at, ids=self.ids[at:])


@dataclass(eq=False)
class SequenceWindow:
    room: int
    pieces: list[Piece] = field(default_factory=list)

    def add(self, piece: Piece) -> Piece:
        """Take as much of ``piece`` as there is room for and return the rest."""
        taken, rest = piece.cut(self.room)
        self.room -= len(taken.ids)
        self.pieces.append(taken)
        return rest


def packed(pieces: Iterable[Piece], open_windows: list[SequenceWindow], size: int, most: int) -> Iterator[SequenceWindow]:
    """Full windows, as they fill up. Those not full at the end are left in ``open_windows``, ``most`` at most."""
    for piece in pieces:
        while len(piece.ids):
            fitting = [w for w in open_windows if w.room >= len(piece.ids)]
            if not fitting and len(open_windows) < most:
                open_windows.append(SequenceWindow(size))
                fitting = open_windows[-1:]
            window = min(fitting or open_windows, key=lambda w: w.room)
            piece = window.add(piece)
            if not window.room:
                open_windows.remove(window)
                yield window


def last_windows(pieces: Iterable[Piece], size: int) -> Iterator[SequenceWindow]:
    """The pieces in as many full windows as they fill, and the rest in windows of falling powers of two."""
    pieces = list(pieces)
    full, rest = divmod(sum(len(p.ids) for p in pieces), size)
    rooms = [size] * full + [1 << b for b in reversed(range(rest.bit_length())) if rest >> b & 1]
    windows = [SequenceWindow(room) for room in rooms]
    at = 0
    for piece in pieces:
        while len(piece.ids):
            piece = windows[at].add(piece)
            at += not windows[at].room
    return iter(windows)


def _pack(rows: DataFrame, width: int, level: int, last: bool, size: int, most: int) -> DataFrame:
    """Pack the rows of each task. Pieces of windows left open have no ``sequence_id``."""
    schema = pa.schema([(n, pa.binary() if n == "ids" else pa.int64()) for n in (
        "doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset", "task")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        number = (level << 26 | task) << 32  # the first sequence of this task

        def pieces() -> Iterator[Piece]:
            for batch in batches:
                for row in (r for at in range(0, batch.num_rows, 256) for r in batch.slice(at, 256).to_pylist()):
                    yield Piece(row["doc_id"], row["start"], np.frombuffer(row["ids"], f"<u{width}"), row["doc_tokens"])

        def written(window: SequenceWindow, sequence: int | None) -> Iterator[dict]:
            offset = 0
            for p in window.pieces:
                yield {"doc_id": p.doc_id, "start": p.start, "length": len(p.ids), "ids": p.ids.tobytes(),
                       "doc_tokens": p.doc_tokens, "sequence_id": sequence, "offset": offset, "task": task}
                offset += len(p.ids)

        left, out = [], []
        for window in packed(pieces(), left, size, most):
            out += written(window, number)
            number += 1
            if len(out) >= 1000:
                yield pa.RecordBatch.from_pylist(out, schema)
                out = []
        if last:
            for window in last_windows((p for w in left for p in w.pieces), size):
                out += written(window, number)
                number += 1
        else:
            out += [row for w in left for row in written(w, None)]
        yield pa.RecordBatch.from_pylist(out, schema)

    return rows.select("doc_id", "start", "ids", "doc_tokens").mapInArrow(run, PIECES)


def sequences(tokens: DataFrame, width: int, size: int = SEQUENCE, open_windows: int = OPEN_WINDOWS) -> DataFrame:
    """Pack documents into sequences of ``size`` ids.

    ``tokens`` has ``doc_id`` and ``ids``, little-endian ids of ``width`` bytes. Returns one row for each piece of a document:
    ``doc_id, start`` (its document's ids before it), ``length, ids, doc_tokens, sequence_id`` (unique, not consecutive)
    and ``offset`` in the sequence. Documents without ids have no piece; rows that repeat a ``doc_id`` are packed each on
    its own.
    """
    scratch = Scratch(tokens.sparkSession, "packing")
    rows = tokens.select("doc_id", F.lit(0).cast("bigint").alias("start"), "ids",
                         (F.octet_length("ids") / width).cast("bigint").alias("doc_tokens"))
    saved = scratch.save(_pack(rows, width, 0, False, size, open_windows), "level-0")
    done, level = saved.where("sequence_id IS NOT NULL"), 0
    tasks = MERGED ** 2
    while tasks > 1:
        left, level = saved.where("sequence_id IS NULL"), level + 1
        tasks = -(-((left.agg(F.max("task")).first()[0] or 0) + 1) // MERGED)
        merged = (left.withColumn("into", F.floor(F.col("task") / MERGED).cast("int"))
                  .repartitionById(tasks, F.col("into")).sortWithinPartitions("task", "doc_id", "start", "ids"))
        saved = scratch.save(_pack(merged, width, level, tasks == 1, size, open_windows), f"level-{level}")
        done = done.unionByName(saved.where("sequence_id IS NOT NULL"))
    return done.drop("task")


def packed_documents(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Tokenize whole texts, end each with id 2, and pack them into sequences of 4,096 ids.

    NULL and empty texts are an end id alone. ``tokenizer`` defaults to ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names.
    Returns the columns of ``sequences``, with ``ids_crc32``, the CRC-32 of a piece's ids as 32-bit integers, in place of ``ids``.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    width = text_encoder(tokenizer).dtype.itemsize

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [zlib.crc32(np.frombuffer(ids.as_py(), f"<u{width}").astype("<u4")) for ids in batch["ids"]]
            yield batch.drop_columns(["ids"]).append_column("ids_crc32", pa.array(found, pa.int64()))

    return sequences(token_ids(docs, tokenizer, END_ID), width).mapInArrow(
        sums, "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids_crc32 bigint")
