"""Token files with frequency-ranked ids in a byte-aligned variable-length coding.

A file holds blocks of whole documents in ascending ``doc_id`` order. In each block the ids are
ranked by how often the block uses them, so that frequent ids become small numbers. A number
takes one to four bytes; its length is kept apart, in two bits of a control byte shared by four numbers.
Decoding looks each control byte up in a table that says which bytes the numbers fill, so numpy
decodes a block without a loop. Blocks are rows of Parquet files, written and committed by Spark:

============= ===================================================================
``range``     number of the key range, ascending across files
``block``     number of the block within its range
``doc_ids``   keys of the block's documents
``lengths``   number of ids of each document, its end id included
``ranked``    the block's distinct ids, most frequent first, 32-bit little-endian
``controls``  lengths of the coded numbers, two bits each, lowest first
``data``      the coded numbers, little-endian without leading zero bytes
============= ===================================================================
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from idlespan.llm.common import KeyRanges, Scratch
from idlespan.llm.tokenizing import text_encoder

#: A block is closed once it holds this many ids.
BLOCK_IDS = 1 << 21
END_ID = 0

BLOCKS = "range int, block int, doc_ids array<bigint>, lengths array<bigint>, ranked binary, controls binary, data binary"

#: For each control byte, which of the 4 x 4 bytes of its four numbers are stored.
_STORED = np.array([[b <= (control >> 2 * i & 3) for i in range(4) for b in range(4)] for control in range(256)])


def encode_numbers(numbers: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of unsigned 32-bit numbers."""
    numbers = np.ascontiguousarray(numbers, "<u4")
    extra = (numbers > 0xFF).astype(np.uint8) + (numbers > 0xFFFF) + (numbers > 0xFFFFFF)
    fours = np.zeros((-(-len(numbers) // 4), 4), np.uint8)
    fours.reshape(-1)[:len(numbers)] = extra
    controls = fours[:, 0] | fours[:, 1] << 2 | fours[:, 2] << 4 | fours[:, 3] << 6
    stored = np.arange(4) <= extra[:, None]
    return controls.tobytes(), numbers.view(np.uint8).reshape(-1, 4)[stored].tobytes()


def decode_numbers(controls: bytes, data: bytes, n: int) -> np.ndarray:
    """The ``n`` numbers coded by ``encode_numbers``."""
    stored = _STORED[np.frombuffer(controls, np.uint8)].reshape(-1, 4)[:n]
    out = np.zeros((n, 4), np.uint8)
    out[stored] = np.frombuffer(data, np.uint8)
    return out.view("<u4").reshape(-1)


def encode_block(ids: np.ndarray) -> tuple[bytes, bytes, bytes]:
    """The ranking of a block's ids, and its control and data bytes."""
    counts = np.bincount(ids)
    ranked = np.argsort(-counts, kind="stable")[:np.count_nonzero(counts)].astype("<u4")
    rank = np.zeros(len(counts), np.uint32)
    rank[ranked] = np.arange(len(ranked))
    return ranked.tobytes(), *encode_numbers(rank[ids])


def decode_block(ranked: bytes, controls: bytes, data: bytes, n: int) -> np.ndarray:
    return np.frombuffer(ranked, "<u4")[decode_numbers(controls, data, n)]


def token_ids(docs: DataFrame, tokenizer: str, end_id: int = END_ID, plain: bool = False) -> DataFrame:
    """``doc_id`` and ``ids`` of whole texts: 16- or 32-bit little-endian ids, ended by ``end_id``.

    NULL and empty texts have the end id alone. ``tokenizer`` is a file of the ``tokenizers`` library that each
    executor can read. With ``plain``, special tokens spelled out in a text are encoded as text.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer, plain)
        end = np.array([end_id], encoder.dtype).tobytes()
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                ids = [x + end for x in encoder(part["text"].to_pylist())]
                yield pa.record_batch([part["doc_id"], pa.array(ids, pa.binary())], ["doc_id", "ids"])

    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(encode, "doc_id bigint, ids binary")


def _blocks(width: int):
    """Packs rows of one range, in key order, into blocks."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, block, keys, ids, held = 0, 0, [], [], 0

        def close() -> pa.RecordBatch:
            flat = np.frombuffer(b"".join(ids), f"<u{width}")
            row = {"range": number, "block": block, "doc_ids": keys, "lengths": [len(x) // width for x in ids]}
            row |= dict(zip(("ranked", "controls", "data"), encode_block(flat)))
            return pa.RecordBatch.from_pylist([row], schema=schema)

        schema = pa.schema([
            ("range", pa.int32()), ("block", pa.int32()), ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())),
            ("ranked", pa.binary()), ("controls", pa.binary()), ("data", pa.binary())])
        for batch in batches:
            for this, key, payload in zip(*(batch[c].to_pylist() for c in ("range", "doc_id", "ids"))):
                if ids and (held >= BLOCK_IDS or this != number):
                    yield close()
                    block, keys, ids, held = (block + 1 if this == number else 0), [], [], 0
                number = this
                keys.append(key)
                ids.append(payload)
                held += len(payload) // width
        if ids:
            yield close()
    return pack


def write_token_files(docs: DataFrame, path: str, tokenizer: str) -> None:
    """Encode whole texts and write them to ``path`` in ascending ``doc_id`` order.

    Each task writes one range of ids, part files are in order too. Rows that repeat a ``doc_id`` keep
    their number and lie side by side, ordered by their ids; NULL keys come first.
    """
    ranges = KeyRanges(docs, "doc_id")
    width = text_encoder(tokenizer).dtype.itemsize
    (token_ids(docs, tokenizer)
     .withColumn("range", ranges.range_of(F.col("doc_id")))
     .repartitionById(len(ranges), F.col("range"))
     .sortWithinPartitions("range", "doc_id", "ids")
     .mapInArrow(_blocks(width), BLOCKS)
     .write.option("compression", "zstd").parquet(path))


def read_documents(blocks: DataFrame) -> DataFrame:
    """Documents of token files: ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32``.

    ``start`` counts the ids of all documents before, from running totals over blocks, then ranges.
    ``ids_crc32`` is the CRC-32 of the ids as little-endian unsigned 32-bit integers.
    """
    total = F.aggregate("lengths", F.lit(0).cast("long"), lambda t, n: t + n)
    totals = blocks.select("range", "block", total.alias("total"))
    before = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    ranges = (totals.groupBy("range").agg(F.sum("total").alias("total"))
              .select("range", F.coalesce(F.sum("total").over(before(Window.orderBy("range"))), F.lit(0)).alias("range_start")))
    in_range = F.sum("total").over(before(Window.partitionBy("range").orderBy("block")))
    starts = (totals.withColumn("in_range", F.coalesce(in_range, F.lit(0))).join(ranges, "range")
              .select("range", "block", (F.col("range_start") + F.col("in_range")).alias("first")))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in (r for i in range(batch.num_rows) for r in batch.slice(i, 1).to_pylist()):
                lengths = np.array(row["lengths"], np.int64)
                ends = np.cumsum(lengths)
                ids = decode_block(row["ranked"], row["controls"], row["data"], int(ends[-1])).astype("<u4")
                sums = [zlib.crc32(ids[b - n:b]) for n, b in zip(lengths, ends)]
                yield pa.record_batch(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(row["first"] + ends - lengths),
                     pa.array(lengths), pa.array(sums, pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32"])

    return blocks.join(starts, ["range", "block"]).mapInArrow(
        decode, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def tokenized_documents(docs: DataFrame, tokenizer: str | None = None, path: str | None = None) -> DataFrame:
    """Write ``docs`` as token files to ``path`` and describe each document as read back.

    ``path`` must not exist yet; it defaults to a new folder in the shared one. ``tokenizer`` defaults to ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    path = path or f"{Scratch(docs.sparkSession, 'tokens').folder}/files"
    write_token_files(docs, path, tokenizer)
    return read_documents(docs.sparkSession.read.schema(BLOCKS).parquet(path))
