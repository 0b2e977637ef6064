"""Document boundaries and token counts of flat token files without an index.

A file is nothing but ids of a fixed width, each document ended by a separator id. Blocks of the files are
searched side by side; a running scan over the blocks' last separators and counts then tells each block where its
first document began and how many came before, so documents may span any number of blocks.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from idlespan.llm.common import Scratch, shuffle_partitions

BLOCK_BYTES = 1 << 24


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a folder, for reading and writing from any executor."""
    local = re.sub(r"^file:/+", "/", uri)
    return (fs.LocalFileSystem(), local) if local.startswith("/") else fs.FileSystem.from_uri(uri)


def document_counts(spark: SparkSession, folder: str, separator: int, width: int = 2, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Documents of all files in ``folder``: ``file``, ``doc`` (from 0), ``start``, ``n_tokens``, ``closed``.

    ``start`` counts ids from the start of the file. ``n_tokens`` includes the separator; ids after a file's last separator
    are a document that is not ``closed``. Ids are unsigned, little-endian and ``width`` bytes wide; bytes at the
    end that don't fill an id are ignored. Empty files have no documents. Files whose names begin with ``_`` or ``.`` are unfinished
    and not read.
    """
    system, path = open_folder(folder)
    files = [(f.base_name, f.size // width) for f in system.get_file_info(fs.FileSelector(path))
             if f.is_file and f.base_name[0] not in "_."]
    step = block_bytes // width
    listed = spark.createDataFrame(files, "file string, ids bigint").where("ids > 0")
    blocks = (listed.withColumn("block", F.explode(F.sequence(F.lit(0), F.floor((F.col("ids") - 1) / step).cast("int"))))
              .repartition(shuffle_partitions(spark), "file", "block"))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        source, top = open_folder(folder)
        for batch in batches:
            for row in batch.to_pylist():
                first = row["block"] * step
                with source.open_input_file(f"{top}/{row['file']}") as f:
                    ids = np.frombuffer(f.read_at(min(step, row["ids"] - first) * width, first * width), f"<u{width}")
                ends = np.flatnonzero(ids == separator)
                open_end = first + len(ids) == row["ids"] and ids[-1] != separator
                if open_end:
                    ends = np.append(ends, len(ids) - 1)
                yield pa.RecordBatch.from_pylist([row | {"ends": ends + first, "open_end": bool(open_end)}], schema=schema)

    schema = pa.schema([("file", pa.string()), ("ids", pa.int64()), ("block", pa.int32()), ("ends", pa.list_(pa.int64())), ("open_end", pa.bool_())])
    found = Scratch(spark, "separators").save(
        blocks.mapInArrow(scan, "file string, ids bigint, block int, ends array<bigint>, open_end boolean"), "ends")
    # Only a block's last end and its number of ends take part in the running scan over a file's blocks.
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    totals = (found.select("file", "block", F.array_max("ends").alias("last"), F.size("ends").alias("n"))
              .select("file", "block", F.coalesce(F.max("last").over(before), F.lit(-1)).alias("carried"),
                      F.coalesce(F.sum("n").over(before), F.lit(0)).alias("docs")))
    return (found.join(totals, ["file", "block"])
            .select("*", F.posexplode("ends").alias("at", "end"))
            .withColumn("start", F.coalesce(F.get("ends", F.col("at") - 1), "carried") + 1)
            .select("file", (F.col("docs") + F.col("at")).alias("doc"), "start", (F.col("end") - F.col("start") + 1).alias("n_tokens"),
                    (~F.col("open_end") | (F.col("end") < F.col("ids") - 1)).alias("closed")))
