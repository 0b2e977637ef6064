"""CSV files read by the names in their own headers.

Spark gives a folder of CSV files one list of columns and takes each file's cells by position, so a file with its columns in
another order, or with more of them, would be read wrongly without a word. Here the first line of every file
is found first; files with the same layout are then read together, and the wanted columns are picked by name.
"""

from __future__ import annotations

import csv
import re
from collections.abc import Iterable, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def with_file(lines: DataFrame) -> DataFrame:
    """Lines of text files, read at once or as a stream: ``value``, ``path`` and ``block_start``, where the part of the file begins
    with which a line was read."""
    return lines.select("value", F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("block_start"))


def first_lines(lines: DataFrame) -> DataFrame:
    """``path, header``: the first line with content of each file of ``with_file``.

    Every task keeps one line for each file it reads, so next to nothing moves.
    """
    return (
        lines.where((F.col("block_start") == 0) & (F.trim("value") != ""))
        .withColumn("_at", F.monotonically_increasing_id())
        .groupBy("path").agg(F.min_by("value", "_at").alias("header"))
    )


def column_names(header: str) -> tuple[str, ...]:
    """The names in a header line: upper case, without surrounding white space or a byte order mark."""
    return tuple(name.strip().upper() for name in next(csv.reader([header.lstrip("\ufeff")])))


def file_name(path: str) -> str:
    """The name of a file from the URL-encoded path that Spark reports for its lines."""
    return unquote(path.rsplit("/", 1)[-1])


def _literal(path: str) -> str:
    """The path that Spark reports for a line, URL-encoded, as a path to read, in which no character stands for others."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", unquote(path))


def read_csv_files(spark: SparkSession, headers: Iterable[tuple[str, str]], columns: Sequence[str]) -> DataFrame:
    """The cells of ``columns`` in the files named in ``headers``, each given with its first line; see ``read_csv_by_header``."""
    wanted = [c.upper() for c in columns]
    layouts: dict[tuple[str, ...], list[str]] = {}
    for path, header in headers:
        layouts.setdefault(column_names(header), []).append(path)
    # URL-encoded like the path; a plus sign stands for itself there.
    name = F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B")))
    out = spark.createDataFrame([], T.StructType([T.StructField(c, T.StringType()) for c in [*columns, "source_file"]]))
    for names, files in sorted(layouts.items()):
        schema = T.StructType([T.StructField(f"c{i}", T.StringType()) for i in range(len(names))])
        cells = (spark.read.schema(schema).option("header", True).option("escape", '"').option("mode", "PERMISSIVE")
                 .csv([_literal(f) for f in sorted(files)]))
        out = out.unionByName(cells.select(
            *[(F.col(f"c{names.index(w)}") if w in names else F.lit(None).cast("string")).alias(c) for c, w in zip(columns, wanted)],
            name.alias("source_file")))
    return out


def read_csv_by_header(spark: SparkSession, paths: str | Sequence[str], columns: Sequence[str]) -> DataFrame:
    """The cells of ``columns`` in all CSV files of ``paths``, as text, with ``source_file``, the name of each line's file.

    Names match without regard to case and surrounding white space; of two equal ones the first counts. A column that a file's header
    doesn't name is NULL in its lines, and columns beyond the wanted ones are not parsed. A cell with quotes has
    them doubled; a header may not run over several lines. Files without lines add nothing. The driver learns each
    file's path and layout, as it does for every scan, and none of its data.
    """
    return read_csv_files(spark, first_lines(with_file(spark.read.text(paths))).collect(), columns)
