"""Franchise activity files: CSV lines under a header that names ``SHOP_ID``, ``DATE`` and ``N_TRANS``.

The lines may come straight from CSV files (``read_activity_csv``) or from a table that
keeps each line's cells as text (``feed_lines``). Either way every cell is text, and
``classify_lines`` decides which lines can feed the activity log:

* usable: the shop id, stripped of surrounding white space, is ASCII digits (leading
  zeros allowed) and the date, stripped, is ``YYYY-MM-DD`` naming a real day, optionally
  followed by a space and a clock time that is dropped;
* ``header``: a header line repeated inside the data (shop id cell ``SHOP_ID`` in any case);
* ``bad_shop_id``: the shop id cell is missing or not ASCII digits (full-width digits and
  a letter O for a zero are rejected), or its value does not fit a ``bigint``;
* ``bad_date``: anything else.

The transaction count is never checked: ``1,234`` or ``n/a`` gives a NULL count on a
usable line.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from idlespan.functions.text import digits_to_long, iso_date, signed_digits_to_long, stripped
from idlespan.sources.csv_files import read_csv_by_header

# Header names of the franchise CSV files.
HEADER = ("SHOP_ID", "DATE", "N_TRANS")

HEADER_LINE = "header"
BAD_SHOP_ID = "bad_shop_id"
BAD_DATE = "bad_date"


def read_activity_csv(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """Read franchise CSV files, every cell as text, each file's columns by the names in its own header.

    Adds ``source_file``, the name of the file each line came from.
    """
    return read_csv_by_header(spark, path, HEADER)


def feed_lines(feed: DataFrame) -> DataFrame:
    """Lines kept as text in a table, under the CSV header names.

    Keeps ``source_file`` and ``line_no``, which identify a line.
    """
    return feed.select(
        "source_file",
        "line_no",
        F.col("shop_id_raw").alias("SHOP_ID"),
        F.col("date_raw").alias("DATE"),
        F.col("n_trans_raw").alias("N_TRANS"),
    )


def _line_ids(lines: DataFrame) -> list[str]:
    return [c for c in ("source_file", "line_no") if c in lines.columns]


def classify_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into ``shop_id``, ``trans_date``, ``n_trans`` and ``reason`` (NULL for a
    usable line), next to the columns that identify the line.

    The text cells are not kept: Spark matches column names without regard to case, so
    ``SHOP_ID`` and ``shop_id`` cannot sit side by side.
    """
    shop_id = digits_to_long("SHOP_ID")
    trans_date = iso_date("DATE")
    reason = (
        F.when(F.upper(stripped("SHOP_ID")) == F.lit("SHOP_ID"), F.lit(HEADER_LINE))
        .when(shop_id.isNull(), F.lit(BAD_SHOP_ID))
        .when(trans_date.isNull(), F.lit(BAD_DATE))
    )
    return lines.select(
        *_line_ids(lines),
        shop_id.alias("shop_id"),
        trans_date.alias("trans_date"),
        signed_digits_to_long("N_TRANS").alias("n_trans"),
        reason.alias("reason"),
    )


def typed_lines(lines: DataFrame) -> DataFrame:
    """The usable lines as ``source_file, line_no, shop_id, trans_date, n_trans``."""
    return (
        classify_lines(lines)
        .where(F.col("reason").isNull())
        .select(*_line_ids(lines), "shop_id", "trans_date", "n_trans")
    )


def rejected_lines(lines: DataFrame) -> DataFrame:
    """The lines that cannot feed the log, as ``source_file, line_no, reason``."""
    return (
        classify_lines(lines)
        .where(F.col("reason").isNotNull())
        .select(*_line_ids(lines), "reason")
    )
