"""Document fingerprints by winnowing, with Spark's own functions only.

A text is read as tokens, runs of up to 16 characters without white space (a single character
in scripts written without spaces). Every run of ``gram`` tokens gets a rolling hash; of each
window of ``window`` consecutive grams the smallest hash is kept, the rightmost one on ties,
with its position. Two texts that share ``gram + window - 1`` consecutive tokens therefore
share a kept hash, and no gram shorter than ``gram`` tokens can match by itself.

Texts shorter than a gram count as one gram, those shorter than a window as one window. Texts
without tokens (NULL, empty, white space) have an empty fingerprint.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from idlespan.llm.common import KeyRanges

TOKEN = r"\p{IsIdeographic}|[^\s\p{IsIdeographic}]{1,16}"
GRAM = 4
WINDOW = 4

_POSITION_BITS = 31
_POSITION_MASK = (1 << _POSITION_BITS) - 1


def _rotate(value: Column, by: int) -> Column:
    return F.shiftleft(value, by).bitwiseOR(F.shiftrightunsigned(value, 64 - by))


def _rolled(by: int) -> Callable[[Column, Column], Column]:
    return lambda first, rest: _rotate(first, by).bitwiseXOR(rest)


def _later(values: Column, by: int) -> Column:
    """The array without its first ``by`` items."""
    return F.slice(values, F.lit(by + 1), F.greatest(F.size(values) - by, F.lit(0)))


def _spans(width: int) -> list[int]:
    """Steps by which a span of one grows to ``width``, at most doubling each time."""
    steps, have = [], 1
    while have < width:
        steps.append(min(have, width - have))
        have += steps[-1]
    return steps


def with_fingerprint(df: DataFrame, text: str, out: str, gram: int = GRAM, window: int = WINDOW) -> DataFrame:
    """Add ``out``: an array of (position, hash), one for each kept gram of column ``text``.

    ``gram`` must be a power of two.
    """
    if gram & (gram - 1):
        raise ValueError("gram must be a power of two")
    hashes, keys = f"__{out}_hashes", f"__{out}_keys"
    tokens = F.regexp_extract_all(F.coalesce(F.col(text), F.lit("")), F.lit(TOKEN), F.lit(0))
    df = df.withColumn(hashes, F.transform(tokens, lambda t: F.xxhash64(t)))
    # Pad short texts to one gram, so that each has at least one.
    padding = F.when(F.size(hashes) > 0, F.greatest(F.lit(gram) - F.size(hashes), F.lit(0))).otherwise(0)
    df = df.withColumn(hashes, F.concat(F.col(hashes), F.array_repeat(F.lit(0).cast("long"), padding)))
    # Cyclic polynomial: the hash of 2n tokens is that of the first n, rotated by n, xor the next n.
    have = 1
    while have < gram:
        df = df.withColumn(hashes, F.zip_with(
            F.slice(hashes, F.lit(1), F.greatest(F.size(hashes) - have, F.lit(0))), _later(F.col(hashes), have),
            _rolled(have)))
        have *= 2
    # Order grams by their hash's upper bits, then from right to left.
    df = df.withColumn(keys, F.transform(hashes, lambda h, i: F.shiftleft(
        F.shiftrightunsigned(F.xxhash64(h), 2 + _POSITION_BITS), _POSITION_BITS).bitwiseOR(F.lit(_POSITION_MASK) - i)))
    # Pad short texts to one window with keys that no gram exceeds.
    padding = F.when(F.size(keys) > 0, F.greatest(F.lit(window) - F.size(keys), F.lit(0))).otherwise(0)
    df = df.withColumn(keys, F.concat(F.col(keys), F.array_repeat(F.lit((1 << 63) - 1), padding)))
    for step in _spans(window):
        df = df.withColumn(keys, F.zip_with(
            F.slice(keys, F.lit(1), F.greatest(F.size(keys) - step, F.lit(0))), _later(F.col(keys), step), lambda a, b: F.least(a, b)))
    kept = F.transform(F.array_distinct(keys), lambda k: (F.lit(_POSITION_MASK) - k.bitwiseAND(_POSITION_MASK)).cast("int"))
    picked = F.transform(kept, lambda p: F.struct(p.alias("position"), F.get(F.col(hashes), p).alias("hash")))
    return df.withColumn(out, picked).drop(hashes, keys)


def likeness(a: Column, b: Column) -> Column:
    """Share of the distinct kept hashes of two fingerprints that both have; 1 if both are empty."""
    common = F.size(F.array_intersect(a["hash"], b["hash"]))
    total = F.size(F.array_union(a["hash"], b["hash"]))
    return F.when(total == 0, F.lit(1.0)).otherwise(common / total)


def _dealt_in_order(df: DataFrame, key: str) -> DataFrame:
    """Rows of ``df`` dealt into ranges of ``key``, ready to look ahead to the next row.

    Adds ``__range`` and ``__guest``. The first row of each range is also sent to the range before
    it, as a guest that closes that range (and the very first row to the last range), so no
    task sees more than its own range. Callers drop guests once they have looked ahead.
    """
    ranges = KeyRanges(df, key)
    n = len(ranges)
    own = F.struct(ranges.range_of(F.col(key)).alias("range"), F.lit(False).alias("guest"))
    before = F.struct(((ranges.range_of(F.col(key)) + n - 1) % n).alias("range"), F.lit(True).alias("guest"))
    opens = F.col(key).isin(ranges.starts)
    return (df.withColumn("__at", F.explode(F.when(opens, F.array(own, before)).otherwise(F.array(own))))
            .select("*", F.col("__at.range").alias("__range"), F.col("__at.guest").alias("__guest")).drop("__at")
            .repartitionById(n, F.col("__range")))


def edited_likeness(docs: DataFrame) -> DataFrame:
    """How a fingerprint reacts to an edit and to another text, for every document.

    The edit replaces the last quarter of a text's characters by the start of the next document's
    text (after the last document: the first). Returns ``doc_id``, ``n_chars``, the SHA-256 of the
    edited text, digests of both fingerprints, ``near_edited`` and ``near_next`` (likeness of the
    text's fingerprint to that of the edited and of the next text) and ``n_kept`` (grams kept).
    NULL texts count as empty; rows that repeat a ``doc_id`` follow each other by text.
    """
    order = ["__guest", "doc_id", "text"]
    in_order = Window.partitionBy("__range").orderBy(*order)
    rows = _dealt_in_order(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")), "doc_id")
    rows = rows.sortWithinPartitions("__range", *order)  # before the fingerprints make rows wider
    cut = F.floor(F.col("n_chars") / 4).cast("int")
    rows = with_fingerprint(rows, "text", "own")
    rows = (rows.withColumn("next_text", F.lead("text").over(in_order))
            .withColumn("next_own", F.lead("own").over(in_order))
            .where(~F.col("__guest"))
            .withColumn("n_chars", F.char_length("text").cast("long"))
            .withColumn("edited", F.concat(
                F.substring("text", F.lit(1), (F.col("n_chars") - cut).cast("int")),
                F.substring(F.coalesce("next_text", "text"), F.lit(1), cut))))
    rows = with_fingerprint(rows, "edited", "changed")
    digest = lambda marks: F.sha2(F.array_join(F.transform(marks, lambda m: F.hex(m["hash"])), ""), 256)
    return rows.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        digest(F.col("own")).alias("fingerprint"), digest(F.col("changed")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("changed")).alias("near_edited"),
        likeness(F.col("own"), F.coalesce("next_own", "own")).alias("near_next"),
        F.size("own").alias("n_kept"))
