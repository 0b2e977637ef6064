"""Mixing sources to target weights by pivotal dependent rounding, with Spark's own functions only.

A source of S words with a target of T words should appear T / S times. Each document gets the
whole part of that rate as copies, and its fraction as the probability of one more. Rounding
every document by itself would let a source drift from its target; here documents are paired, and
each pair moves its fractional words one way or the other, at random, until one of the two holds
none or all of its own. The total stays the same, and so does each document's expected number of
copies.

Pairing runs as a reduction tree: small groups of documents resolve all but one of their members
and hand that one up to the next level, so a source of any size is spread over many tasks.
Documents pair with others of their size, within a factor of two. That leaves each source one
open document of each size, and from the largest down these are taken or left so that the smaller
ones can still make up the difference: a source ends within about its smallest document of its target.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from idlespan.llm.common import Scratch

#: Number of white-space separated words; the white space is ASCII's.
WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5.0, 2.0, 1.0)
#: Most copies of a document, and so of a source's words.
MOST = 3
#: Documents that meet in one group of the reduction tree, on average.
GROUP = 64

#: Fractional words below this count as none.
_NONE = 1e-6

# One document x joins the group's open one (acc.open): of the words both hold, as much as fits
# moves from one to the other. `give` would fill the open document from x, `take` would fill x
# from it; choosing with odds take : give keeps each one's expectation.
_PAIR = f"""
aggregate(items,
  named_struct('open', CAST(NULL AS STRUCT<key: BIGINT, u: DOUBLE, size: DOUBLE, held: DOUBLE, row: STRING>),
               'done', CAST(array() AS ARRAY<STRUCT<row: STRING, extra: INT>>)),
  (acc, x) -> IF(acc.open IS NULL, named_struct('open', x, 'done', acc.done),
    transform(array(named_struct(
        'give', least(acc.open.size - acc.open.held, x.held),
        'take', least(acc.open.held, x.size - x.held))), m ->
      transform(array(IF(x.u * (m.give + m.take) < m.take, m.give, -m.take)), d ->
        transform(array(named_struct('a', acc.open.held + d, 'b', x.held - d)), h ->
          named_struct(
            'open', CASE
              WHEN h.a > {_NONE} AND h.a < acc.open.size - {_NONE}
                THEN named_struct('key', acc.open.key, 'u', acc.open.u, 'size', acc.open.size, 'held', h.a, 'row', acc.open.row)
              WHEN h.b > {_NONE} AND h.b < x.size - {_NONE}
                THEN named_struct('key', x.key, 'u', x.u, 'size', x.size, 'held', h.b, 'row', x.row)
              END,
            'done', concat(acc.done,
              IF(h.a > {_NONE} AND h.a < acc.open.size - {_NONE}, array(),
                 array(named_struct('row', acc.open.row, 'extra', CAST(h.a > {_NONE} AS INT)))),
              IF(h.b > {_NONE} AND h.b < x.size - {_NONE}, array(),
                 array(named_struct('row', x.row, 'extra', CAST(h.b > {_NONE} AS INT)))))
          ))[0])[0])[0]))
"""

# The open documents of a source, largest first: each is taken or left at random while the smaller ones
# can make up either, else as the words still due demand.
_LAST = f"""
aggregate(items,
  named_struct('due', aggregate(items, 0D, (t, x) -> t + x.held), 'rest', aggregate(items, 0D, (t, x) -> t + x.size),
               'done', CAST(array() AS ARRAY<STRUCT<row: STRING, extra: INT>>)),
  (acc, x) -> transform(array(CASE
      WHEN acc.due >= x.size - {_NONE} AND acc.due <= acc.rest - x.size + {_NONE} THEN x.u * x.size < x.held
      WHEN acc.due >= x.size - {_NONE} THEN true
      WHEN acc.due <= acc.rest - x.size + {_NONE} THEN false
      ELSE x.size - acc.due < acc.due - (acc.rest - x.size) END), take ->
    named_struct('due', acc.due - IF(take, x.size, 0D), 'rest', acc.rest - x.size,
                 'done', concat(acc.done, array(named_struct('row', x.row, 'extra', CAST(take AS INT))))))[0],
  acc -> acc.done)
"""


def word_count(text: Column) -> Column:
    """Words of a text; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame) -> DataFrame:
    """Words that each source should supply: columns ``source``, ``source_size``, ``target``.

    ``sizes`` has a row for each source with its ``source_size``. Sources in code-point order, NULL last,
    weigh 5, 2, 1 and so on again, and share the total of all words. No target exceeds three
    times its source's words; what is above is shared out again by weight among the others. That
    level is found in one pass: sources run full in ascending order of limit / weight.
    """
    named = Window.orderBy(F.col("source").isNull(), "source")
    filling = Window.orderBy("full_at", F.col("source").isNull(), "source")
    upto, rest = filling.rowsBetween(Window.unboundedPreceding, -1), filling.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(0))
    limit = F.col("source_size") * float(MOST)
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(upto), F.lit(0.0))) / F.sum("weight").over(rest)
    return (sizes
            .withColumn("weight", F.get(F.lit(list(WEIGHTS)), (F.row_number().over(named) - 1) % len(WEIGHTS)))
            .withColumn("limit", limit)
            .withColumn("full_at", F.col("limit") / F.col("weight"))
            .withColumn("level", level)
            # The level rises with each source that runs full below it and falls after the last of them.
            .withColumn("level", F.max("level").over(everything))
            .select("source", "source_size", F.least("limit", F.col("level") * F.col("weight")).alias("target")))


def _uniform(seed: int, *columns: Column) -> Column:
    """A number in [0, 1) that is the same on every run for the same values."""
    return F.pmod(F.xxhash64(F.lit(seed), *columns), F.lit(1 << 52)) / float(1 << 52)


def copies(items: DataFrame, scratch: Scratch, seed: int = 0) -> DataFrame:
    """How often the mix takes each document: ``items`` with ``source_size``, ``target`` and ``copies``.

    ``items`` has columns ``doc_id``, ``source`` and ``size``, one row for each document. Rows that repeat a
    (doc_id, source) pair are taken as one document of their joint size, so they are taken equally often. A
    document without words gets the whole part of its source's rate.
    """
    units = scratch.save(
        items.groupBy("doc_id", "source").agg(F.sum("size").cast("double").alias("size")), "units")
    sources = units.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("units"))
    sources = scratch.save(sources, "sources")
    targets = scratch.save(source_targets(sources.select("source", "source_size")), "targets")
    row = F.to_json(F.struct("doc_id", "source"))
    rated = (units.join(targets, units["source"].eqNullSafe(targets["source"])).drop(targets["source"])
             .withColumn("rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0))
             .withColumn("whole", F.floor("rate")))
    held = (F.col("rate") - F.col("whole")) * F.col("size")
    open_items = rated.where((held > _NONE) & (F.col("size") - held > _NONE)).select(
        "source", F.floor(F.log2("size")).alias("magnitude"), F.struct(
            F.xxhash64(F.lit(seed), "doc_id", "source").alias("key"), _uniform(seed + 1, F.col("doc_id"), F.col("source")).alias("u"),
            "size", held.alias("held"), row.alias("row")).alias("item"))
    most = sources.agg(F.max("units")).first()[0] or 0
    n_groups, level, extras = most, 0, []
    while True:
        n_groups = math.ceil(n_groups / GROUP)
        # A source takes as many groups as its share of the largest one's documents needs.
        group = F.pmod(F.xxhash64(F.lit(seed + level), "item.key"), F.lit(max(n_groups, 1)))
        folded = (open_items.groupBy("source", "magnitude", group.alias("group"))
                  .agg(F.array_sort(F.collect_list("item")).alias("items"))
                  .select("source", "magnitude", F.expr(_PAIR).alias("out")))
        folded = scratch.save(folded, f"level-{level}")
        extras.append(folded.select(F.inline("out.done")))
        open_items = folded.where("out.open IS NOT NULL").select("source", "magnitude", F.col("out.open").alias("item"))
        level += 1
        if n_groups <= 1:
            break
    last = (open_items.groupBy("source")
            .agg(F.reverse(F.array_sort(F.collect_list(F.struct("item.size", "item.u", "item.held", "item.row")))).alias("items")))
    extras.append(last.select(F.inline(F.expr(_LAST))))
    extra = extras[0]
    for more in extras[1:]:
        extra = extra.unionByName(more)
    taken = (rated.withColumn("row", row).join(extra, "row", "left")
             .select("doc_id", "source", "source_size", "target",
                     (F.col("whole") + F.coalesce("extra", F.lit(0))).cast("long").alias("copies")))
    taken = scratch.save(taken, "copies")
    same = items["doc_id"].eqNullSafe(taken["doc_id"]) & items["source"].eqNullSafe(taken["source"])
    return items.join(taken, same).drop(taken["doc_id"]).drop(taken["source"])


def mixed_sizes(docs: DataFrame) -> DataFrame:
    """Words that a mix of all sources takes from each document of ``docs``.

    Returns ``doc_id``, ``size`` (words), ``source_size``, ``target`` (words its source should supply) and
    ``taken`` (words taken, repeats counted), one row for each row of ``docs``.
    """
    scratch = Scratch(docs.sparkSession, "mix")
    sized = scratch.save(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "sized")
    return copies(sized, scratch).select(
        "doc_id", "size", F.col("source_size").cast("long").alias("source_size"), "target",
        (F.col("copies") * F.col("size")).alias("taken"))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, each as often as the mix takes it."""
    scratch = Scratch(docs.sparkSession, "mix")
    sized = scratch.save(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "sized")
    often = (copies(sized, scratch).groupBy("doc_id", "source").agg(F.first("copies").alias("copies"))
             .where("copies > 0").select(F.col("doc_id").alias("__id"), F.col("source").alias("__source"), "copies"))
    same = docs["doc_id"].eqNullSafe(F.col("__id")) & docs["source"].eqNullSafe(F.col("__source"))
    return (docs.join(often.withColumnRenamed("copies", "__copies"), same)
            .withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__copies").cast("int"))))
            .select(*[docs[c] for c in docs.columns]))
