"""Not-modified web captures resolved to the responses they confirm.

A crawler that asks for a page again may get "304 Not Modified": headers without a body. Such a revisit is
joined to the latest earlier full response with the same canonical URL. If the validators agree, the result is the stored
response with the headers that a 304 may update.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from idlespan.llm.common import KeyRanges

#: Headers that describe the stored body or one connection: a 304 doesn't update them.
KEPT_HEADERS = (
    "connection", "content-encoding", "content-length", "content-range", "content-type", "keep-alive", "proxy-authenticate",
    "proxy-authentication-info", "proxy-authorization", "te", "trailer", "transfer-encoding", "upgrade",
)


def canonical_url(url: Column) -> Column:
    """A URL with lower-case scheme and host, no default port or fragment, a path, and sorted parameters.

    NULL stays NULL; text that isn't a URL is only trimmed and loses its fragment.
    """
    bare = F.regexp_replace(F.trim(url), "#.*$", "")
    site = F.lower(F.regexp_extract(bare, r"^([A-Za-z][A-Za-z0-9+.-]*://[^/?]*)", 1))
    rest = F.substring(bare, F.length(site) + 1, F.length(bare))
    site = F.regexp_replace(F.regexp_replace(site, r"^(http://.*):80$", "$1"), r"^(https://.*):443$", "$1")
    path = F.regexp_extract(rest, r"^([^?]*)", 1)
    query = F.array_sort(F.split(F.regexp_extract(rest, r"\?(.*)$", 1), "&"))
    path = F.when((path == "") & (site != ""), "/").otherwise(path)
    return F.concat(site, path, F.when(rest.contains("?"), F.concat(F.lit("?"), F.array_join(query, "&"))).otherwise(""))


def plain_headers(headers: Column) -> Column:
    """Headers by lower-case name; values of names that differ only in case are joined by commas."""
    entries = F.filter(F.map_entries(headers), lambda e: e["value"].isNotNull())
    names = F.array_distinct(F.transform(entries, lambda e: F.lower(e["key"])))
    values = F.transform(names, lambda n: F.array_join(F.transform(F.filter(entries, lambda e: F.lower(e["key"]) == n), lambda e: e["value"]), ", "))
    return F.coalesce(F.map_from_arrays(names, values), F.create_map().cast("map<string,string>"))


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Every revisit in ``captures`` with the response that it confirms.

    ``captures`` has ``record_id``, ``url``, ``captured_at``, ``status`` (304 for a revisit, 200 for a full response; others are ignored) and
    ``headers`` (a map). Returns ``record_id``, ``url`` (canonical), ``captured_at``, ``response_id``, ``outcome`` and the merged ``headers``.

    ``outcome`` is ``resolved``, ``changed`` (an ETag, or without one a Last-Modified date, differs from the stored one) or
    ``no response``; only ``resolved`` rows have a ``response_id``, the others keep their own headers. A revisit
    without validators confirms what is stored. Captures without URL or time can't be placed: they resolve nothing and
    have no response. A response counts as earlier only if its time is; of several at one time the largest ``record_id`` counts.

    A URL may hold a large share of all captures, so its history is split into ranges of time: each range
    looks back within itself, and what it starts with comes from a scan over one row for each range.
    """
    placed = (captures.where(F.col("status").isin(200, 304))
              .select("record_id", canonical_url(F.col("url")).alias("url"), F.col("captured_at"), (F.col("status") == 304).alias("revisit"),
                      plain_headers(F.col("headers")).alias("headers"), F.unix_micros(F.col("captured_at").cast("timestamp")).alias("at")))
    ranges = KeyRanges(placed, "at")
    # Each row without URL or time is a page of its own.
    page = F.when(F.col("url").isNull() | F.col("at").isNull(), F.concat(F.lit("\0"), F.xxhash64("record_id", "captured_at").cast("string"))).otherwise(F.col("url"))
    stored = F.when(~F.col("revisit") & F.col("at").isNotNull(), F.struct("at", "record_id", "headers"))
    placed = placed.withColumn("page", page).withColumn("range", F.coalesce(ranges.range_of(F.col("at")), F.lit(0))).withColumn("stored", stored)
    latest = F.max_by("stored", F.when(F.col("stored").isNotNull(), F.struct("at", "record_id")))
    earlier = Window.partitionBy("page").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    carried = (placed.groupBy("page", "range").agg(latest.alias("latest"))
               .select("page", "range", F.last("latest", ignorenulls=True).over(earlier).alias("carried")))
    within = Window.partitionBy("page", "range").orderBy("at", F.desc("revisit"), "record_id").rowsBetween(Window.unboundedPreceding, -1)
    found = (placed.withColumn("near", F.last("stored", ignorenulls=True).over(within)).where("revisit")
             .join(carried, ["page", "range"]).withColumn("response", F.coalesce("near", "carried")))
    tag = lambda h: F.regexp_replace(h["etag"], "^W/", "")
    own, kept = F.col("headers"), F.col("response.headers")
    changed = F.when(own["etag"].isNotNull(), ~tag(own).eqNullSafe(tag(kept))).when(
        own["last-modified"].isNotNull(), ~own["last-modified"].eqNullSafe(kept["last-modified"])).otherwise(False)
    outcome = F.when(F.col("response").isNull(), "no response").when(changed, "changed").otherwise("resolved")
    news = F.map_filter(own, lambda k, v: ~k.isin(*KEPT_HEADERS))
    merged = F.map_concat(F.map_filter(kept, lambda k, v: ~F.map_contains_key(news, k)), news)
    resolved = F.col("outcome") == "resolved"
    return found.withColumn("outcome", outcome).select(
        "record_id", "url", "captured_at", F.when(resolved, F.col("response.record_id")).alias("response_id"), "outcome",
        F.when(resolved, merged).otherwise(own).alias("headers"))
