"""Restoring web captures that only say "not modified".

A crawler stores a revisit record when a server answers that a page has not changed. The
page itself is the latest earlier full response for the same address. Captures are put in
order of address and time over all tasks, so an address with very many captures is spread
over several of them; the last response of each part is handed on to the next.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinerank.config import fresh_folder

#: Headers that a "not modified" answer may replace in the stored response.
PERMITTED = ["cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary"]


def canonical_url(url: str) -> Column:
    """An address without scheme, user, default port, fragment and final slash; the host in
    lower case, query parameters in order."""
    parts = lambda group: F.regexp_extract(
        F.trim(url), r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)(:[0-9]+)?([^?#]*)(?:\?([^#]*))?", group
    )
    port = F.when(parts(2).isin(":80", ":443"), "").otherwise(parts(2))
    query = F.array_join(F.array_sort(F.split(parts(4), "&")), "&")
    whole = F.concat(F.lower(parts(1)), port, F.regexp_replace(parts(3), "/+$", ""), F.lit("?"), query)
    return F.when(parts(1) != "", whole)


def plain_headers(headers: str) -> Column:
    """Headers with names in lower case; of names that differ only in case the last counts."""
    names = F.array_distinct(F.transform(F.map_keys(headers), lambda k: F.lower(k)))
    value = lambda name: F.element_at(F.filter(F.map_entries(headers), lambda e: F.lower(e["key"]) == name), -1)["value"]
    return F.map_from_arrays(names, F.transform(names, value))


def weak_etag(headers: Column) -> Column:
    """The etag without the mark of a weak one: a "not modified" answer compares them alike."""
    return F.regexp_replace(headers["etag"], r"^\s*W/", "")


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Resolve revisits of captures (capture_id, url, captured_at, kind, headers, payload).

    ``kind`` is "response" or "revisit"; other kinds are ignored. Returns one row per
    revisit: capture_id, url_key, outcome, response_id, headers and payload. The outcome
    is "resolved" if a validator (etag, else last-modified) of both records agrees,
    "changed" if it differs, "unchecked" if they share none, and "no response" if nothing
    was stored before, or the address or time is null. Only resolved rows have a payload
    and the response's headers, updated by those a "not modified" answer may change. Of
    captures at the same time the one with the larger id is later. Of several rows with one
    capture_id and kind only one counts.
    """
    spark = captures.sparkSession
    folder = fresh_folder(spark, "revisits")
    known = captures.where(F.col("kind").isin("response", "revisit"))
    headers = plain_headers("headers")
    known = known.select(
        *("capture_id", "captured_at", "kind"),
        canonical_url("url").alias("url_key"),
        weak_etag(headers).alias("etag"),
        headers["last-modified"].alias("modified"),
    ).dropDuplicates(["capture_id", "kind"])
    ordered = known.repartitionByRange("url_key", "captured_at", "capture_id")
    ordered.withColumn("part", F.spark_partition_id()).write.parquet(folder)
    ordered = spark.read.parquet(folder)
    when = F.struct("captured_at", "capture_id")
    stored = F.when(
        (F.col("kind") == "response") & F.col("captured_at").isNotNull(),
        F.struct(F.col("capture_id").alias("id"), "etag", "modified"),
    )
    # The last response up to each capture in its own part of the order, and in all parts before.
    here = Window.partitionBy("url_key", "part").orderBy("captured_at", "capture_id")
    ahead = Window.partitionBy("url_key").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    by_part = ordered.groupBy("url_key", "part").agg(F.max_by(stored, F.when(stored.isNotNull(), when)).alias("last"))
    earlier = by_part.select("url_key", "part", F.last("last", ignorenulls=True).over(ahead).alias("earlier"))
    near = F.last(stored, ignorenulls=True).over(here)
    revisits = ordered.withColumn("near", near).where(F.col("kind") == "revisit").join(earlier, ["url_key", "part"], "left")
    timed = F.col("url_key").isNotNull() & F.col("captured_at").isNotNull()
    found = revisits.withColumn("found", F.when(timed, F.coalesce("near", "earlier")))
    same = F.coalesce(F.col("etag") == F.col("found.etag"), F.col("modified") == F.col("found.modified"))
    outcome = F.when(F.col("found").isNull(), "no response").when(same, "resolved").when(~same, "changed").otherwise("unchecked")
    lost = known.where("kind = 'revisit' and url_key is null").select("capture_id", "url_key", F.lit("no response").alias("outcome"))
    checked = found.where("url_key is not null").select("capture_id", "url_key", outcome.alias("outcome"), F.col("found.id").alias("response_id"))
    checked = checked.unionByName(lost, allowMissingColumns=True)

    wanted = F.when(F.col("outcome") == "resolved", F.col("response_id"))
    pages = captures.where("kind = 'response'").select(
        F.col("capture_id").alias("_id"), plain_headers("headers").alias("_old"), "payload"
    ).dropDuplicates(["_id"])
    answers = captures.where("kind = 'revisit'").select("capture_id", plain_headers("headers").alias("_new")).dropDuplicates(["capture_id"])
    updates = F.map_filter("_new", lambda k, _: k.isin(PERMITTED))
    kept = F.map_filter("_old", lambda k, _: ~F.coalesce(F.map_contains_key(updates, k), F.lit(False)))
    merged = F.map_concat(kept, F.coalesce(updates, F.create_map().cast("map<string,string>")))
    joined = checked.join(answers, "capture_id").withColumn("_wanted", wanted).join(pages, F.col("_wanted") == F.col("_id"), "left")
    return joined.select("capture_id", "url_key", "outcome", "response_id", merged.alias("headers"), "payload")
