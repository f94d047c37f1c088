"""Fills in the crawl records that only say "not modified".

Such a record (status 304) has no body.  It takes the body of the latest
earlier full response for the same canonical URL, if the validators agree,
and that response's headers, updated by those a 304 response may change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# The header fields that a 304 response updates in the stored response.
UPDATED_BY_304 = ["cache-control", "content-location", "date", "etag", "expires", "vary"]
PERIOD_US = 86_400_000_000  # a URL's history is searched in periods of this length


def canonical_url(url: Column) -> Column:
    """Host in lower case without "www." or default port, path without a closing slash, no scheme, fragment or utm_ parameters."""
    bare = F.regexp_replace(F.trim(url), "(?i)^https?://(www\\.)?|#.*$", "")
    bare = F.regexp_replace(bare, "(?<=[?&])utm_[^=&]*=[^&]*(&|$)", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(bare, "^[^/?]*", 0)), ":(80|443)$", "")
    return F.concat(host, F.regexp_replace(F.regexp_replace(bare, "^[^/?]*", ""), "/?[?&]*$|/(?=\\?)", ""))


def latest_full_response(records: DataFrame) -> DataFrame:
    """(record_id, refers_to) for every 304 record with an earlier full response of its URL.

    Each URL's history is cut into periods.  A record looks within its own
    period first and else takes the last response of the earlier ones, so a
    URL with very many records is spread over many tasks.
    """
    events = records.select("record_id", F.col("captured_us").alias("at"), canonical_url(F.col("url")).alias("url"),
                            F.col("status").alias("status")).where("url is not null and at is not null")
    full = F.when(F.col("status") == 200, F.struct("at", "record_id"))
    events = events.select("*", F.floor(F.col("at") / PERIOD_US).alias("period"), full.alias("full"))
    within = Window.partitionBy("url", "period").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    before = Window.partitionBy("url").orderBy("period").rowsBetween(Window.unboundedPreceding, -1)
    earlier = (events.groupBy("url", "period").agg(F.max("full").alias("newest"))
               .select("url", "period", F.max("newest").over(before).alias("earlier")))
    return (events.withColumn("near", F.max("full").over(within)).where("status = 304")
            .join(earlier, ["url", "period"])
            .select("record_id", F.coalesce("near", "earlier")["record_id"].alias("refers_to"))
            .where("refers_to is not null"))


def validators_agree(revisit: Column, stored: Column) -> Column:
    """Entity tags decide where both have one (a weak tag equals its strong form), else the dates; without either, no."""
    tag = lambda headers: F.regexp_replace(F.get(F.map_values(F.map_filter(headers, lambda k, v: k == "etag")), 0), "^W/", "")
    date = lambda headers: F.get(F.map_values(F.map_filter(headers, lambda k, v: k == "last-modified")), 0)
    return F.coalesce(tag(revisit) == tag(stored), date(revisit) == date(stored), F.lit(False))


def resolve_revisits(records: DataFrame) -> DataFrame:
    """One row per 304 record: record_id, ``outcome``, ``refers_to``, ``headers`` and ``body``.

    ``records`` has record_id, url, captured_us (microseconds), status,
    headers (a map with lower-case names) and body.  ``outcome`` is
    "resolved", "changed" (the validators disagree; the body stays null) or
    "no_original".  A response counts as earlier only if its time is smaller;
    of responses at the same time the largest record_id is taken.  Records
    without URL or time find no original.  Record ids should be unique; rows
    that repeat one are read as one record.  Null headers are empty ones.
    """
    known = records.select("record_id", F.coalesce("headers", F.create_map().cast("map<string,string>")).alias("headers"),
                           "body", "status")
    asked = known.where("status = 304").select("record_id", F.col("headers").alias("sent")).dropDuplicates(["record_id"])
    found = latest_full_response(records).dropDuplicates(["record_id"])
    originals = (known.where("status = 200").select(F.col("record_id").alias("refers_to"), "headers", "body")
                 .join(found.select("refers_to"), "refers_to", "left_semi").dropDuplicates(["refers_to"]))
    agree = validators_agree(F.col("sent"), F.col("headers"))
    updates = F.map_filter("sent", lambda k, v: k.isin(UPDATED_BY_304))
    merged = F.map_concat(F.map_filter("headers", lambda k, v: ~F.array_contains(F.map_keys(updates), k)), updates)
    return (asked.join(found, "record_id", "left").join(originals, "refers_to", "left")
            .select("record_id",
                    F.when(F.col("refers_to").isNull(), "no_original").when(agree, "resolved").otherwise("changed").alias("outcome"),
                    "refers_to", F.when(agree, merged).alias("headers"), F.when(agree, F.col("body")).alias("body")))
