"""Resolve "not modified" records of a web archive to the response they stand for.

A revisit record holds headers only: the server said that the page had not changed. It is
matched, as of its time, to the latest earlier full response of the same canonical URL. If
the validators agree, the stored response's headers are brought up to date with those
that such an answer may change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Headers that describe the stored body and stay as they were.
BODY_HEADERS = ["content-encoding", "content-length", "content-range", "content-type", "transfer-encoding"]
# Headers that belong to one connection only.
CONNECTION_HEADERS = ["connection", "keep-alive", "proxy-authenticate", "proxy-authorization", "te", "trailer", "upgrade"]


def canonical_url(url: Column) -> Column:
    """The URL without scheme, leading "www.", default port, fragment and slashes that end the path, host in lower case."""
    bare = F.regexp_replace(F.trim(url), r"(?i)^[a-z][a-z0-9+.-]*://(www\.)?|#.*$", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(bare, r"^[^/?]*", 0)), r":(80|443)$", "")
    return F.concat(host, F.regexp_replace(F.regexp_extract(bare, r"^[^/?]*(.*)$", 1), r"^([^?]*?)/+(?=\?|$)", "$1"))


def plain_headers(headers: Column) -> Column:
    """Headers with names in lower case; of names that then repeat, the last value counts."""
    entries = F.transform(F.map_entries(headers), lambda e: F.struct(F.lower(e["key"]).alias("key"), e["value"].alias("value")))
    names = F.array_distinct(F.transform(entries, lambda e: e["key"]))
    last = F.transform(names, lambda n: F.element_at(F.filter(entries, lambda e: e["key"] == n), -1)["value"])
    return F.coalesce(F.map_from_arrays(names, last), F.create_map().cast("map<string,string>"))


def merge_headers(stored: Column, answer: Column) -> Column:
    """The stored headers, with those replaced or added that a "not modified" answer may change."""
    fixed = BODY_HEADERS + CONNECTION_HEADERS
    update = F.map_filter(answer, lambda name, _: ~name.isin(fixed))
    kept = F.map_filter(stored, lambda name, _: ~F.map_contains_key(update, name))
    return F.map_concat(kept, update)


def resolve_revisits(records: DataFrame, bucket_seconds: int = 86_400) -> DataFrame:
    """Every revisit record with the response it repeats and the headers to replay.

    `records` has record_id, record_type ('response' or 'revisit'), url, fetched_at
    (timestamp) and headers (map of text). Returns (record_id, url, fetched_at, status,
    response_id, response_fetched_at, headers) per revisit, where status is
      resolved    the ETag agrees or, if the revisit has none, the Last-Modified date;
      unverified  the revisit names neither;
      changed     they disagree;
      unmatched   there is no earlier response, or the URL or the time is null.
    Changed and unmatched records keep their own headers. A response at the very time of
    the revisit is not earlier; of several responses at one time the largest record_id
    counts. Repeated rows give repeated results, and records of other types are ignored.

    A URL that is fetched very often is not gathered in one task: records meet within time
    buckets, and each bucket hands on only its latest response.
    """
    response = F.struct(
        F.col("fetched_at"), F.col("record_id"), F.map_entries("headers").alias("headers")
    )
    rows = (
        records.where(F.col("record_type").isin("response", "revisit"))
        .select("record_id", "record_type", "url", "fetched_at", plain_headers(F.col("headers")).alias("headers"))
        .withColumn("page", canonical_url(F.col("url")))
        .withColumn("micros", F.unix_micros("fetched_at"))
        .withColumn("bucket", F.floor(F.col("micros") / (bucket_seconds * 1_000_000)))
        .withColumn("response", F.when(F.col("record_type") == "response", response))
    )
    before = Window.partitionBy("page", "bucket").orderBy("micros").rangeBetween(Window.unboundedPreceding, -1)
    revisits = rows.withColumn("same_bucket", F.max("response").over(before)).where(F.col("record_type") == "revisit")

    buckets = rows.groupBy("page", "bucket").agg(F.max("response").alias("latest"))
    earlier = Window.partitionBy("page").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = buckets.select("page", "bucket", F.max("latest").over(earlier).alias("carried"))

    found = F.when(F.col("micros").isNotNull(), F.coalesce("same_bucket", "carried"))
    matched = revisits.join(carried, ["page", "bucket"], "left").withColumn("found", found)
    stored = F.map_from_entries("found.headers")
    tag, stored_tag = (F.regexp_replace(h["etag"], "^W/", "") for h in (F.col("headers"), stored))
    agrees = F.when(tag.isNotNull(), F.coalesce(tag == stored_tag, F.lit(False))).when(
        F.col("headers")["last-modified"].isNotNull(),
        F.coalesce(F.col("headers")["last-modified"] == stored["last-modified"], F.lit(False)),
    )
    status = (
        F.when(F.col("found").isNull(), "unmatched")
        .when(agrees.isNull(), "unverified")
        .when(agrees, "resolved")
        .otherwise("changed")
    )
    usable = F.col("status").isin("resolved", "unverified")
    return matched.withColumn("status", status).select(
        "record_id",
        "url",
        "fetched_at",
        "status",
        F.when(usable, F.col("found.record_id")).alias("response_id"),
        F.when(usable, F.col("found.fetched_at")).alias("response_fetched_at"),
        F.when(usable, merge_headers(stored, F.col("headers"))).otherwise(F.col("headers")).alias("headers"),
    )
