"""Resolving "not modified" captures of a web archive to the page they confirm.

A revisit says that a page has not changed since an earlier capture, without
storing it again. It is joined, as of its own time, to the latest earlier full
response of the same canonical URL. Where the validators agree, the stored
headers are brought up to date with those that a 304 answer may change.

A URL can hold a large share of all captures, so captures are dealt out by URL
and time together. Each part is resolved by itself, and what is carried into a
part is one response for each URL that began earlier.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadstar.llm.tables import stored

FIXED_HEADERS = ["connection", "content-encoding", "content-length", "content-range", "content-type", "keep-alive",
                 "proxy-authenticate", "te", "trailer", "transfer-encoding", "upgrade"]
"""Headers that describe the stored body or one connection; a 304 answer never changes them."""


def canonical_url(url: Column) -> Column:
    """Lower-case scheme and host, without fragment, default port or empty path."""
    plain = F.regexp_replace(F.trim(url), "#.*$", "")
    site = F.lower(F.regexp_extract(plain, r"^([A-Za-z][A-Za-z0-9+.-]*://[^/?]*)", 1))
    site = F.regexp_replace(site, r"^(http://.*):80$|^(https://.*):443$", "$1$2")
    rest = F.regexp_replace(plain, r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?]*", "")
    return F.concat(site, F.when(rest.startswith("/") | (site == ""), rest).otherwise(F.concat(F.lit("/"), rest)))


def _header(headers: Column, name: str) -> Column:
    return F.get(F.filter(headers, lambda h: h["name"] == name), F.lit(0))["value"]


def _etag(headers: Column) -> Column:
    """The entity tag, compared weakly."""
    return F.regexp_replace(_header(headers, "etag"), "^W/", "")


def merged_headers(old: Column, new: Column) -> Column:
    """Stored headers with those replaced that the revisit brings and may change."""
    fresh = F.filter(new, lambda h: ~h["name"].isin(FIXED_HEADERS))
    names = F.transform(fresh, lambda h: h["name"])
    return F.concat(F.filter(old, lambda h: ~F.array_contains(names, h["name"])), fresh)


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """One row per revisit (status 304): what it confirms, and its full headers.

    `captures` has `record_id`, `url`, `captured_at`, `status` and `headers`, an
    array of `name` and `value`. Returned are `record_id`, `response_id`,
    `outcome` and `headers`. The outcome is `resolved`; `unchecked` if the
    revisit has no validator; `changed` if its entity tag, or else its
    modification time, differs from the response's; or `no_response`. Only the
    first two have headers merged; others keep their own. Full responses
    have status 200; one captured at the same time as a revisit counts as
    earlier, and among equals the largest `record_id` wins. Captures without
    a URL or time resolve to nothing, and repeated rows give repeated results.
    """
    lower = F.transform(F.coalesce("headers", F.array().cast(captures.schema["headers"].dataType)),
                        lambda h: F.struct(F.lower(h["name"]).alias("name"), h["value"].alias("value")))
    rows = captures.where(F.col("status").isin(200, 304)).select(
        "record_id", canonical_url(F.col("url")).alias("key"), F.col("captured_at").alias("at"),
        (F.col("status") == 304).alias("revisit"), F.filter(lower, lambda h: h["name"].isNotNull()).alias("headers"))
    timed = F.col("key").isNotNull() & F.col("at").isNotNull()
    order = ["at", "revisit", "record_id"]
    dealt = stored(rows.where(timed).repartitionByRange("key", *order).withColumn("part", F.spark_partition_id()), "captures")

    response = F.when(~F.col("revisit"), F.struct("record_id", "headers"))
    here = Window.partitionBy("part", "key").orderBy(*order)
    within = dealt.withColumn("response", F.last(response, ignorenulls=True).over(here))
    last = dealt.where(~F.col("revisit")).groupBy("part", "key").agg(
        F.max_by(F.struct("record_id", "headers"), F.struct("at", "record_id")).alias("last"))
    begun = dealt.groupBy("part", "key").agg(F.count(F.lit(1)).alias("rows")).join(last, ["part", "key"], "left")
    earlier = Window.partitionBy("key").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carried = begun.select("part", "key", F.last("last", ignorenulls=True).over(earlier).alias("carried"))
    found = within.where("revisit").join(carried.where("carried is not null"), ["part", "key"], "left")
    found = found.select("record_id", "headers", F.coalesce("response", "carried").alias("response"))
    lost = rows.where(F.col("revisit") & ~timed).select("record_id", "headers", F.lit(None).cast(found.schema["response"].dataType).alias("response"))
    found = found.unionByName(lost)

    old, new = F.col("response.headers"), F.col("headers")
    tag, modified = _etag(new), _header(new, "last-modified")
    agrees = F.when(tag.isNotNull(), F.coalesce(tag == _etag(old), F.lit(False))).when(
        modified.isNotNull(), F.coalesce(modified == _header(old, "last-modified"), F.lit(False)))
    outcome = F.when(F.col("response").isNull(), "no_response").when(agrees, "resolved").when(~agrees, "changed").otherwise("unchecked")
    return found.withColumn("outcome", outcome).select(
        "record_id", F.col("response.record_id").alias("response_id"), "outcome",
        F.when(F.col("outcome").isin("resolved", "unchecked"), merged_headers(old, new)).otherwise(new).alias("headers"))
