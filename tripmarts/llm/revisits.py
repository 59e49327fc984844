"""Resolve not-modified captures of a web archive to the response that they stand for.

A crawler that is told "not modified" stores a revisit record without a body.  The body is that of
the latest earlier full response for the same page, so each revisit is joined as of its time, by
canonical URL, and the pair counts only if the validators agree.  The revisit's newer headers then
update the stored ones, except those that describe the stored body.

A page's captures are cut into time slices.  Within a slice the latest response is found in order,
and across slices only each slice's last response is passed on, so a page that
has a third of all captures is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLICE_SECONDS = 24 * 3600

# Headers that describe the stored body or one connection; a not-modified answer may not replace them.
KEPT_HEADERS = (
    "connection", "content-encoding", "content-length", "content-location", "content-range", "content-type",
    "keep-alive", "proxy-authenticate", "proxy-connection", "te", "trailer", "transfer-encoding", "upgrade",
)
# Query parameters that only track where a visitor came from.
TRACKING = "utm_[a-z]+|fbclid|gclid"


def canonical_url(url: str | Column = "url") -> Column:
    """One spelling per page: no scheme, port 80 or 443, fragment, tracking parameters or closing slash.

    The host is lower-cased and remaining parameters are sorted.  NULL stays NULL.
    """
    bare = F.regexp_replace(F.regexp_replace(url, "#.*$", ""), "^[A-Za-z][A-Za-z0-9+.-]*://", "")
    host = F.regexp_replace(F.lower(F.regexp_extract(bare, "^[^/?]*", 0)), ":(80|443)$", "")
    path = F.regexp_replace(F.regexp_extract(bare, "^[^/?]*([^?]*)", 1), "/+$", "")
    query = F.split(F.regexp_extract(bare, "\\?(.*)$", 1), "&")
    kept = F.array_sort(F.filter(query, lambda q: (q != "") & ~q.rlike(f"^(?i)({TRACKING})(=|$)")))
    return F.concat(host, path, F.when(F.size(kept) > 0, F.concat(F.lit("?"), F.array_join(kept, "&"))).otherwise(""))


def _lower_keys(headers: str) -> Column:
    """Headers with lower-cased names; of names that differ in case only, the last counts."""
    entries = F.transform(F.map_entries(headers), lambda e: F.struct(F.lower(e["key"]).alias("key"), e["value"].alias("value")))
    last = F.filter(entries, lambda e, i: ~F.exists(F.slice(entries, i + 2, F.size(entries)), lambda x: x["key"] == e["key"]))
    return F.coalesce(F.map_from_entries(last), F.map_from_entries(F.array().cast("array<struct<key: string, value: string>>")))


def _validators_agree(response: str, revisit: str) -> Column:
    """Equal entity tags, compared weakly; without tags on both sides, equal modification dates.

    A revisit that carries no validator that the response has too can't contradict it.
    """
    def value(headers: str, name: str) -> Column:
        return F.try_element_at(headers, F.lit(name))

    def tag(headers: str) -> Column:
        return F.regexp_replace(value(headers, "etag"), "^W/", "")

    by_date = value(response, "last-modified") == value(revisit, "last-modified")
    return F.coalesce(tag(response) == tag(revisit), by_date, F.lit(True))


def resolve_not_modified(captures: DataFrame, slice_seconds: int = SLICE_SECONDS) -> DataFrame:
    """One row per not-modified capture (status 304), with the response that it stands for.

    ``captures`` needs ``record_id``, ``url``, ``captured_at`` (timestamp), ``status`` and ``headers``
    (a map).  A full response has status 200.  Returns ``record_id``, ``url``, ``captured_at``,
    ``response_id`` (whose body applies), ``response_at``, ``outcome`` and ``headers``.

    ``outcome`` is ``resolved``; ``changed`` if the latest earlier response has other validators;
    or ``no response`` if there is none, as for captures without URL or time.  Headers are merged only
    when resolved, else they are the revisit's own, with names in lower case.  Only strictly earlier responses count;
    responses without a time don't, and of several at the same time the largest ``record_id`` does.  Repeated rows are each resolved.
    """
    known = captures.where(F.col("status").isin(200, 304)).select(
        "record_id", "url", "captured_at", "status", _lower_keys("headers").alias("headers"), canonical_url().alias("page")
    )
    placed = F.col("page").isNotNull() & F.col("captured_at").isNotNull()
    slice_of = F.floor(F.unix_micros("captured_at") / (slice_seconds * 1_000_000))
    # Revisits without URL or time match nothing, and there may be very many: spread them.
    known = known.where(placed | (F.col("status") == 304)).withColumn(
        "part", F.when(placed, slice_of).otherwise(F.pmod(F.xxhash64("record_id"), F.lit(1 << 16)))
    )
    full = F.when(F.col("status") == 200, F.struct("captured_at", "record_id", "headers"))
    latest = F.max_by(full, F.struct("captured_at", "record_id"))

    ends = known.where("status = 200").groupBy("page", "part").agg(latest.alias("last"))
    slices = known.where(placed).select("page", "part").distinct().join(ends, ["page", "part"], "left")
    before = Window.partitionBy("page").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carried = slices.select("page", "part", F.last("last", ignorenulls=True).over(before).alias("carried"))

    # Times before this one, not rows, so that a response of the same moment doesn't count.
    moments = known.where("status = 200").groupBy("page", "part", "captured_at").agg(latest.alias("here"))
    revisits = known.where("status = 304")
    order = Window.partitionBy("page", "part").orderBy("captured_at", "revisit").rowsBetween(Window.unboundedPreceding, -1)
    timeline = moments.select(
        "page", "part", "captured_at", F.lit(1).alias("revisit"), "here",
        *[F.lit(None).cast(revisits.schema[c].dataType).alias(c) for c in ("record_id", "url", "headers")],
    ).unionByName(
        revisits.select("page", "part", "captured_at", F.lit(0).alias("revisit"), "record_id", "url", "headers"), True
    )
    found = timeline.withColumn("near", F.last("here", ignorenulls=True).over(order)).where("revisit = 0")
    joined = found.join(carried, (found.page == carried.page) & (found.part == carried.part), "left")
    usable = F.col("url").isNotNull() & F.col("captured_at").isNotNull()
    response = F.when(usable, F.coalesce("near", "carried"))
    paired = joined.select("record_id", "url", "captured_at", found.headers, response.alias("r")).withColumn("old", F.col("r.headers"))
    agrees = F.col("r").isNotNull() & _validators_agree("old", "headers")
    newer = F.map_filter("headers", lambda name, _: ~name.isin(*KEPT_HEADERS))
    merged = F.map_concat(F.map_filter("old", lambda name, _: ~F.map_contains_key(newer, name)), newer)
    return paired.select(
        "record_id",
        "url",
        "captured_at",
        F.when(agrees, F.col("r.record_id")).alias("response_id"),
        F.when(agrees, F.col("r.captured_at")).alias("response_at"),
        F.when(agrees, "resolved").when(F.col("r").isNotNull(), "changed").otherwise("no response").alias("outcome"),
        F.when(agrees, merged).otherwise(F.col("headers")).alias("headers"),
    )
