"""Not-modified captures of a web crawl, resolved to the full response that they confirm.

A crawler that asks "changed since?" and hears "not modified" stores a revisit record without a
payload. Its content is that of the latest earlier full response of the same canonical URL, if the
validators (ETag, or else Last-Modified) agree.

``captures`` has record_id, url, captured_at (timestamp), kind (``response`` or ``revisit``),
headers (map of strings) and payload; more columns are ignored. Revisits with NULL in url or captured_at
can't be placed in time and stay unresolved, and such responses confirm nothing, nor do those without a
record_id. Of responses at the same time, the one with the greatest record_id counts as the latest. Of rows
with the same record_id, one counts; revisits without one are kept each. Header names don't depend on case.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Headers that describe the stored payload or a single connection; a not-modified answer never changes them.
FIXED_HEADERS = ("content-length", "content-encoding", "content-type", "content-range", "connection", "keep-alive",
                 "proxy-authenticate", "proxy-authorization", "proxy-connection", "te", "trailer", "transfer-encoding", "upgrade")
#: Captures of one URL are looked through in stretches of this many seconds, so that none has to fit one task.
STRETCH_SECONDS = 86_400


def canonical_url(url: Column) -> Column:
    """Lower-case scheme and host, no default port, no fragment, no empty query, and at least the path ``/``."""
    bare = F.regexp_replace(F.trim(url), r"#.*$", "")
    host = F.lower(F.regexp_extract(bare, r"^([A-Za-z][A-Za-z0-9+.-]*://[^/?]*)", 1))
    rest = F.regexp_replace(F.substring(bare, F.length(host) + 1, F.length(bare)), r"\?$", "")
    host = F.regexp_replace(F.regexp_replace(host, r"^(http://.*):80$", "$1"), r"^(https://.*):443$", "$1")
    return F.concat(host, F.when(rest.startswith("/") | (host == ""), rest).otherwise(F.concat(F.lit("/"), rest)))


def _lower_names(headers: Column) -> Column:
    """The headers by lower-case name; of repeated names, the last."""
    names = F.transform(F.map_keys(headers), lambda n: F.lower(F.trim(n)))
    pairs = F.arrays_zip(names.alias("name"), F.map_values(headers).alias("value"))
    last = F.filter(pairs, lambda p, i: ~F.array_contains(F.slice(names, i + 2, F.size(names)), p["name"]))
    return F.coalesce(F.map_from_entries(last), F.create_map().cast("map<string,string>"))


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """One row per revisit: record_id, url, captured_at, response_id, status, headers and payload.

    ``status`` is ``resolved``, ``changed`` (the validators disagree) or ``missing`` (no earlier full
    response). Only resolved rows have a payload, and the response's headers brought up to date.
    """
    rows = captures.select(
        "record_id", canonical_url(F.col("url")).alias("url"), "captured_at", "kind", _lower_names(F.col("headers")).alias("new"),
        F.floor(F.unix_timestamp("captured_at") / STRETCH_SECONDS).alias("stretch"))
    placeable = F.col("url").isNotNull() & F.col("captured_at").isNotNull()
    placed = rows.where(placeable)
    mark = F.when((F.col("kind") == "response") & F.col("record_id").isNotNull(), F.struct("captured_at", "record_id"))
    order = Window.partitionBy("url", "stretch").orderBy("captured_at", "kind", "record_id")
    near = placed.withColumn("near", F.max(mark).over(order.rowsBetween(Window.unboundedPreceding, -1))).where("kind = 'revisit'")
    # The latest response of every earlier stretch: one row per URL and stretch with captures.
    ends = placed.groupBy("url", "stretch").agg(F.max(mark).alias("end"))
    ends = ends.select("url", "stretch", F.max("end").over(
        Window.partitionBy("url").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)).alias("before"))
    columns = ["record_id", "url", "captured_at", "new"]
    found = near.join(ends, ["url", "stretch"], "left").select(*columns, F.coalesce("near", "before")["record_id"].alias("response_id"))
    unplaced = rows.where(~placeable & (F.col("kind") == "revisit")).select(*columns)
    revisit = found.unionByName(unplaced, allowMissingColumns=True)
    revisit = revisit.where("record_id is not null").dropDuplicates(["record_id"]).unionByName(revisit.where("record_id is null"))
    response = captures.where("kind = 'response'").select(
        F.concat(F.lit("="), "record_id").alias("key"), _lower_names(F.col("headers")).alias("old"), "payload").dropDuplicates(["key"])
    # Revisits without a response get keys of their own, or they would all meet in one task.
    key = F.coalesce(F.concat(F.lit("="), "response_id"), F.concat(F.lit("?"), F.coalesce(F.col("record_id").cast("string"), F.xxhash64("url", "captured_at").cast("string"))))
    found = revisit.withColumn("key", key).join(response, "key", "left")

    same = lambda name: F.regexp_replace(F.col("new")[name], "^W/", "") == F.regexp_replace(F.col("old")[name], "^W/", "")
    agrees = F.coalesce(same("etag"), same("last-modified"), F.lit(True))
    status = F.when(F.col("response_id").isNull(), "missing").when(agrees, "resolved").otherwise("changed")
    permitted = F.map_filter("new", lambda name, _: ~name.isin(*FIXED_HEADERS))
    kept = F.map_filter("old", lambda name, _: ~F.map_contains_key(permitted, name))
    resolved = F.col("status") == "resolved"
    return found.withColumn("status", status).select(
        "record_id", "url", "captured_at", "response_id", "status",
        F.when(resolved, F.map_concat(kept, permitted)).alias("headers"), F.when(resolved, F.col("payload")).alias("payload"))
