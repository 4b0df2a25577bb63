"""URL filtering against block and allow lists as they stood when a page was fetched.

List entries are dated. An entry for a pattern holds until the pattern's next
entry, so the entries become validity intervals; an entry with the action
``remove`` ends the pattern's listing. A capture is judged by the intervals that
contain its fetch day.

A pattern is a domain, which covers its subdomains, or a domain and the first
segments of a path (``example.com/en/news``), which covers all paths below. Of the
active patterns that cover a URL, the longest decides. Nothing active means allowed.

The verdict depends only on host, path and day, so each such place is judged once,
however many captures it has. Of a path, only as many segments count as the deepest
pattern has, so lists of domains alone judge each host once a day.

Null or unreadable URLs and null fetch times are allowed, with no pattern.
Of entries for one pattern and day, ``block`` wins over ``allow`` over ``remove``.
Entries with a null pattern, date or unknown action are ignored. Repeated rows
are kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

ACTIONS = ("remove", "allow", "block")
END_OF_TIME = "9999-12-31"


def url_host(url: Column) -> Column:
    """Lower-case host without user, port and final dots; null if there is none or it is over 253 characters."""
    authority = F.regexp_extract(url, r"^\s*[A-Za-z][A-Za-z0-9+.\-]*://([^/?#\\]*)", 1)
    host = F.lower(F.regexp_replace(F.regexp_replace(authority, r"^.*@", ""), r"(\.*:\d*|\.+)$", ""))
    return F.when((F.length(host) > 0) & (F.length(host) <= 253), host)


def url_path(url: Column) -> Column:
    """Lower-case path without query, fragment and slashes at either end; empty if there is none."""
    path = F.regexp_extract(url, r"^\s*[A-Za-z][A-Za-z0-9+.\-]*://[^/?#\\]*/+([^?#]*)", 1)
    return F.lower(F.regexp_replace(path, r"/+$", ""))


def validity_intervals(entries: DataFrame) -> DataFrame:
    """``(pattern, action, valid_from, valid_to)`` from dated entries; ``valid_to`` is exclusive."""
    rank = F.array_position(F.array(*map(F.lit, ACTIONS)), F.lower("action"))
    daily = entries.where(F.col("pattern").isNotNull() & F.col("listed_on").isNotNull() & (rank > 0)).groupBy(
        F.lower(F.regexp_replace("pattern", r"[./]+$", "")).alias("pattern"),
        F.to_date("listed_on").alias("valid_from")).agg(F.max(rank).cast("int").alias("rank"))
    following = F.lead("valid_from").over(Window.partitionBy("pattern").orderBy("valid_from"))
    return daily.withColumn("valid_to", F.coalesce(following, F.to_date(F.lit(END_OF_TIME)))).where(
        "rank > 1").select("pattern", F.element_at(F.array(*map(F.lit, ACTIONS)), F.col("rank")).alias("action"),
                           "valid_from", "valid_to")


def filter_urls(captures: DataFrame, entries: DataFrame, url_col: str = "url",
                fetched_col: str = "fetched_at") -> DataFrame:
    """The captures' columns and a struct ``url_verdict(allowed, pattern, listed_since)``."""
    listed = validity_intervals(entries)
    depth = listed.agg(F.max(F.size(F.split("pattern", "/")) - 1)).first()[0] or 0
    path = F.substring_index(url_path(F.col(url_col)), "/", depth) if depth else F.lit("")
    place = F.struct(url_host(F.col(url_col)).alias("host"), path.alias("path"), F.to_date(fetched_col).alias("day"))
    placed = captures.select(F.struct("*").alias("capture"), place.alias("place"))
    places = placed.select("place.*").where("host is not null and day is not null").distinct()
    labels = F.split("host", r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    segments = F.split("path", "/")
    # The path's first segments: none, one, two and so on.
    leading = F.transform(F.sequence(F.lit(0), F.size(segments)), lambda n: F.array_join(F.slice(segments, F.lit(1), n), "/"))
    patterns = F.flatten(F.transform(domains, lambda d: F.transform(
        leading, lambda part: F.when(part == "", d).otherwise(F.concat(d, F.lit("/"), part)))))
    keyed = places.withColumn("key", F.explode(F.array_distinct(patterns)))
    active = keyed.join(listed, (keyed["key"] == listed["pattern"]) & (keyed["day"] >= listed["valid_from"])
                        & (keyed["day"] < listed["valid_to"]))
    decided = active.groupBy("host", "path", "day").agg(F.max(F.struct(
        F.length("pattern").alias("size"), "pattern", "action", "valid_from")).alias("rule"))
    at = placed["place"]
    joined = placed.join(decided, (at["host"] == decided["host"]) & (at["path"] == decided["path"])
                         & (at["day"] == decided["day"]), "left")
    return joined.select("capture.*", F.struct(
        F.coalesce(F.col("rule.action") != "block", F.lit(True)).alias("allowed"),
        F.col("rule.pattern").alias("pattern"), F.col("rule.valid_from").alias("listed_since")).alias("url_verdict"))
