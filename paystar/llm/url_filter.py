"""Filter captures of web pages by dated URL lists, as the lists stood when each page was fetched.

A list is a history: on some day an entry is added or removed.  The history of each entry becomes
validity intervals, and an as-of join holds every capture against the entries that were active on the
day of its fetch.  An entry is a domain, which covers its subdomains, or a page (host and path).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Longest name of a host in the domain name system; a longer one is no domain.
LONGEST_HOST = 253


def host_of(url: Column) -> Column:
    """Lower-case host of an absolute URL, without user, port and final dot; empty if there is none."""
    return F.lower(F.regexp_extract(url, r"^\s*[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*?)\.?(?:[:/?#]|\s*$)", 1))


def page_of(url: Column) -> Column:
    """Host and path of an absolute URL, without scheme, query, fragment and final slashes."""
    path = F.regexp_extract(url, r"^\s*[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*([^?#]*)", 1)
    return F.concat(host_of(url), F.regexp_replace(path, r"[/\s]+$", ""))


def _entry(entry: Column) -> Column:
    """A list entry with its host in lower case; a path keeps its capitals, as in :func:`page_of`."""
    host = F.substring_index(entry, "/", 1)
    return F.concat(F.lower(host), F.substring(entry, F.length(host) + 1, F.length(entry)))


def validity_intervals(history: DataFrame) -> DataFrame:
    """Turn a history (``entry``, ``day``, ``listed``) into intervals: ``entry``, ``since``, ``until``.

    An entry is active from ``since`` up to, but not on, ``until``, which is null if it was never removed.
    If an entry is both added and removed on one day it stays listed.  Rows with a null are left out.
    """
    days = history.select(_entry(F.col("entry")).alias("entry"), F.col("day").cast("date").alias("day"), "listed").dropna()
    changes = days.groupBy("entry", "day").agg(F.max("listed").alias("listed"))
    following = F.lead("day").over(Window.partitionBy("entry").orderBy("day"))
    return changes.select("entry", F.col("day").alias("since"), following.alias("until"), "listed").where("listed").drop("listed")


def _candidates(host: Column, page: Column) -> Column:
    """All entries that would cover a page: the page, its host and the domains above it."""
    labels = F.split(host, r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    return F.array_distinct(F.concat(F.when(F.length(host) <= LONGEST_HOST, domains).otherwise(F.array(host)), F.array(page)))


def filter_captures(captures: DataFrame, history: DataFrame) -> DataFrame:
    """Find the active entries for every capture.

    ``captures`` needs ``page_id``, ``url`` and ``fetched_at`` (a date or time); ``history`` is as in
    :func:`validity_intervals`.  Returns one row per input row: ``page_id``, ``url``, ``fetched_at``,
    ``entries`` (active on that day, sorted) and ``kept`` (there is none).  A URL that is null or has no
    host, or a capture without a time, matches nothing.

    Captures are first reduced to distinct pages and days, and domains to distinct hosts and days, so a
    host that is fetched very often costs no more than its days.
    """
    dated = captures.select(
        "page_id",
        "url",
        "fetched_at",
        host_of(F.col("url")).alias("_host"),
        page_of(F.col("url")).alias("_page"),
        F.to_date("fetched_at").alias("_day"),
    )
    pages = dated.where("_host != '' and _day is not null").select("_host", "_page", "_day").distinct()
    wanted = pages.withColumn("_wanted", F.explode(_candidates(F.col("_host"), F.col("_page"))))
    asked = wanted.select("_wanted", "_day").distinct()
    active = asked.join(
        validity_intervals(history),
        (F.col("_wanted") == F.col("entry")) & (F.col("_day") >= F.col("since")) & (F.col("_day") < F.coalesce("until", F.lit("9999-12-31").cast("date"))),
    ).select("_wanted", "_day", "entry")
    covered = wanted.join(active, ["_wanted", "_day"]).groupBy("_page", "_day").agg(F.array_sort(F.collect_set("entry")).alias("_found"))
    entries = F.coalesce("_found", F.array().cast("array<string>"))
    return dated.join(covered, ["_page", "_day"], "left").select(
        "page_id", "url", "fetched_at", entries.alias("entries"), (F.size(entries) == 0).alias("kept")
    )
