"""Filtering captured URLs by lists whose entries come and go.

Dated changes of a list become validity intervals, and each capture is held
against the entries that were active when it was fetched, not against today's.
An entry names a host with everything below it (``example.com``), or a path on
a host with everything below that (``example.com/forum``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanrecon.llm.shared import cut


def validity(changes: DataFrame) -> DataFrame:
    """``(entry, since, until)`` from dated changes ``(entry, changed_at, listed)``.

    An entry is active from a change with ``listed`` true until its next change
    with ``listed`` false; ``until`` is null while it stays listed. Of changes
    at one moment a listing wins; repeated changes and rows with nulls are
    harmless. Entries are compared in lower case.
    """
    moments = (
        changes.where("entry is not null and changed_at is not null and listed is not null")
        .groupBy(F.lower("entry").alias("entry"), "changed_at")
        .agg(F.max("listed").alias("listed"))
    )
    by_entry = Window.partitionBy("entry").orderBy("changed_at")
    turns = moments.withColumn("was", F.lag("listed").over(by_entry)).where("listed is distinct from was")
    return (
        turns.withColumn("until", F.lead("changed_at").over(by_entry))
        .where("listed")
        .select("entry", F.col("changed_at").alias("since"), "until")
    )


def entries_for(url: Column) -> Column:
    """Every entry that would cover ``url``: its host, the domains above it, and each path from the root down."""
    bare = F.regexp_replace(F.lower(url), r"^[a-z][a-z0-9+.-]*://|[?#].*$", "")
    place = F.regexp_replace(bare, r"^[^/@]*@|:\d+(?=/|$)", "")
    host = F.split(F.substring_index(place, "/", 1), r"\.")
    hosts = F.transform(F.sequence(F.lit(1), F.size(host)), lambda k: F.array_join(F.slice(host, k, F.size(host)), "."))
    steps = F.split(F.regexp_replace(place, "/+$", ""), "/+")
    paths = F.transform(F.sequence(F.lit(1), F.size(steps)), lambda k: F.array_join(F.slice(steps, 1, k), "/"))
    return F.array_union(hosts, paths)


def filter_captures(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """``(page_id, url, fetched_at, blocked, entry)`` for each distinct capture.

    ``entry`` is the longest entry that covered the URL at ``fetched_at``, null
    if none did. A capture without URL or time is never blocked.
    """
    asked = captures.select("page_id", "url", "fetched_at").distinct()
    keyed = asked.select("*", F.explode_outer(entries_for(F.col("url"))).alias("key"))
    active = cut(validity(changes))
    covers = (F.col("key") == F.col("entry")) & (F.col("fetched_at") >= F.col("since")) & (
        F.col("until").isNull() | (F.col("fetched_at") < F.col("until"))
    )
    longest = F.max(F.when(F.col("entry").isNotNull(), F.struct(F.length("entry"), "entry")))
    return (
        keyed.join(active, covers, "left")
        .groupBy("page_id", "url", "fetched_at")
        .agg(longest.alias("hit"))
        .select("page_id", "url", "fetched_at", F.col("hit").isNotNull().alias("blocked"), "hit.entry")
    )
