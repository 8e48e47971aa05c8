"""Filtering captured pages by URL lists as they stood when each page was fetched.

Lists change: entries are added and removed on given dates.  Dated changes
become validity intervals, and an as-of join judges each capture by the entries
active at its fetch time, so a crawl can be filtered again years later with the
same result.  Only column expressions and joins are used.

A host may hold a third of all captures.  Lists are therefore joined to
distinct hosts, and each host's intervals are then attached to its captures.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pingworks.llm.skew import join_group_values

HOST = r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)"


def host_of(url):
    """The lower-case host of a URL without user, port and final dot; NULL if it names none."""
    return F.nullif(F.rtrim(F.lower(F.regexp_extract(url, HOST, 1)), F.lit(".")), F.lit(""))


def validity(changes: DataFrame) -> DataFrame:
    """``list, domain, valid_from, valid_to`` from dated changes (``list, domain, action, changed_at``).

    ``action`` is ``add`` or ``remove``.  An entry is active from its addition
    until the next change of the same entry; NULL ``valid_to`` means still
    active.  Of changes at one time, a removal counts last.  Changes with a
    NULL field are left out.
    """
    known = changes.select("list", F.lower("domain").alias("domain"), "action", "changed_at").dropna().distinct()
    later = Window.partitionBy("list", "domain").orderBy("changed_at", "action")
    return known.withColumn("valid_to", F.lead("changed_at").over(later)).where(
        (F.col("action") == "add") & (F.col("valid_to").isNull() | (F.col("valid_to") > F.col("changed_at")))
    ).select("list", "domain", F.col("changed_at").alias("valid_from"), "valid_to")


def _parents(host):
    """A host and all domains above it."""
    parts = F.split(host, r"\.")
    return F.transform(F.sequence(F.lit(1), F.size(parts)), lambda i: F.array_join(F.slice(parts, i, F.size(parts)), "."))


def judge_captures(captures: DataFrame, changes: DataFrame, id_col: str = "page_id", url_col: str = "url",
                   time_col: str = "fetched_at") -> DataFrame:
    """``id, url, host, fetched_at, lists, domains, blocked`` for every capture.

    ``lists`` and ``domains`` are the sorted names of the lists and entries that
    hold the host or a domain above it at fetch time; a capture with any is
    ``blocked``.  One without a host or time is not, and neither is any if
    there are no changes.  Repeated captures are judged each.
    """
    seen = captures.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), host_of(F.col(url_col)).alias("host"),
                           F.col(time_col).alias("fetched_at"))
    hosts = seen.where("host IS NOT NULL").groupBy("host").agg(F.count("*").alias("captures"))
    listed = hosts.select("host", "captures", F.explode(_parents(F.col("host"))).alias("domain")).join(
        validity(changes), "domain").groupBy("host").agg(
        F.first("captures").alias("captures"), F.collect_list(F.struct("list", "domain", "valid_from", "valid_to")).alias("entries"))
    dated = join_group_values(seen, listed, "host", "captures")
    time = F.col("fetched_at")
    active = F.filter("entries", lambda e: (e["valid_from"] <= time) & (e["valid_to"].isNull() | (time < e["valid_to"])))
    judged = dated.withColumn("active", F.coalesce(active, F.filter("entries", lambda e: F.lit(False))))
    names = [F.coalesce(F.array_sort(F.array_distinct(F.col(f"active.{n}"))), F.array().cast("array<string>")).alias(a)
             for n, a in (("list", "lists"), ("domain", "domains"))]
    return judged.select("id", "url", "host", "fetched_at", *names).withColumn("blocked", F.size("lists") > 0)
