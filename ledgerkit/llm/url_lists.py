"""Judge captured URLs by block lists as they stood when each page was fetched.

List entries come with the date they were added or lifted. They become
intervals of validity, and every capture is joined with the intervals of its
host, parent domains and path prefixes that hold its fetch time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Tasks that share the captures of one domain. A top-level domain or a large host may hold most of them.
SHARES = 16


def intervals(entries: DataFrame) -> DataFrame:
    """``list``, ``entry``, ``since`` and ``until`` of every time that an entry was active.

    ``entries`` has ``list``, ``entry`` (a domain, or a host with a path),
    ``changed_at`` and ``active``. An entry holds until its next change, the
    last one for good (``until`` is null). Of changes at one time, adding wins.
    Rows with a null are left out; letter case and a final slash don't count.
    """
    rows = entries.select("list", F.rtrim(F.lower("entry"), F.lit("/")).alias("entry"), "changed_at", "active").dropna()
    rows = rows.groupBy("list", "entry", "changed_at").agg(F.max("active").alias("active"))
    following = F.lead("changed_at").over(Window.partitionBy("list", "entry").orderBy("changed_at"))
    return rows.withColumn("until", following).where("active").select("list", "entry", F.col("changed_at").alias("since"), "until")


def url_keys(url: Column) -> Column:
    """What can list a URL: its host, each parent domain, and its host with each leading part of the path."""
    bare = F.regexp_replace(url, r"^[a-zA-Z][a-zA-Z0-9+.\-]*://(?:[^/@?#]*@)?|[?#].*$", "")
    host = F.lower(F.regexp_replace(F.regexp_extract(bare, r"^([^/]*)", 1), r":[0-9]*$", ""))
    labels = F.split(host, r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    parts = F.filter(F.split(F.lower(F.regexp_extract(bare, r"^[^/]*/(.*)$", 1)), "/"), lambda x: x != "")
    numbers = F.when(F.size(parts) > 0, F.sequence(F.lit(1), F.size(parts))).otherwise(F.array().cast("array<int>"))
    paths = F.transform(numbers, lambda i: F.concat_ws("/", host, F.array_join(F.slice(parts, F.lit(1), i), "/")))
    return F.array_distinct(F.concat(domains, paths))


def judge_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Every capture with ``lists`` (those that named it when it was fetched, in order) and ``blocked``.

    ``captures`` has ``capture_id``, ``url`` and ``fetched_at``; ids are unique
    and not null. A null URL or time is on no list.
    """
    share = F.pmod(F.xxhash64("capture_id"), F.lit(SHARES)).alias("share")
    keyed = captures.select("capture_id", "fetched_at", share, F.explode(url_keys(F.col("url"))).alias("entry"))
    spans = intervals(entries).withColumn("share", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SHARES - 1).cast("long"))))
    active = (keyed["entry"] == spans["entry"]) & (keyed["share"] == spans["share"]) & (F.col("fetched_at") >= F.col("since")) & (F.col("until").isNull() | (F.col("fetched_at") < F.col("until")))
    named = keyed.join(spans, active).groupBy("capture_id").agg(F.array_sort(F.collect_set("list")).alias("lists"))
    out = captures.select("capture_id", "url", "fetched_at").join(named, "capture_id", "left")
    none = F.array().cast("array<string>")
    return out.withColumn("lists", F.coalesce("lists", none)).withColumn("blocked", F.size("lists") > 0)
