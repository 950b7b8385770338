"""URL lists whose entries come and go: each capture is judged by the entries active when it was fetched."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F


def validity(entries: DataFrame) -> DataFrame:
    """Turn dated entries into intervals ``(list, pattern, since, until)``.

    ``entries (list, pattern, action, dated)`` say that a pattern was put on a
    list (``add``) or taken off it (``remove``).  An addition holds until the
    pattern's next entry on the same list, or for good (``until`` null).  Of
    several entries at one time, a removal wins.  Entries with a null field
    say nothing.
    """
    pattern = F.rtrim(F.regexp_replace(F.lower("pattern"), r"^(https?://)?", ""), F.lit("/"))
    changes = (entries.select("list", pattern.alias("pattern"), "action", F.col("dated").alias("since"))
               .dropna().groupBy("list", "pattern", "since").agg(F.min(F.col("action") == "add").alias("added")))
    following = W.partitionBy("list", "pattern").orderBy("since")
    return (changes.withColumn("until", F.lead("since").over(following))
            .filter("added").select("list", "pattern", "since", "until"))


def url_patterns(url: Column) -> Column:
    """All patterns that cover a URL: its host and parent domains, and its host with each leading part of the path."""
    parts = F.regexp_extract(url, r"^(?:[A-Za-z][A-Za-z0-9+.-]*://)?(?:[^/?#@]*@)?([^/?#:]*)(?::\d+)?([^?#]*)", 1)
    path = F.regexp_extract(url, r"^(?:[A-Za-z][A-Za-z0-9+.-]*://)?[^/?#]*([^?#]*)", 1)
    labels = F.split(F.lower(parts), r"\.")
    folders = F.filter(F.split(F.lower(path), "/"), lambda part: part != "")
    domains = F.transform(labels, lambda _, k: F.array_join(F.slice(labels, k + 1, F.size(labels)), "."))
    pages = F.transform(folders, lambda _, k: F.concat_ws("/", F.lower(parts), F.slice(folders, F.lit(1), k + 1)))
    return F.array_distinct(F.concat(domains, pages))


def lists_at_fetch(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """``(page_id, fetched, lists, blocked)``: the lists that covered each capture when it was fetched.

    ``captures`` has ``page_id``, ``url`` and ``fetched``.  Each capture meets,
    for every pattern that covers its URL, the entry that was active at that
    time.  Patterns are joined by equality, so a host with many captures can
    be split over tasks.  Captures without a URL or a time are on no list;
    repeated captures count once.
    """
    asked = captures.select("page_id", "fetched", F.explode_outer(url_patterns(F.col("url"))).alias("pattern"))
    active = ((F.col("asked.pattern") == F.col("listed.pattern")) & (F.col("fetched") >= F.col("since"))
              & (F.col("until").isNull() | (F.col("fetched") < F.col("until"))))
    return (asked.alias("asked").join(validity(entries).alias("listed"), active, "left")
            .groupBy("page_id", "fetched").agg(F.array_sort(F.collect_set("list")).alias("lists"))
            .withColumn("blocked", F.size("lists") > 0))
