"""Judge page captures by the filter lists in force when they were fetched.

A list changes over time: an entry blocks or allows a pattern from its date on
until the next entry for the same pattern, which may also withdraw it.  The
dated entries become validity intervals, and every capture is joined to the
intervals of its own patterns that hold at its fetch time.  The longest pattern
decides, so a list may allow one path of a blocked host.

A pattern is a host, which covers its subdomains too, or a host and a path,
which covers what lies below it: ``example.com`` or ``example.com/news``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

VERDICTS = {"withdraw": 0, "allow": 1, "block": 2}     # of entries at the same instant, the highest holds


def validity_intervals(entries: DataFrame) -> DataFrame:
    """``pattern, verdict, valid_from, valid_to`` from dated ``pattern, verdict, listed_at`` entries.

    An interval starts at its entry and ends before the next entry for the
    pattern; the last stays open (null).  Letter case and a trailing slash do
    not tell patterns apart.  Entries with a null or an unknown verdict are ignored."""
    rank = F.create_map(*[F.lit(x) for pair in VERDICTS.items() for x in pair])[F.col("verdict")]
    pattern = F.regexp_replace(F.lower(F.trim("pattern")), "/+$", "")
    dated = (entries.select(pattern.alias("pattern"), "listed_at", rank.alias("rank")).dropna()
             .groupBy("pattern", "listed_at").agg(F.max("rank").alias("rank")))
    following = Window.partitionBy("pattern").orderBy("listed_at")
    spans = dated.withColumn("valid_to", F.lead("listed_at").over(following)).where("rank > 0")
    return spans.select("pattern", F.when(F.col("rank") == 2, "block").otherwise("allow").alias("verdict"),
                        F.col("listed_at").alias("valid_from"), "valid_to")


def judged_captures(captures: DataFrame, entries: DataFrame, id_col: str = "page_id", url_col: str = "url",
                    time_col: str = "fetched_at") -> DataFrame:
    """One row per different capture (id, URL, fetch time): whether it is
    blocked, and the entry that decided with the time since when it holds.

    A capture that no active entry matches is not blocked; so is one whose URL
    or fetch time is null."""
    key = [F.col(id_col).alias(id_col), F.col(url_col).alias(url_col), F.col(time_col).alias(time_col)]
    tried = captures.select(*key).select("*", F.explode_outer(url_patterns(F.col(url_col))).alias("pattern"))
    active = validity_intervals(entries).withColumnRenamed("pattern", "listed")
    held = tried.join(active, (F.col("pattern") == F.col("listed")) & (F.col(time_col) >= F.col("valid_from"))
                      & (F.col("valid_to").isNull() | (F.col(time_col) < F.col("valid_to"))), "left")
    deciding = F.max(F.when(F.col("listed").isNotNull(), F.struct(
        F.length("listed").alias("length"), "listed", "verdict", "valid_from"))).alias("entry")
    return held.groupBy(id_col, url_col, time_col).agg(deciding).select(
        id_col, url_col, time_col, F.coalesce(F.col("entry.verdict") == "block", F.lit(False)).alias("blocked"),
        F.col("entry.listed").alias("pattern"), F.col("entry.valid_from").alias("listed_at"))


def url_patterns(url: Column) -> Column:
    """The patterns that cover a URL: its host, every parent domain, and the host with each leading part of the path."""
    bare = F.regexp_replace(F.lower(url), r"^[a-z][a-z0-9+.-]*://|[?#].*$", "")
    host = F.regexp_replace(F.substring_index(bare, "/", 1), r"^.*@|:\d*$|\.$", "")
    path = F.filter(F.slice(F.split(bare, "/+"), 2, 1 << 30), lambda part: part != "")
    labels = F.split(host, r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    folders = F.when(F.size(path) > 0, F.transform(
        F.sequence(F.lit(1), F.size(path)), lambda i: F.concat(host, F.lit("/"), F.array_join(F.slice(path, F.lit(1), i), "/"))))
    return F.array_distinct(F.concat(domains, F.coalesce(folders, F.array().cast("array<string>"))))
