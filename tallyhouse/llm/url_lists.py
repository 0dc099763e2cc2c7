"""Judge web captures by dated block and allow lists, as they stood when each page was fetched.

Each change of a list entry holds until the entry's next change, which gives
intervals of validity.  Captures are first reduced to their distinct sites and
days, so a site with a third of all captures costs no more than others.  Those
are joined with the intervals as of their day, and the most specific entry wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Scheme, user, host, port and path of a URL.
_URL = r"^[^:/?#]+://(?:[^/?#@]*@)?([^/?#:]*)(?::[0-9]*)?([^?#]*)"
RESULTS = ["blocked", "list_entry", "list_action", "listed_since"]


def judge_captures(captures: DataFrame, entries: DataFrame, url: str = "url", fetched: str = "fetched_at") -> DataFrame:
    """Tell which captures a dated URL list blocks.

    ``entries`` (entry, action, since) hold a host, or a host and the first parts
    of a path, as ``example.org/blog``; an entry also covers subdomains and all
    below its path.  ``action`` is ``block``, ``allow`` or ``remove``, in force
    from the date ``since`` until the entry's next date.  If an entry has several
    actions on one date, ``block`` counts before ``allow`` before ``remove``.

    Adds ``blocked``, and the deciding ``list_entry``, ``list_action`` and
    ``listed_since``, null if no entry applies.  Of several entries that apply,
    that with the longest path decides, then that with the longest host.  Input
    columns of these names are replaced.

    Captures without a readable URL or a time match nothing and are not blocked.
    Entries with a null are ignored.  Repeated captures each get the result.  With
    an empty list nothing is blocked.
    """
    captures = captures.drop(*[c for c in captures.columns if c.lower() in RESULTS])
    periods = valid_periods(entries).checkpoint()
    depth = periods.agg(F.max("_depth")).first()[0] or 0
    site = F.struct(F.lower(F.regexp_extract(url, _URL, 1)).alias("host"),
                    F.slice(_parts(F.regexp_extract(url, _URL, 2)), 1, depth).alias("path"))
    captures = captures.withColumns({"_site": site, "_day": F.to_date(fetched)})

    sites = captures.select("_site", "_day").distinct().where("_site.host != '' and _day is not null")
    keys = sites.select("_site", "_day", F.explode(_covering(F.col("_site.host"), F.col("_site.path"))).alias("_key"))
    active = keys.join(periods, (F.col("_key") == F.col("_entry")) & (F.col("_day") >= F.col("since"))
                       & (F.col("_day") < F.coalesce("until", F.lit("9999-12-31").cast("date"))))
    decided = active.where("action != 'remove'").groupBy("_site", "_day").agg(
        F.max(F.struct("_depth", F.length("_entry"), "_entry", "action", "since")).alias("_best"))
    decided = decided.select(F.col("_site").alias("_of"), F.col("_day").alias("_on"), "_best")
    return (captures.join(decided, (F.col("_site") == F.col("_of")) & (F.col("_day") == F.col("_on")), "left")
            .withColumns({"blocked": F.coalesce(F.col("_best.action") == "block", F.lit(False)),
                          "list_entry": F.col("_best._entry"), "list_action": F.col("_best.action"),
                          "listed_since": F.col("_best.since")})
            .drop("_site", "_day", "_of", "_on", "_best"))


def valid_periods(entries: DataFrame) -> DataFrame:
    """Each entry's actions with the dates ``since`` and ``until``, the latter null for the last."""
    host = F.lower(F.regexp_extract(F.trim("entry"), r"^([^/]*)", 1))
    parts = _parts(F.regexp_extract(F.trim("entry"), r"^[^/]*(.*)$", 1))
    entries = (entries.where("entry is not null and action in ('block', 'allow', 'remove') and since is not null")
               .select(_key(host, parts).alias("_entry"), F.size(parts).alias("_depth"), "action", F.to_date("since").alias("since")))
    rank = F.array_position(F.array(F.lit("block"), F.lit("allow"), F.lit("remove")), F.col("action"))
    entries = entries.groupBy("_entry", "_depth", "since").agg(F.min_by("action", rank).alias("action"))
    return entries.withColumn("until", F.lead("since").over(Window.partitionBy("_entry").orderBy("since")))


def _parts(path: Column) -> Column:
    return F.filter(F.split(path, "/"), lambda part: part != "")


def _key(host: Column, parts: Column) -> Column:
    return F.array_join(F.concat(F.array(host), parts), "/")


def _covering(host: Column, parts: Column) -> Column:
    """All entries that would cover a site: each end of the host with each start of the path."""
    labels = F.split(host, r"\.")
    hosts = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    paths = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.slice(parts, F.lit(1), n))
    return F.flatten(F.transform(hosts, lambda h: F.transform(paths, lambda p: _key(h, p))))
