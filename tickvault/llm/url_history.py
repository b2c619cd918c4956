"""Filter web captures by lists as they stood when each page was fetched.

List entries are dated: an entry is added, perhaps removed, and perhaps added
again. Each stretch becomes a validity interval, and a capture is judged by the
intervals open at its fetch time, so old crawls are not filtered by today's list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def validity_intervals(changes: DataFrame) -> DataFrame:
    """Turn ``changes(list_name, pattern, listed, changed_at)`` into intervals.

    ``listed`` says whether the pattern is on the list from ``changed_at`` on.
    Of several changes at one instant, being listed wins. Returns ``list_name,
    pattern, valid_from, valid_to``, the end exclusive and null while open.
    Changes with a null in any of these columns are ignored.
    """
    key = ["list_name", "pattern"]
    dated = (changes.select(*key, "listed", "changed_at").dropna()
             .withColumn("pattern", F.regexp_replace(F.lower(F.trim("pattern")), "/+$", ""))
             .groupBy(*key, "changed_at").agg(F.max("listed").alias("listed")))
    order = Window.partitionBy(*key).orderBy("changed_at")
    return (dated.withColumn("before", F.lag("listed", 1, False).over(order)).filter("listed <> before")
            .withColumn("valid_to", F.lead("changed_at").over(order)).filter("listed")
            .select(*key, F.col("changed_at").alias("valid_from"), "valid_to"))


def url_patterns(url: Column) -> Column:
    """Every pattern that covers a URL: its host, each parent domain, and each folder and page on the host."""
    bare = F.regexp_replace(F.lower(F.trim(url)), r"^[a-z][a-z0-9+.-]*://([^/?#]*@)?|[?#].*$", "")
    host = F.regexp_replace(F.split_part(bare, F.lit("/"), F.lit(1)), r"(:\d*|\.+)$", "")
    labels, steps = F.split(host, r"\."), F.filter(F.split(bare, "/"), lambda s: s != "")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    pages = F.transform(F.sequence(F.lit(1), F.greatest(F.lit(1), F.size(steps))),
                        lambda i: F.array_join(F.concat(F.array(host), F.slice(steps, 2, i - 1)), "/"))
    return F.when(host != "", F.array_union(domains, pages))


def filter_captures(captures: DataFrame, changes: DataFrame, url_column: str = "url",
                    time_column: str = "fetched_at") -> DataFrame:
    """Mark every capture that a list covered when it was fetched.

    Adds ``blocked``, ``n_entries`` (entries in force that cover the URL) and
    ``blocked_by`` (the first of them as ``list:pattern``) to the captures; all
    rows and their other columns stay. Entries name a host, a domain with all
    below it, or a host with a path. A capture without a URL or time is not blocked.

    Captures of one URL at one time are judged once. The rest is an equality
    join on the pattern with the interval as a further condition, which Spark
    splits where one site has very many captures.
    """
    at, url = "_fetched_at", "_url"
    asked = captures.select(F.col(url_column).alias(url), F.col(time_column).alias(at)).dropna().distinct()
    entry = F.concat_ws(":", "list_name", "pattern")
    found = (asked.select(url, at, F.explode(url_patterns(F.col(url))).alias("pattern"))
             .join(validity_intervals(changes), "pattern")
             .filter((F.col(at) >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col(at) < F.col("valid_to"))))
             .groupBy(url, at).agg(F.count("*").alias("_n"), F.min(entry).alias("_by")))
    kept = [captures[c] for c in captures.columns if c not in ("blocked", "n_entries", "blocked_by")]
    return (captures.join(found, (captures[url_column] == found[url]) & (captures[time_column] == found[at]), "left")
            .select(*kept, F.col("_n").isNotNull().alias("blocked"), F.coalesce("_n", F.lit(0)).alias("n_entries"),
                    F.col("_by").alias("blocked_by")))
