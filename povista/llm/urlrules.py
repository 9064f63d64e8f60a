"""Allow and block rules on URLs by a sort-merge range join.

A host is written backwards (``www.example.com`` as ``com.example.www.``), so
a host and all its subdomains are one interval of keys, and a rule's interval
lies inside those of the rules on its parent domains. One sweep over the
sorted keys of rules and hosts keeps the rules that are active at each point;
a URL then takes the longest of its host's active rules whose path it starts
with. Hosts are swept once each, however many URLs they have.

Defined results: a null URL, or one without ``://``, has an empty host and
path and fits no rule; repeated rules count once; of equally long rules that
fit, the one with the longer host wins, then the first by name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from povista.llm.tables import written

_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """The lower-case host of a URL, or an empty string."""
    return F.translate(F.coalesce(F.regexp_extract(url, _PARTS, 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """The path of a URL, or an empty string."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def _key(host: Column) -> Column:
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _boundaries(rules: DataFrame) -> DataFrame:
    """(key, active) at each start and end of a rule host's interval.

    ``active`` are the rules in force from there on, longest first: at a start
    those of the host and its parents, at an end those of its parents alone.
    """
    order = F.struct((-F.length(F.concat("host", "path"))).alias("long"), (-F.length("host")).alias("wide"), "host", "path", "verdict")
    named = rules.where("host IS NOT NULL AND host <> '' AND path IS NOT NULL").select("host", "path", "verdict").distinct()
    own = named.select("host", order.alias("rule"))
    labels = F.split("inner", r"\.")
    parents = named.select(F.col("host").alias("inner")).distinct().withColumn(
        "host", F.explode(F.transform(F.sequence(F.lit(1), F.size(labels)), lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))))
    stacks = parents.join(own, "host", "left").groupBy("inner").agg(
        F.array_sort(F.collect_list("rule")).alias("all"),
        F.array_sort(F.collect_list(F.when(F.col("host") != F.col("inner"), F.col("rule")))).alias("outer"))
    start = _key(F.col("inner"))
    end = F.concat(F.substring(start, F.lit(1), F.length(start) - 1), F.lit("/"))
    return stacks.select(start.alias("key"), F.col("all").alias("active")).union(stacks.select(end, "outer"))


def judge(pages: DataFrame, rules: DataFrame, key: str = "page_id", url: str = "url", default: str = "allow") -> DataFrame:
    """(id, host, path, rule, verdict) for every row of ``pages``.

    ``rules`` has columns host, path and verdict. A rule fits its host and all
    subdomains where the URL's path starts with the rule's; the longest wins,
    and URLs that fit none get ``default``.
    """
    rows = pages.select(F.col(key), host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"))
    hosts = rows.where("host <> ''").select("host").distinct().select(_key(F.col("host")).alias("key"), "host")
    points = hosts.unionByName(_boundaries(rules), allowMissingColumns=True)
    # Key ranges are swept side by side; each starts from the last boundary before it.
    ranges = written(points.repartitionByRange("key").withColumn("range", F.spark_partition_id()), "url-ranges")
    last = ranges.where("active IS NOT NULL").groupBy("range").agg(F.max_by("active", "key").alias("active"))
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    carried = ranges.select("range").distinct().join(last, "range", "left").select("range", F.last("active", True).over(before).alias("carried"))
    so_far = Window.partitionBy("range").orderBy("key", F.col("host").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    swept = ranges.withColumn("active", F.last("active", True).over(so_far)).where("host IS NOT NULL").join(carried, "range")
    swept = swept.select("host", F.coalesce("active", "carried").alias("active"))
    fits = F.filter("active", lambda r: F.startswith(F.col("path"), r["path"]))
    best = F.get(fits, F.lit(0))
    return rows.join(swept, "host", "left").withColumn("best", best).select(
        key, "host", "path", F.concat("best.host", "best.path").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict"))
