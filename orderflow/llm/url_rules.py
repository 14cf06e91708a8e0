"""Allow and block rules for web addresses, applied by a sort-merge range join.

A host written backwards with a dot after every label (``www.example.com`` becomes
``com.example.www.``) starts with the key of every domain it belongs to. A rule therefore
covers one interval of sorted keys, and intervals are nested or apart. One sweep over hosts
and interval ends in key order gives each host the stack of rules that are open there; the
path then decides among them. The sweep runs in range partitions, and each starts from the
stack at the end of those before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderflow.session import written

_AFTER_ALL = "\U0010FFFF"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def url_host(url: F.Column) -> F.Column:
    """What follows the first ``://``, up to the path, A-Z lower-cased; empty if there is none."""
    return F.translate(F.coalesce(F.regexp_extract(url, _URL, 1), F.lit("")), _UPPER, _LOWER)


def url_path(url: F.Column) -> F.Column:
    """What follows the host, up to the query or fragment; empty if there is none."""
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def _labels(host: F.Column) -> F.Column:
    return F.reverse(F.split(host, r"\."))


def _key(labels: F.Column) -> F.Column:
    return F.concat(F.array_join(labels, "."), F.lit("."))


def open_rules(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """(host, stack) for each row of ``hosts``: the rules (host, path, verdict) of its domains."""
    rule = F.struct("host", "path", "verdict")
    nodes = (rules.groupBy("host").agg(F.sort_array(F.collect_set(rule)).alias("own"))
             .withColumn("labels", _labels(F.col("host"))).withColumn("key", _key(F.col("labels"))))
    ends = F.transform(F.sequence(F.lit(1), F.size("labels")), lambda n: _key(F.slice("labels", F.lit(1), n)))
    above = nodes.select("key", F.explode(ends).alias("domain"))
    nested = (above.join(nodes.select(F.col("key").alias("domain"), "own"), "domain").groupBy("key")
              .agg(F.flatten(F.collect_list("own")).alias("inside"),
                   F.flatten(F.collect_list(F.when(F.col("domain") != F.col("key"), F.col("own")))).alias("outside")))
    bounds = nested.select(F.explode(F.array(
        F.struct(F.col("key").alias("key"), F.col("inside").alias("stack")),
        F.struct(F.concat("key", F.lit(_AFTER_ALL)).alias("key"), F.col("outside").alias("stack")))).alias("b"))
    points = (bounds.select("b.key", F.lit(0).alias("kind"), F.lit(None).cast("string").alias("host"), "b.stack")
              .unionByName(hosts.select(_key(_labels(F.col("host"))).alias("key"), F.lit(1).alias("kind"), "host"),
                           allowMissingColumns=True))
    swept = written(points.repartitionByRange("key", "kind").withColumn("part", F.spark_partition_id()), "sweep")
    order = Window.partitionBy("part").orderBy("key", "kind")
    at_end = (swept.groupBy("part").agg(F.max_by("stack", F.when(F.col("stack").isNotNull(), F.struct("key")))
                                        .alias("end")))
    earlier = Window.partitionBy(F.lit(0)).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carried = at_end.select("part", F.last("end", ignorenulls=True).over(earlier).alias("before"))
    return (swept.withColumn("here", F.last("stack", ignorenulls=True).over(order)).where("kind = 1")
            .join(carried, "part").select("host", F.coalesce("here", "before").alias("stack")))


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """One row per page: page_id, host, path, rule and verdict.

    ``rules`` has host, path and verdict. A rule fits its host and all subdomains if the
    page's path starts with the rule's. The longest fitting rule decides, equally long ones
    in order of host and path; without one, ``rule`` is NULL and the verdict ``otherwise``.
    NULL urls and those without ``://`` have an empty host and path and fit no rule.
    """
    rows = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    rules = rules.select(F.translate("host", _UPPER, _LOWER).alias("host"), "path", "verdict")
    stacks = open_rules(rows.select("host").distinct(), rules)
    fits = F.filter("stack", lambda r: F.startswith(F.col("path"), r["path"]))
    ranked = F.transform(fits, lambda r: F.struct(
        F.length(F.concat(r["host"], r["path"])).alias("n"), F.concat(r["host"], r["path"]).alias("rule"),
        r["verdict"].alias("verdict")))
    return (rows.join(stacks, "host", "left").withColumn("best", F.array_max(ranked))
            .select("page_id", "host", "path", F.col("best.rule").alias("rule"),
                    F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict")))
