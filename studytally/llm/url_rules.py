"""URL filters: allow and block rules for hosts and path prefixes, found by a sorted sweep.

A host is turned round label by label, so that ``blog.example.org`` becomes ``org.example.blog.`` and
a rule's host with all its subdomains is one interval of the sorted keys. Intervals of rules nest. A
sweep over the keys in order knows the stack of rules whose intervals are open; each URL takes the
longest of them whose path it starts with.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window


def host_of(url: Column) -> Column:
    """Between the first ``://`` and the next ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end; empty if the URL has no ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def reversed_host(host: Column) -> Column:
    """Labels in reverse order, each followed by a dot; empty for an empty host."""
    return F.when(host == "", F.lit("")).otherwise(F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit(".")))


def rule_stacks(rules: DataFrame) -> DataFrame:
    """Where the stack of open rules changes: ``key``, ``stack`` (rules as structs, longest first).

    A host's interval holds the keys that begin with its reversed form. It opens at that form and
    closes at the same text with ``/`` for the last dot, the first text after all of them; there the
    stack of the next wider rule host holds again.
    """
    rules = rules.select(F.translate("host", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz").alias("host"), F.coalesce("path", F.lit("")).alias("path"), "verdict")
    rules = rules.where("host <> '' AND verdict IS NOT NULL").distinct()
    hosts = rules.select("host").distinct()
    labels = F.split("host", r"\.")
    wider = hosts.select(
        "host",
        F.explode(F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))).alias("of"),
    )
    entry = F.struct(
        (-F.length(F.concat("r.host", "r.path"))).alias("rank"),
        F.col("r.host").alias("host"),
        F.col("r.path").alias("path"),
        F.col("r.verdict").alias("verdict"),
    )
    stacks = (
        wider.alias("w")
        .join(rules.alias("r"), F.col("w.of") == F.col("r.host"))
        .groupBy("w.host")
        .agg(F.array_sort(F.collect_list(entry)).alias("stack"))
        .withColumn("opens", reversed_host(F.col("host")))
    )
    closes = F.concat(F.expr("left(opens, length(opens) - 1)"), F.lit("/"))
    return stacks.select(F.col("opens").alias("key"), "stack").unionByName(
        stacks.select(closes.alias("key"), F.filter("stack", lambda x: x["host"] != F.col("host")).alias("stack"))
    )


def judge_urls(
    pages: DataFrame,
    rules: DataFrame,
    page_id: str = "page_id",
    url: str = "url",
    default: str = "allow",
    lanes: int | None = None,
) -> DataFrame:
    """One row per page: ``page_id``, ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule fits its host and all subdomains if the
    URL's path starts with the rule's; the longest host with path wins, and ties go to the first host
    in text order. Without a fitting rule, ``rule`` is null and ``verdict`` is ``default``. A null URL
    or one without ``://`` has an empty host and path and fits no rule. Pages are dealt evenly to
    ``lanes`` sweeps (Spark's shuffle partitions, unless given), whatever their hosts, and each sweep
    gets the rule table, so a host that holds most pages slows nothing down.
    """
    lanes = lanes or int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    urls = pages.select(F.col(page_id).alias("page_id"), host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"))
    urls = urls.select(
        "page_id", "host", "path", reversed_host(F.col("host")).alias("key"), F.pmod(F.xxhash64("page_id", "path"), F.lit(lanes)).alias("lane")
    )
    changes = rule_stacks(rules).withColumn("lane", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(lanes - 1).cast("long"))))
    sweep = Window.partitionBy("lane").orderBy("key", "is_url").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    swept = (
        urls.withColumn("is_url", F.lit(True))
        .unionByName(changes.withColumn("is_url", F.lit(False)), allowMissingColumns=True)
        .withColumn("open", F.last("stack", ignorenulls=True).over(sweep))
        .where("is_url")
    )
    fit = F.get(F.filter("open", lambda r: F.col("path").startswith(r["path"])), F.lit(0))
    return swept.withColumn("fit", fit).select(
        "page_id",
        "host",
        "path",
        F.concat("fit.host", "fit.path").alias("rule"),
        F.coalesce("fit.verdict", F.lit(default)).alias("verdict"),
    )
