"""Judge URLs by host and path rules and, where no rule fits, by the templates of each host's paths.

Every host gets a tree of path segments. Three steps keep the tree small and its
branches telling, from the root down:

1. A segment with a digit, and every segment of a place with too many different ones, becomes a wildcard.
2. Branches beside each other are merged while their shares of blocked URLs do not differ
   significantly (Hoeffding bound).
3. What lies under merged branches is merged with them.

A path from root to leaf is a template. It is rejected if enough of its labelled URLs are
blocked, counted together with some imagined URLs of the average share, so that a few
labels reject nothing. URLs whose rule is known serve as labels, besides any given ones.
"""

from __future__ import annotations

import string
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carlead.llm.common import stage

URL_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
NODE = ["host", "template"]


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, in lower case (A to Z); else empty."""
    host = F.regexp_extract(url, URL_PARTS, 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, URL_PARTS, 2), F.lit(""))


def longest_rule(host: Column, path: Column, rules: list[str]) -> Column:
    """The longest of the rules (host and path, as in ``example.org/de/``) that fits, or NULL.

    A rule fits its host and all hosts under it, where the path begins with the rule's.
    """
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        rule_host, slash, rest = rule.partition("/")
        fits = ((host == rule_host) | F.endswith(host, F.lit("." + rule_host))) & F.startswith(path, F.lit(slash + rest))
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def path_segments(path: Column, max_depth: int) -> Column:
    """The segments of a path; those with a digit are ``*``, and all beyond ``max_depth`` are one ``**``."""
    parts = F.split(F.regexp_replace(path, "^/", ""), "/", -1)
    parts = F.transform(parts, lambda s: F.when(s.rlike("[0-9]"), F.lit("*")).otherwise(s))
    deep = F.concat(F.slice(parts, 1, max_depth), F.array(F.lit("**")))
    return F.when(F.size(parts) > max_depth, deep).otherwise(parts)


def _branches(paths: DataFrame, depth: int, max_branches: int, confidence: Column) -> DataFrame:
    """How each segment at ``depth`` is named in its template: by itself, as a wildcard, or as a merged branch."""
    sums = [F.sum("labelled").alias("labelled"), F.sum("blocked").alias("blocked")]
    children = paths.where(F.size("segments") > depth).groupBy(*NODE, F.col("segments")[depth].alias("segment")).agg(*sums)
    crowded = children.groupBy(*NODE).count().where(F.col("count") > max_branches).select(*NODE, F.lit(True).alias("crowded"))
    children = children.join(crowded, NODE, "left")
    single = children.where("crowded IS NULL")
    # At most max_branches rows a node from here on.
    share, count = F.col("blocked") / F.col("labelled"), F.col("labelled")
    order = Window.partitionBy(*NODE, F.col("labelled") > 0).orderBy("_share", "segment")
    before = lambda column: F.lag(column).over(order)
    apart = (F.col("_share") - before("_share")) > confidence * (1 / F.sqrt(count) + 1 / F.sqrt(before("labelled")))
    starts = F.when(F.col("labelled") == 0, 1).when(apart, 1).otherwise(0)
    merged = (
        single.withColumn("_share", F.when(count > 0, share))
        .withColumn("_starts", starts)
        .withColumn("_branch", F.sum("_starts").over(order))
    )
    together = Window.partitionBy(*NODE, F.col("labelled") > 0, "_branch")
    names = F.array_join(F.array_sort(F.collect_set("segment").over(together)), "|")
    merged = merged.select(*NODE, "segment", names.alias("name"))
    return merged.union(children.where("crowded").select(*NODE, "segment", F.lit("*").alias("name")))


def path_templates(
    paths: DataFrame, max_branches: int = 50, significance: float = 0.05, strength: float = 5.0, max_depth: int = 8
) -> DataFrame:
    """Template of each distinct (``host``, ``segments``) of ``paths``, which also has ``labelled`` and ``blocked`` counts.

    Returns host, segments, template and ``blocked_share``: the template's share of
    blocked URLs among labelled ones, together with ``strength`` imagined URLs of the
    overall share.
    """
    confidence = F.sqrt(F.log(F.lit(2 / significance)) / 2)
    known = paths.agg(F.sum("labelled"), F.sum("blocked"), F.max(F.size("segments"))).first()
    usual = known[1] / known[0] if known[0] else 0.0
    paths = paths.withColumn("template", F.lit(""))
    for depth in range(min(known[2] or 0, max_depth + 1)):
        named = _branches(paths, depth, max_branches, confidence).withColumnRenamed("segment", "_segment")
        grown = paths.withColumn("_segment", F.get("segments", F.lit(depth))).join(named, [*NODE, "_segment"], "left")
        template = F.when(F.col("name").isNull(), F.col("template")).otherwise(F.concat("template", F.lit("/"), "name"))
        paths = stage(grown.withColumn("template", template).select(paths.columns), "url_templates")
    sums = paths.groupBy(*NODE).agg(F.sum("labelled").alias("labelled"), F.sum("blocked").alias("blocked"))
    share = (F.col("blocked") + strength * usual) / (F.col("labelled") + strength)
    return paths.select("host", "segments", "template").join(sums.select(*NODE, share.alias("blocked_share")), NODE)


def judge_urls(
    urls: DataFrame, rules: Mapping[str, str], url_col: str = "url", blocked_col: str | None = None,
    reject_from: float = 0.8, max_depth: int = 8,
) -> DataFrame:
    """The same rows with ``host``, ``path``, ``rule``, ``verdict`` (allow or block), ``template`` and ``blocked_share``.

    ``rules`` maps rules to verdicts; the longest that fits decides. Other URLs are
    blocked if the blocked share of their template is at least ``reject_from``.
    ``blocked_col`` names a boolean column of further labels (NULL: unknown), which only
    teach the templates. A NULL URL, or one without ``://``, has an empty host and path and is
    judged like any other. Repeated rows count each time. Columns of ``urls`` with the
    names of new ones are replaced.
    """
    new = ("host", "path", "rule", "verdict", "template", "blocked_share")
    kept = [F.col(f"`{c}`") for c in urls.columns if c not in new]
    host, path = url_host(F.col(url_col)), url_path(F.col(url_col))
    given = F.col(blocked_col) if blocked_col else F.lit(None).cast("boolean")
    parts = urls.select(*kept, host.alias("host"), path.alias("path"), given.alias("_given"))
    parts = parts.withColumn("rule", longest_rule(F.col("host"), F.col("path"), list(rules)))
    parts = parts.withColumn("_segments", path_segments(F.col("path"), max_depth))
    by_rule = F.lit(None).cast("string")
    for rule, verdict in rules.items():
        by_rule = F.when(F.col("rule") == rule, F.lit(verdict)).otherwise(by_rule)
    label = F.coalesce(F.col("_given"), by_rule == "block")
    paths = parts.groupBy("host", F.col("_segments").alias("segments")).agg(
        F.count(label).alias("labelled"), F.count(F.when(label, 1)).alias("blocked")
    )
    templates = path_templates(stage(paths, "url_templates"), max_depth=max_depth)
    templates = templates.withColumnsRenamed({"host": "_host", "segments": "_of"})
    learned = F.when(F.col("blocked_share") >= reject_from, "block").otherwise("allow")
    judged = parts.join(templates, (F.col("host") == F.col("_host")) & (F.col("_segments") == F.col("_of")), "left")
    return judged.withColumn("verdict", F.coalesce(by_rule, learned)).select(*kept, *new)
