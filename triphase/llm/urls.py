"""URL filter rules that also reach a page's aliases through redirects and canonical links.

Everything is judged by address: a URL's host and path. Rules are matched by
joining the host and each of its parent domains with the rules' hosts.
Redirects and canonical links join addresses into components; a page that no
rule fits takes the decision of its component, where an allowed address
outweighs blocked ones.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from triphase.llm.components import connected_components

#: Host and path prefix, and what to do with the pages below them.
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}

_ATTRIBUTE = r"""\s*=\s*["']?\s*"""
CANONICAL = rf"""(?i)<link\b(?=[^>]*\brel{_ATTRIBUTE}canonical\b)[^>]*\bhref{_ATTRIBUTE}([^"'\s>]+)"""
REFRESH = (rf"""(?i)<meta\b(?=[^>]*\bhttp-equiv{_ATTRIBUTE}refresh\b)"""
           rf"""[^>]*\bcontent{_ATTRIBUTE}[^"'>]*?url\s*=\s*([^"'\s>]+)""")


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased; else empty."""
    host = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit(""))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without a ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def page_links(pages: DataFrame) -> DataFrame:
    """Canonical links and immediate redirects found in ``html``: ``from_url`` and the absolute ``to_url``."""
    targets = F.array(F.regexp_extract("html", CANONICAL, 1), F.regexp_extract("html", REFRESH, 1))
    found = pages.select(F.col("url").alias("from_url"), F.explode(targets).alias("to")).where("to != ''")
    url, to = F.col("from_url"), F.col("to")
    site = F.concat(F.lit("http://"), url_host(url))
    return found.select("from_url", F.when(to.contains("://"), to)
                        .when(to.startswith("//"), F.concat(F.lit("http:"), to))
                        .when(to.startswith("/"), F.concat(site, to))
                        .otherwise(F.concat(site, F.regexp_replace(url_path(url), "[^/]*$", ""), to)).alias("to_url"))


def _rules_frame(spark: SparkSession, rules: dict[str, str]) -> DataFrame:
    rows = [(r, r.partition("/")[0], "/" + r.partition("/")[2], v) for r, v in rules.items()]
    return spark.createDataFrame(rows, "rule string, rule_host string, rule_path string, rule_verdict string")


def match_rules(addresses: DataFrame, rules: dict[str, str]) -> DataFrame:
    """The longest rule that fits each distinct (``host``, ``path``); of equally long ones an allowing one."""
    labels = F.split("host", r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    fits = (addresses.distinct().select("host", "path", F.explode(domains).alias("rule_host"))
            .join(F.broadcast(_rules_frame(addresses.sparkSession, rules)), "rule_host")  # no larger than the dict
            .where(F.col("path").startswith(F.col("rule_path"))))
    best = F.max_by(F.struct("rule", "rule_verdict"),
                    F.struct(F.length("rule"), F.col("rule_verdict") == "allow", "rule")).alias("best")
    return fits.groupBy("host", "path").agg(best).select("host", "path", "best.*")


def filter_urls(pages: DataFrame, rules: dict[str, str] = RULES, redirects: DataFrame | None = None) -> DataFrame:
    """Judge every page: ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``decided_by``.

    ``rules`` maps a host and path prefix to ``allow`` or ``block``; a rule
    fits its host and all subdomains. ``redirects`` (``from_url``, ``to_url``)
    adds edges, for example from a crawl log, to those found in the pages.
    ``decided_by`` is ``rule``, ``alias`` (a linked address decided) or
    ``default`` (allow).

    Every row of ``pages`` gives a row, repeated ones too. A null url, or one
    without ``://``, has an empty host and path, fits no rule, has no alias
    and is allowed. Links from or to such urls are ignored.
    """
    edges = page_links(pages)
    if redirects is not None:
        edges = edges.union(redirects.select("from_url", "to_url"))
    address = lambda url: F.struct(url_host(url).alias("host"), url_path(url).alias("path"))
    edges = edges.select(address(F.col("from_url")).alias("src"), address(F.col("to_url")).alias("dst"))
    edges = edges.where("src.host != '' and dst.host != '' and src != dst")
    component = connected_components(edges)

    members = component.select("node.host", "node.path", "component")
    votes = members.join(match_rules(members.select("host", "path"), rules), ["host", "path"])
    decided = votes.groupBy("component").agg(F.min("rule_verdict").alias("alias_verdict"))  # "allow" < "block"
    aliases = members.join(decided, "component").select("host", "path", "alias_verdict")

    judged = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    judged = (judged.join(match_rules(judged.select("host", "path"), rules), ["host", "path"], "left")
              .join(aliases, ["host", "path"], "left"))
    return judged.select(
        "page_id", "host", "path", "rule",
        F.coalesce("rule_verdict", "alias_verdict", F.lit("allow")).alias("verdict"),
        F.when(F.col("rule").isNotNull(), "rule").when(F.col("alias_verdict").isNotNull(), "alias")
        .otherwise("default").alias("decided_by"))
