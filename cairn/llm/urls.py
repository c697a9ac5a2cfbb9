"""Allow and block rules for URLs, carried over to URLs that lead to the same page.

A URL that redirects to another, or whose page names another as its canonical
address, is an alias of it.  Aliases form a graph; its connected components are
found in a distributed search.  Rules judge every URL of a component, and what
they decide holds for the URLs that no rule fits: a component with an allowed
URL is allowed, else one with a blocked URL is blocked.  A URL's own rule always
comes first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cairn.llm.arrow import cut
from cairn.llm.components import connected_components

#: Verdict on what no rule decides.
ALLOW = "allow"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_CANONICAL = r"""(?i)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*\bhref\s*=\s*["']?([^"'\s>]+)"""
_REFRESH = r"""(?i)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*\burl\s*=\s*["']?([^"'\s>]+)"""


def host_of(url: Column) -> Column:
    """What stands between the first :// and the next /, ? or #, A-Z lower-cased; empty without ://."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """What stands between the host and the next ? or #."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def page_links(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """(source, target) of the canonical link and the refresh of each page that has one.

    Only absolute targets count.  Null urls and pages link nothing.
    """
    targets = F.array(*(F.nullif(F.regexp_extract(html, pattern, 1), F.lit("")) for pattern in (_CANONICAL, _REFRESH)))
    return (pages.select(F.col(url).alias("source"), F.explode(targets).alias("target"))
            .select("source", F.replace("target", F.lit("&amp;"), F.lit("&")).alias("target"))
            .where("source is not null and contains(target, '://')"))


def _host_rules(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """host and ``fitting``, the rules for it or a domain above it; other hosts are left out.

    Each rule becomes (length, text, path, verdict), longest last.
    """
    parts = F.split("host", r"\.")
    above = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda i: F.array_join(F.slice(parts, i, F.size(parts)), "."))
    listed = rules.select(
        F.translate("host", _UPPER, _LOWER).alias("domain"),
        F.struct((F.length("host") + F.length("path")).alias("length"), F.concat("host", "path").alias("text"), "path",
                 "verdict").alias("rule")).dropna()
    return (hosts.select("host", F.explode(above).alias("domain")).join(listed, "domain")
            .groupBy("host").agg(F.sort_array(F.collect_set("rule")).alias("fitting")))


def judge(urls: DataFrame, rules: DataFrame, url: str = "url") -> DataFrame:
    """All columns and host, path, rule and own: the longest rule that fits each URL, and its verdict.

    ``rules`` has host, path and verdict (allow or block).  A rule fits its host
    and all subdomains if the URL's path starts with the rule's path.  Of equally
    long rules the last by code point counts, of the same rule with both verdicts
    the block.  Hosts are matched once each, however many URLs they have.
    """
    split = urls.withColumns({"host": host_of(F.col(url)), "path": path_of(F.col(url))})
    known = _host_rules(split.select("host").distinct(), rules)
    fit = F.try_element_at(F.filter("fitting", lambda r: F.startswith("path", r["path"])), F.lit(-1))
    return (split.join(known, "host", "left").withColumn("fit", fit)
            .select(*urls.columns, "host", "path", F.col("fit.text").alias("rule"), F.col("fit.verdict").alias("own")))


def _alias_verdicts(links: DataFrame, rules: DataFrame) -> DataFrame:
    """url and verdict of every linked URL that no rule fits, where a rule decides for one of its aliases."""
    pairs = links.toDF("source", "target").dropna().where("source <> target").distinct()
    ends = pairs.select(F.explode(F.array("source", "target")).alias("url")).distinct()
    nodes = cut(judge(ends, rules).select("url", "own", F.monotonically_increasing_id().alias("node")))
    numbered = (pairs.join(nodes.select(F.col("url").alias("source"), F.col("node").alias("a")), "source")
                .join(nodes.select(F.col("url").alias("target"), F.col("node").alias("b")), "target").select("a", "b"))
    grouped = (nodes.join(connected_components(numbered), "node", "left")
               .select("url", "own", F.coalesce("component", "node").alias("component")))
    decided = grouped.where("own is not null").groupBy("component").agg(F.min("own").alias("verdict"))  # allow < block
    return grouped.where("own is null").join(decided, "component").select("url", "verdict")


def filter_urls(urls: DataFrame, rules: DataFrame, links: DataFrame, url: str = "url") -> DataFrame:
    """All columns and host, path, rule (null if none fits) and verdict (allow or block) of each URL.

    ``links`` has two columns of URLs that lead to the same page; URLs are
    compared as written.  What no rule decides, for the URL or an alias, is
    allowed.  A URL that is null or has no :// has an empty host and path and is
    allowed; null ends of links and links of a URL to itself are left out.
    Repeated rows stay.  ``urls`` must not have columns of the four names.
    """
    clashing = {"host", "path", "rule", "verdict"} & {c.lower() for c in urls.columns}
    if clashing:
        raise ValueError(f"columns {sorted(clashing)} would be there twice")
    aliases = _alias_verdicts(links, rules).withColumnRenamed("url", "alias")
    judged = judge(urls, rules, url)
    return (judged.join(aliases, F.col(url) == F.col("alias"), "left")
            .select(*urls.columns, "host", "path", "rule",
                    F.coalesce("own", "verdict", F.lit(ALLOW)).alias("verdict")))
