"""Allow and block rules for web addresses that also reach the aliases of an address.

A rule names a host and the start of a path. It fits that host and all its subdomains; of several that fit, the longest
decides. Redirects and canonical links say that two addresses are one page: addresses connected by them are aliases. A page
that no rule fits is blocked if a rule blocks one of its aliases and none allows one.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskscreen.llm.linking import connected, stored
from riskscreen.session import broadcast_if_small

ALLOW, BLOCK = "allow", "block"

RULES = "action string, host string, path string"

#: Where a page names its address: a canonical link, or a redirect that it asks of the browser.
_CANONICAL = r"""(?i)<link\b[^>]*\brel=["']?canonical\b[^>]*>"""
_HREF = r"""(?i)\bhref=(?:"([^"]*)"|'([^']*)')"""
_REFRESH = r"""(?i)<meta\b[^>]*\bhttp-equiv=["']?refresh\b[^>]*\burl=([^"'>\s]+)"""


def address(url: Column) -> Column:
    """host and path of a URL. Without ``://``, both are empty."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, parts, k), F.lit("")) for k in (1, 2))
    return F.struct(F.translate(host, ascii_uppercase, ascii_lowercase).alias("host"), path.alias("path"))


def _node(place: str) -> Column:
    return F.xxhash64(f"{place}.host", f"{place}.path")


def page_links(pages: DataFrame) -> DataFrame:
    """from, to: the addresses (host, path) that a page's canonical link and its redirect connect. pages: url, html."""
    canonical = F.regexp_extract(F.regexp_substr("html", F.lit(_CANONICAL)), _HREF, 1)
    quoted = F.regexp_extract(F.regexp_substr("html", F.lit(_CANONICAL)), _HREF, 2)
    targets = F.array(canonical, quoted, F.regexp_extract("html", _REFRESH, 1))
    found = pages.select(address(F.col("url")).alias("from"), F.explode(targets).alias("target")).where("target <> '' and from.host <> ''")
    # a target that starts with one slash is on the same host
    absolute = F.when(F.col("target").rlike("^/(?!/)"), F.concat(F.lit("http://"), "from.host", "target")).otherwise(F.col("target"))
    return found.select("from", address(absolute).alias("to")).where("to.host <> '' and from <> to")


def fitting_rules(places: DataFrame, rules: DataFrame) -> DataFrame:
    """node, action, rule: the longest rule that fits each place; at equal length an allowing one. places: node, place."""
    labels = F.split("place.host", r"\.")
    longest = rules.agg(F.max(F.size(F.split("host", r"\.")))).first()[0] or 0
    lengths = F.sequence(F.lit(1), F.least(F.size(labels), F.lit(longest)))
    ends = F.transform(lengths, lambda k: F.array_join(F.slice(labels, -k, k), ".")) if longest else F.array().cast("array<string>")
    named = rules.select("action", F.col("host").alias("end"), F.col("path").alias("start"), F.concat("host", "path").alias("rule"))
    fits = places.select("node", "place.path", F.explode(ends).alias("end")).join(broadcast_if_small(named), "end").where(F.startswith("path", "start"))
    order = F.struct(F.length("rule"), F.col("action") == ALLOW, "rule")
    return fits.groupBy("node").agg(F.max_by(F.struct("action", "rule"), order).alias("best")).select("node", "best.*")


def judge(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """page_id, host, path, rule (null if none fits), verdict (allow or block) and aliases (addresses connected with it).

    pages: page_id, url, html. rules: action, host, path. A null URL has an empty address and no aliases, and is allowed.
    Every row is judged, also those with equal or null ids.
    """
    links = stored(page_links(pages), "links")
    judged = pages.select("page_id", address(F.col("url")).alias("place")).withColumn("node", _node("place"))
    places = judged.select("place").union(links.select("to")).distinct().where("place.host <> ''").select(_node("place").alias("node"), "place")
    ruled = stored(fitting_rules(places, rules), "rules")
    groups = connected(links.select(_node("from").alias("a"), _node("to").alias("b")))
    actions = groups.join(ruled, "node", "left").groupBy("root")
    verdict = F.when(F.bool_or(F.col("action") == ALLOW), ALLOW).when(F.bool_or(F.col("action") == BLOCK), BLOCK)
    inherited = groups.join(actions.agg(verdict.alias("inherited"), (F.count("*") - 1).alias("aliases")), "root").drop("root")
    known = ruled.join(inherited, "node", "full")
    final = F.coalesce("action", "inherited", F.lit(ALLOW)).alias("verdict")
    aliases = F.coalesce("aliases", F.lit(0)).cast("bigint").alias("aliases")
    return judged.join(known, "node", "left").select("page_id", "place.host", "place.path", "rule", final, aliases)
