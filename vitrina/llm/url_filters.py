"""Judge web pages by URL rules that follow redirects and canonical links.

A page that no rule names shares the fate of its aliases: pages that
redirect to it or name it as their canonical address, and so on along such
links in either direction.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrina.llm.components import connected_components


class Rule(NamedTuple):
    """A host with all its subdomains, and the start of the path."""

    host: str
    path: str
    verdict: str


ATTRIBUTE = r"""\s*=\s*["']?\s*([^"'\s>]+)"""


def ascii_lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_of(url: Column) -> Column:
    """What stands after the first ``://``, up to ``/``, ``?`` or ``#``; empty without ``://``."""
    return ascii_lower(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def address_of(url: Column) -> Column:
    """An address without scheme and fragment, by which links meet pages; null without a host."""
    rest = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^#]*)", 1)
    return F.when(host_of(url) != "", F.concat(host_of(url), F.when(rest == "", "/").otherwise(rest)))


def page_links(pages: DataFrame) -> DataFrame:
    """``source`` and ``target`` of the canonical links and instant redirects in the pages' HTML.

    Relative targets are resolved against the page's address, without
    folding ``..`` parts; pages without such a
    link, or with a null ``url`` or ``html``, give no row.
    """
    canonical = F.regexp_extract("html", r"(?is)<link\b[^>]*\brel\s*=\s*[\"']?canonical\b[^>]*>", 0)
    refresh = F.regexp_extract("html", r"(?is)<meta\b[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b[^>]*>", 0)
    targets = F.array(
        F.regexp_extract(canonical, rf"(?is)\bhref{ATTRIBUTE}", 1),
        F.regexp_extract(refresh, rf"(?is)\burl{ATTRIBUTE}", 1),
    )
    links = pages.select(F.col("url").alias("source"), F.explode(targets).alias("target")).where("target <> ''")
    source, target = F.col("source"), F.col("target")
    site = F.concat(F.lit("http://"), host_of(source))
    folder = F.regexp_extract(path_of(source), "(?s)^(.*/)", 1)
    absolute = (
        F.when(target.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), target)
        .when(target.startswith("//"), F.concat(F.lit("http:"), target))
        .when(target.startswith("/"), F.concat(site, target))
        .when(target.startswith("?"), F.concat(site, path_of(source), target))
        .otherwise(F.concat(site, F.when(folder == "", "/").otherwise(folder), target))
    )
    return links.select("source", absolute.alias("target"))


def judge_pages(pages: DataFrame, rules: list[Rule], redirects: DataFrame) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``reason`` of every row of ``pages``.

    A rule fits its host and all subdomains if the path starts with the
    rule's; the longest rule wins, and its verdict is final.  A page
    without a rule is blocked if a blocked page is among its aliases and no
    alias is allowed by a rule; otherwise it is allowed.  ``reason`` tells
    these cases apart: ``rule``, ``alias`` or ``default``.  Aliases come from
    links in ``html`` and from ``redirects`` (``source``, ``target``: URLs).
    A null or malformed ``url`` has an empty host and path, no rule and no
    aliases, and is allowed.  Repeated rows are judged alike; other
    columns are ignored.
    """
    url = F.col("url")
    judged = pages.select("page_id", host_of(url).alias("host"), path_of(url).alias("path"), address_of(url).alias("_address"))
    rule = verdict = F.lit(None).cast("string")
    for r in sorted(rules, key=lambda r: len(r.host) + len(r.path)):
        fits = ((F.col("host") == r.host) | F.col("host").endswith(f".{r.host}")) & F.col("path").startswith(r.path)
        rule, verdict = F.when(fits, r.host + r.path).otherwise(rule), F.when(fits, r.verdict).otherwise(verdict)
    judged = judged.withColumns({"rule": rule, "_ruled": verdict})

    links = page_links(pages).union(redirects.select("source", "target"))
    aliases = connected_components(links.select(address_of(F.col("source")).alias("a"), address_of(F.col("target")).alias("b")))
    known = judged.where("_ruled is not null").select(F.col("_address").alias("node"), "_ruled").distinct()
    fates = (
        aliases.join(known, "node")
        .groupBy("component")
        .agg((F.max(F.col("_ruled") == "block") & ~F.max(F.col("_ruled") == "allow")).alias("_blocked"))
    )
    blocked = aliases.join(fates.where("_blocked"), "component").select(F.col("node").alias("_address"), "_blocked")
    inherited = F.when(F.col("_blocked"), "block").otherwise("allow")
    reason = F.when(F.col("_ruled").isNotNull(), "rule").when(F.col("_blocked"), "alias").otherwise("default")
    return judged.join(blocked, "_address", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("_ruled", inherited).alias("verdict"), reason.alias("reason")
    )
