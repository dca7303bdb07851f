"""URL filters with redirect equivalence, as DataFrame expressions only.

Rules of a host and a path prefix decide about the URLs they fit. Other URLs inherit a decision from their aliases:
redirects, canonical links and the usual spellings of one address connect URLs, and a connected component with a
blocked member is blocked as a whole, unless a member is explicitly allowed.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationflow.llm.components import connected_components

ALLOW, BLOCK = "allow", "block"
#: ASCII letters only: other letters of a host stay as they are.
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """A decision for a host with all its subdomains, where the path starts with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


def with_host_and_path(urls: DataFrame, url: str = "url") -> DataFrame:
    """Adds ``host`` and ``path``; both are empty for null and for text without ``://``."""
    rest = F.coalesce(F.regexp_extract(F.col(url), r"(?s)^.*?://(.*)$", 1), F.lit(""))
    return urls.withColumns(
        {
            "host": F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), UPPER, LOWER),
            "path": F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1),
        }
    )


def fitting_rule(rules: Sequence[Rule], host: Column, path: Column) -> Column:
    """The longest fitting rule as a struct of ``rule`` and ``verdict``, or null; of equals, the first given."""
    chosen = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(reversed(rules), key=lambda r: len(r.name)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        decision = F.struct(F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict"))
        chosen = F.when(fits, decision).otherwise(chosen)
    return chosen


def address(url: Column) -> Column:
    """The address a URL usually redirects to: https, no ``www.`` or ``m.``, fragment, tracking or closing slash.

    ``www.de`` and ``m.de`` are hosts of their own, since no name is left without their first part.
    """
    steps = [
        (r"#.*$", ""),
        (r"^\s*https?://(?:(?:www|m)\.(?=[^/?#]*\.))?", "https://"),
        (r"(?<=[?&])(?:utm_[a-z]+|ref|fbclid|gclid)=[^&]*(?:&|$)", ""),
        (r"[?&]$", ""),
        (r"(?:/index)?\.html?$|/$", ""),
    ]
    return reduce(lambda text, step: F.regexp_replace(text, F.lit("(?i)" + step[0]), F.lit(step[1])), steps, url)


def resolved(link: Column, url: Column) -> Column:
    """The address that a link on the page at ``url`` leads to; null if it is none of the web."""
    origin = F.regexp_extract(url, r"(?i)^\s*(https?:)//[^/?#]*", 0)
    path = F.regexp_extract(url, r"^[^/]*//[^/?#]*([^?#]*)", 1)
    whole = (
        F.when(link.startswith("/"), link)
        .when(link.rlike("^[?#]|^$"), F.concat(path, link))
        .otherwise(F.concat(F.regexp_replace(path, "[^/]*$", ""), link))
    )
    parts = F.split(F.regexp_extract(whole, "^/?([^?#]*)", 1), "/")

    def step(above: Column, part: Column) -> Column:
        up = F.slice(above, F.lit(1), F.greatest(F.size(above) - 1, F.lit(0)))
        return F.when(part == "..", up).when(part == ".", above).otherwise(F.concat(above, F.array(part)))

    plain = F.array_join(F.aggregate(parts, F.array().cast("array<string>"), step), "/")
    return (
        F.when(link.rlike("(?i)^https?://"), link)
        .when(link.rlike("(?i)^[a-z][a-z0-9+.-]*:") | (origin == ""), None)
        .when(link.startswith("//"), F.concat(F.regexp_extract(origin, "^[^/]*", 0), link))
        .otherwise(F.concat(origin, F.lit("/"), plain, F.regexp_extract(whole, "[?#].*$", 0)))
    )


def declared_links(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """Links from each page's URL to the canonical and refresh addresses that its HTML declares."""
    tag = r"(?is)<(?:link|meta)\s[^>]*(?:rel\s*=\s*[\"']?canonical|http-equiv\s*=\s*[\"']?refresh)[^>]*>"
    tags = F.filter(F.regexp_extract_all(html, F.lit(tag), F.lit(0)), lambda t: t != "")
    found = pages.where(F.col(html).isNotNull()).select(F.col(url).alias("source"), F.explode(tags).alias("tag"))
    link = F.regexp_extract("tag", r"(?is)\s(?:href\s*=\s*[\"']?|content\s*=[^>]*url\s*=\s*['\"]?)([^\"'\s>]+)", 1)
    link = F.regexp_replace(link, "(?i)&(?:amp|#38|#x26);", "&")
    return found.where(link != "").select("source", resolved(link, F.col("source")).alias("target")).dropna()


def judge_urls(urls: DataFrame, links: DataFrame, rules: Sequence[Rule], url: str = "url") -> DataFrame:
    """``urls`` with ``host``, ``path``, ``rule`` and ``verdict``.

    ``links`` has two columns of URLs, from one to the other. A rule's verdict stands for the URLs it fits. The
    others are blocked if an alias is blocked and none is allowed by a rule, else allowed. Null URLs have no
    aliases; repeated URLs get equal verdicts; rules also decide about linked URLs that ``urls`` lacks.
    """
    source, target = links.columns
    spelled = urls.select(F.col(url).alias("a"), address(F.col(url)).alias("b"))
    linked = links.select(F.col(source).alias("a"), F.col(target).alias("b"))
    ends = linked.select(F.col("b").alias("a"), address(F.col("b")).alias("b"))
    groups = connected_components(spelled.union(linked).union(ends))

    def with_rule(df: DataFrame, name: str) -> DataFrame:
        return with_host_and_path(df, name).withColumn("_fits", fitting_rule(rules, F.col("host"), F.col("path")))

    ruled = with_rule(groups, "node").where("_fits is not null").groupBy("component")
    decided = ruled.agg(F.min("_fits.verdict").alias("_inherited"))  # allow sorts before block
    aliases = groups.join(decided, "component").select(F.col("node").alias("_node"), "_inherited")
    judged = with_rule(urls, url)
    open_to_aliases = F.when(F.col("_fits").isNull(), F.col(url))
    return (
        judged.join(aliases, open_to_aliases == F.col("_node"), "left")
        .withColumns(
            {"rule": F.col("_fits.rule"), "verdict": F.coalesce("_fits.verdict", "_inherited", F.lit(ALLOW))}
        )
        .drop("_fits", "_node", "_inherited")
    )
