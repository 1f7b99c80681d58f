"""URL filtering that propagates allow and block decisions to URL aliases."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    coalesce,
    col,
    concat,
    explode,
    explode_outer,
    expr,
    flatten,
    isnull,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    transform,
    translate,
    when,
)

from gazeloom.llm.components import connected_components
from gazeloom.llm.storage import materialize_and_cleanup
from gazeloom.workspace import releases_intermediates

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
_CANONICAL_LINK_PATTERN = r"""(?i)<link(?=[^<>]*\srel\s*=\s*["']?canonical\b)[^<>]*\shref\s*=\s*["']?([^"'\s>]+)"""
_META_REFRESH_PATTERN = (
    r"""(?i)<meta(?=[^<>]*\shttp-equiv\s*=\s*["']?refresh\b)"""
    r"""[^<>]*?[;,]\s*url\s*=\s*["']?([^"'\s>]+)"""
)


def _extract_url_part(url: Column, group: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _URL_PARTS_PATTERN, group)


def extract_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` up to a ``/``, ``?`` or ``#``, lowercasing A-Z."""
    return translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def extract_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to a ``?`` or ``#``."""
    return _extract_url_part(url, 2)


def _normalize_url(url: Column) -> Column:
    """Strip the scheme and fragment, which don't identify a page. Null if the URL has no host."""
    normalized = concat(
        lit("://"), extract_host(url), extract_path(url), _extract_url_part(url, 3)
    )
    return when(_extract_url_part(url, 1) != "", normalized)


def _resolve_url(base_url: Column, link: Column) -> Column:
    """Resolve ``link`` to an absolute URL. Dot segments in relative paths are not normalized."""

    def prepend_base(prefix_pattern: str, separator: str = "") -> Column:
        return concat(regexp_extract(base_url, prefix_pattern, 1), lit(separator), link)

    return (
        when(link.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), link)
        .when(link.startswith("//"), prepend_base("^(.*?:)//"))
        .when(link.startswith("/"), prepend_base("^(.*?://[^/?#]*)"))
        .when(link.startswith("?"), prepend_base("^([^?#]*)"))
        .when(link.startswith("#"), prepend_base("^([^#]*)"))
        .otherwise(prepend_base("^(.*?://[^/?#]*(?:[^?#]*(?=/))?)", "/"))
    )


def extract_declared_urls(url: Column, html: Column) -> Column:
    """Extract a page's canonical link and meta refresh URLs, ignoring HTML comments."""
    markup = regexp_replace(html, r"(?s)<!--.*?(?:-->|\z)", "")

    def extract_links(page: Column) -> Column:
        matches = (
            regexp_extract(page, pattern, 1)
            for pattern in (_CANONICAL_LINK_PATTERN, _META_REFRESH_PATTERN)
        )
        return array_remove(array(*matches), "")

    def resolve_link(link: Column) -> Column:
        return replace(_resolve_url(url, link), lit("&amp;"), lit("&"))

    return transform(flatten(transform(array(markup), extract_links)), resolve_link)


def match_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the best matching ``rule`` and its ``action`` for each ``address`` with a match.

    Addresses are joined to rules on each host suffix, up to the maximum domain depth of the rules,
    so this scales to any number of rules. The rule with the longest combined host and path takes
    precedence, and ties go to allow.
    """
    rules = rules.where("action IN ('allow', 'block') AND host != ''").select(
        extract_host(concat(lit("://"), "host")).alias("domain"),
        coalesce("path", lit("")).alias("prefix"),
        "action",
    )
    max_depth = rules.agg(F.max(size(split("domain", r"\.")))).first()[0] or 1
    url = col("address")
    parsed = addresses.select(
        "address", extract_host(url).alias("host"), extract_path(url).alias("path")
    )
    suffixes = expr(
        f"transform(sequence(1, {max_depth}), n -> substring_index(host, '.', -n))"
    )
    domains = parsed.withColumn("domain", explode_outer(array_distinct(suffixes)))
    matches = domains.join(rules, "domain").where("startswith(path, prefix)")
    priority = "struct(length(domain || prefix), action = 'allow', domain || prefix AS rule, action)"
    best_matches = matches.groupBy("address").agg(F.max(expr(priority)).alias("best"))
    return best_matches.select("address", "best.rule", "best.action")


@releases_intermediates
def judge_urls(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Allow or block each page (``page_id``, ``url``, ``html``) based on its URL and aliases.

    A rule (``action``, ``host``, ``path``) matches its host and all subdomains by path prefix. URLs
    are aliases if connected by ``redirects`` (``source``, ``target``), meta refreshes or canonical
    links. Aliasing is undirected and transitive, including through URLs with no page. A direct rule
    match always takes precedence. Otherwise, a page is allowed if a rule allows any alias, else
    blocked if a rule blocks any alias, else allowed by default.

    Returns one row per input row: ``page_id``, ``host``, ``path``, the directly matched ``rule``,
    the ``verdict``, and the ``alias_rule`` applied if there is no direct match (the first by name).

    A URL that is null or has no ``://`` gets an empty host and path and is allowed. Null HTML
    declares no aliases, and long HTML is not truncated. Incomplete rules and redirects are ignored.
    Rows with the same URL get the same verdict regardless of id; other columns are ignored.
    """
    targets = extract_declared_urls(col("url"), col("html")).alias("targets")
    page_urls = materialize_and_cleanup(pages.select("page_id", "url", targets))
    links = page_urls.select(
        col("url").alias("source"), explode("targets").alias("target")
    )
    if redirects is not None:
        links = links.unionByName(redirects.select("source", "target"))
    edges = links.select(_normalize_url(col("source")), _normalize_url(col("target")))
    aliases = connected_components(edges).withColumnRenamed("node", "address")

    page_urls = page_urls.withColumn("address", _normalize_url(col("url")))
    addresses = (
        page_urls.select("address").dropna().unionByName(aliases.select("address"))
    )
    rule_matches = materialize_and_cleanup(match_rules(addresses, rules))
    # "allow" sorts before "block".
    decision = F.min(struct("action", "rule")).alias("shared")
    decisions = materialize_and_cleanup(
        aliases.join(rule_matches, "address").groupBy("component").agg(decision)
    )
    rule_lookup = materialize_and_cleanup(
        aliases.join(decisions, "component").join(rule_matches, "address", "full")
    )
    return page_urls.join(rule_lookup, "address", "left").select(
        "page_id",
        extract_host(col("url")).alias("host"),
        extract_path(col("url")).alias("path"),
        "rule",
        coalesce("action", "shared.action", lit("allow")).alias("verdict"),
        when(isnull("rule"), col("shared.rule")).alias("alias_rule"),
    )
