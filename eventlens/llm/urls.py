"""Column expressions for parsing URLs and extracting canonical and meta refresh links from HTML."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventlens.llm.columns import let, find_matches

# Subdomains that only select a site variant, and query parameters that only track the traffic source.
SITE_VARIANT_SUBDOMAINS = "www|m"
TRACKING_PARAMETERS = r"utm_\w+|fbclid|gclid|msclkid"

_URL_PARTS = r"://([^/?#]*)([^?#]*)([^#]*)"
_COMMENTS_AND_SCRIPTS = r"(?is)<!--.*?(?:-->|\z)|<script\b.*?(?:</script|\z)"


def host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``; empty if absent."""
    return F.translate(_part(url, 1), string.ascii_uppercase, string.ascii_lowercase)


def path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``; empty if the URL has no ``://``."""
    return _part(url, 2)


def address(url: Column) -> Column:
    """Return host, path and query, which identify a resource regardless of scheme and fragment; null without a host."""
    return F.concat(F.nullif(host(url), F.lit("")), path(url), _part(url, 3))


def canonicalize_address(url_address: Column) -> Column:
    """Normalize an address to the form that sites typically redirect to.

    Strips the site variant subdomain, tracking parameters and trailing slash. The root path is always ``/``.
    """
    rewrite_rules = (
        (rf"^(?:{SITE_VARIANT_SUBDOMAINS})\.(?=[^/?.]+\.)", ""),
        (rf"(?<=[?&])(?:{TRACKING_PARAMETERS})=[^&]*&?", ""),
        (r"[?&]\z", ""),
        (r"^([^?]*)/(?=\?|\z)", "$1"),
        (r"^([^/?]*+)(?!/)", "$1/"),
    )
    for pattern, replacement in rewrite_rules:
        url_address = F.regexp_replace(url_address, pattern, replacement)
    return url_address


def resolve_link(base_url: Column, link: Column) -> Column:
    """Resolve ``link`` against ``base_url`` and return its address, or null for schemes that have no host."""
    link_path, link_query = (
        F.regexp_extract(link, r"^([^?#]*)([^#]*)", group) for group in (1, 2)
    )
    base_dir = F.regexp_extract(path(base_url), r"(?s)^(.*)/", 1)
    full_path = F.when(link.startswith("/"), link_path).otherwise(
        F.concat(base_dir, F.lit("/"), link_path)
    )
    base_host = F.nullif(host(base_url), F.lit(""))
    return (
        F.when(link.startswith("//"), address(F.concat(F.lit(":"), link)))
        .when(
            link.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"),
            F.when(link.rlike(r"^[^:]*://"), address(link)),
        )
        .when(
            link_path != "",
            F.concat(base_host, _remove_dot_segments(full_path), link_query),
        )
        .when(link_query != "", F.concat(base_host, path(base_url), link_query))
        .otherwise(address(base_url))
    )


def extract_canonical_link(html: Column) -> Column:
    """Return the target of the first ``<link rel="canonical">`` outside comments and scripts, or null."""
    return _extract_attribute(_find_first_tag(html, "link", "rel", "canonical"), "href")


def extract_refresh_link(html: Column) -> Column:
    """Return the target of the first ``<meta http-equiv="refresh">``; empty if it reloads the page, null if absent."""
    content = _extract_attribute(
        _find_first_tag(html, "meta", "http-equiv", "refresh"), "content"
    )
    return F.trim(
        F.regexp_extract(content, r"""(?i)[;,]\s*url\s*=\s*['"]?([^'"]*)""", 1)
    )


def _part(url: Column, number: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PARTS, number)


def _remove_dot_segments(absolute_path: Column) -> Column:
    """Resolve the ``.`` and ``..`` segments of a path that starts with a slash."""

    def apply_segment(acc: Column, segment: Column) -> Column:
        return (
            F.when(segment == "..", F.regexp_extract(acc, r"(?s)^(.*)/", 1))
            .when(segment == ".", acc)
            .otherwise(F.concat(acc, F.lit("/"), segment))
        )

    def normalize_path(raw_path: Column) -> Column:
        segments = F.split(
            F.substr(F.regexp_replace(raw_path, r"(/\.\.?)\z", "$1/"), F.lit(2)), "/"
        )
        return F.when(
            raw_path.contains("/."), F.aggregate(segments, F.lit(""), apply_segment)
        ).otherwise(raw_path)

    return let(absolute_path, normalize_path)


def _find_first_tag(html: Column, tag_name: str, attribute: str, value: str) -> Column:
    tags = find_matches(
        F.regexp_replace(html, _COMMENTS_AND_SCRIPTS, ""), rf"(?i)<{tag_name}\s[^<>]*>"
    )
    matching_tags = F.filter(
        tags, lambda tag: F.lower(_extract_attribute(tag, attribute)) == value
    )
    return F.when(html.rlike(f"(?i){value}"), F.get(matching_tags, 0))


def _extract_attribute(tag: Column, name: str) -> Column:
    raw_value = F.regexp_extract(
        tag, rf"""(?i)\s{name}\s*=\s*("[^"]*"|'[^']*'|[^\s>]*)""", 1
    )
    return F.replace(
        F.btrim(raw_value, F.lit("\"' \t\r\n")), F.lit("&amp;"), F.lit("&")
    )
