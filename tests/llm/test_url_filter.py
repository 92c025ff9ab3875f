"""Tests for URL filtering. All sites, pages and redirects are synthetic."""

import random
from urllib.parse import urldefrag, urljoin

import pytest
from pyspark.sql import functions as F

from eventlens.llm import urls
from eventlens.llm.queries import URL_RULES
from eventlens.llm.url_filter import Rule, evaluate_urls, create_rule_table
from tests import brute_force
from tests.support import to_multiset, frame

PAGE_SCHEMA = "page_id bigint, url string, html string"
BLOCKED_URL = "http://bad.net/es/page"


def apply_url_rules(pages, rules, redirects=None):
    return evaluate_urls(pages, create_rule_table(pages.sparkSession, rules), redirects)


def canonical(link):
    return f'<html><head><link rel="canonical" href="{link}"></head></html>'


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "https://A.Example.COM/en/x?q=/#f": (
            "a.example.com",
            "/en/x",
            "example.com/en/",
            "block",
        ),
        "https://www.example.com/en/": (
            "www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "https://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "https://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "https://example.com?x=/en/": ("example.com", "", None, "allow"),
        "x://net/fr/a\nb://c": ("net", "/fr/a\nb://c", "net/fr/", "block"),
        "http://É.net:80/es/": ("É.net:80", "/es/", None, "allow"),
        "file:///es/": ("", "/es/", None, "allow"),
        "example.com/en/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = [(None, url, None) for url in cases] * 2
    pages = frame(spark, PAGE_SCHEMA, rows).selectExpr(
        "*", "1 AS host", "2 AS address", "3 AS verdict"
    )
    result_df = apply_url_rules(pages, URL_RULES).select(
        "host", "path", "rule", "verdict"
    )
    assert to_multiset(result_df) == to_multiset([*cases.values()] * 2)


def test_blocks_propagate_to_aliases_but_not_through_explicit_allow(spark):
    cases = [
        ("http://a.org/1", canonical(BLOCKED_URL), "block"),
        (
            "http://a.org/sub/2",
            "x" * 300_000 + "<META content='0; URL=../1' HTTP-EQUIV=Refresh>",
            "block",
        ),
        ("https://m.a.org/1/?utm_source=feed#top", "", "block"),
        (
            "http://bad.net/fr/other",
            "<link href=//b.org/mirror rel=canonical>",
            "block",
        ),
        ("http://b.org/mirror", None, "block"),
        ("http://portal.com/", canonical(BLOCKED_URL), "allow"),
        ("http://c.org/moved", canonical("http://portal.com/"), "allow"),
        (
            "http://d.org/quoted",
            f"<!-- {canonical(BLOCKED_URL)} --><script>{canonical(BLOCKED_URL)}</script>",
            "allow",
        ),
        (
            "http://d.org/linked",
            f'canonical <link rel="next" href="{BLOCKED_URL}"><a href="{BLOCKED_URL}">',
            "allow",
        ),
        ("http://a.org/1?page=2", '<meta http-equiv="refresh" content="30">', "allow"),
        (None, canonical(BLOCKED_URL), "allow"),
    ]
    pages = frame(
        spark,
        PAGE_SCHEMA,
        [(page_id, url, html) for page_id, (url, html, _) in enumerate(cases)],
    )
    results = sorted(apply_url_rules(pages, URL_RULES).collect())
    assert [row.verdict for row in results] == [verdict for *_, verdict in cases]
    assert (results[1].rule, results[1].blocked_via) == (None, "bad.net/es/page")


def test_redirect_chains_and_cycles_match_reference_graph_search(spark):
    rng = random.Random(0)
    hosts = rng.choices(["bad.net", "good.com", "plain.org"], [1, 3, 20], k=300)
    page_urls = [f"http://{host}/es/{page_id}" for page_id, host in enumerate(hosts)]
    edges = [(rng.randrange(300), rng.randrange(300)) for _ in range(200)]
    adjacency = brute_force.build_adjacency(
        edge for edge in edges if all(hosts[node] != "good.com" for node in edge)
    )
    blocked = brute_force.nearest_sources(
        adjacency, [page_id for page_id, host in enumerate(hosts) if host == "bad.net"]
    )
    redirects = [(page_urls[source], page_urls[target]) for source, target in edges] + [
        (None, BLOCKED_URL),
        (BLOCKED_URL, None),
    ]
    pages = frame(
        spark,
        PAGE_SCHEMA,
        [(page_id, url, None) for page_id, url in enumerate(page_urls)],
    )
    result_df = apply_url_rules(
        pages, URL_RULES, frame(spark, "url string, location string", redirects)
    )
    assert max(blocked.values())[0] > 3
    assert {
        row.page_id for row in result_df.filter("verdict = 'block'").collect()
    } == blocked.keys()


def test_blocklist_larger_than_broadcast_threshold(spark, monkeypatch):
    monkeypatch.setattr("eventlens.llm.frames.BROADCAST_BYTES", 0)
    rules = spark.range(50_000).selectExpr(
        "'block' AS verdict", "id || '.org' AS host", "'' AS path"
    )
    pages = frame(
        spark,
        PAGE_SCHEMA,
        [(1, "http://a.49999.org", None), (2, "http://149999.org/", None)],
    )
    assert to_multiset(
        evaluate_urls(pages, rules).select("page_id", "rule")
    ) == to_multiset([(1, "49999.org"), (2, None)])


def test_resolve_link_matches_urljoin(spark):
    base_url = "http://a.org/b/c/d?q"
    links = [
        "g",
        "./g/",
        "/g",
        "//h.org/x",
        "?y",
        "#s",
        "",
        "..",
        "../../../g",
        "g/./h/../i?x#y",
        "https://h.org/z",
    ]
    resolved = frame(spark, "link string", zip([*links, "mailto:x"])).select(
        urls.resolve_link(F.lit(base_url), F.col("link"))
    )
    expected = [
        urldefrag(urljoin(base_url, link)).url.partition("://")[2] for link in links
    ]
    assert [row[0] for row in resolved.collect()] == [*expected, None]


def test_ties_empty_inputs_and_invalid_rules(spark):
    pages = frame(spark, PAGE_SCHEMA, [(1, BLOCKED_URL, None)])
    assert (
        apply_url_rules(pages, [Rule("block", "net", "/"), Rule("allow", "NET", "/")])
        .first()
        .verdict
        == "allow"
    )
    assert apply_url_rules(pages, []).first().verdict == "allow"
    assert apply_url_rules(pages.limit(0), URL_RULES).isEmpty()
    with pytest.raises(ValueError):
        apply_url_rules(pages, [Rule("deny", "net", "/")])
