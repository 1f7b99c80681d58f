"""Test URL filtering against handwritten cases and a brute-force search. All URLs are synthetic."""

from __future__ import annotations

import random

from gazeloom.llm.queries import URL_RULES
from gazeloom.llm.urls import judge_urls
from tests.llm.corpus import components
from tests.support import assert_rows


def make_pages_df(spark, rows):
    df = spark.createDataFrame(list(rows), "page_id long, url string, html string")
    return df.selectExpr("*", "0 AS host", "0 AS rule", "0 AS address", "0 AS targets")


def test_longest_matching_rule_takes_precedence(spark):
    cases = [
        (
            "https://A.Example.NET/en/x?y#z",
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://notexample.net/en/", "notexample.net", "/en/", "net/", "block"),
        ("x://net/", "net", "/", "net/", "block"),
        ("http://example.net?to=a://b/en/", "example.net", "", None, "allow"),
        ("http://example.net:80/", "example.net:80", "/", None, "allow"),
        ("http://planet/", "planet", "/", None, "allow"),
        (
            "http://É.example.com/de/\n1",
            "É.example.com",
            "/de/\n1",
            "example.com/de/",
            "block",
        ),
        (
            "://" + "a." * 9999 + "org/fr/",
            "a." * 9999 + "org",
            "/fr/",
            "org/fr/",
            "allow",
        ),
        *((url, "", "", None, "allow") for url in ("example.net/", "", None)),
    ] * 2
    result_df = judge_urls(
        make_pages_df(spark, ((None, url, None) for url, *_ in cases)),
        spark.sql(URL_RULES),
    )
    assert_rows(result_df, [(None, *case[1:], None) for case in cases])


def test_resolves_aliases_from_canonical_links_and_meta_refresh(spark):
    def make_canonical_link(url: str) -> str:
        return f'<link href="{url}" REL="canonical">'

    meta_refresh = "<meta http-equiv='refresh' content='0; URL=//a.org/fr/'>"
    cases = [
        (
            "http://a.io/x/1",
            "<p>" * 99_999 + make_canonical_link("https://b.net/#top"),
            "block",
            "net/",
        ),
        ("http://a.io/x/2?q", make_canonical_link("1"), "block", "net/"),
        ("https://a.io/3", make_canonical_link("/x/2?q"), "block", "net/"),
        (
            "http://a.io/4",
            make_canonical_link("http://c.net/") + meta_refresh,
            "allow",
            "org/fr/",
        ),
        ("http://c.net/", "", "block", None),
        (
            "http://a.io/5",
            f"<!-- {make_canonical_link('http://b.net/')} -->",
            "allow",
            None,
        ),
        ("http://a.io/6", '<link rel="icon" href="http://b.net/">', "allow", None),
        (None, make_canonical_link("http://b.net/"), "allow", None),
    ]
    pages_df = make_pages_df(spark, ((n, *case[:2]) for n, case in enumerate(cases)))
    result_df = judge_urls(pages_df, spark.sql(URL_RULES)).select(
        "page_id", "verdict", "alias_rule"
    )
    assert_rows(result_df, [(n, *case[2:]) for n, case in enumerate(cases)])


def test_verdicts_propagate_through_random_redirects(spark):
    rng = random.Random(3)
    edges = [(rng.randrange(150), rng.randrange(150)) for _ in range(65)]
    action_by_host = {
        n: rng.choice(["block", "block", "allow"]) for n in rng.sample(range(150), 30)
    }
    rules = [(action, f"H{n}", None) for n, action in action_by_host.items()]
    rules += [("block", f"h{n}", "") for n in action_by_host] + [
        (None, "h1", "/"),
        ("block", None, "/"),
    ]
    redirects = [(f"http://h{a}/", f"https://h{b}/") for a, b in edges] + [
        (None, "http://h1/")
    ]
    result_df = judge_urls(
        make_pages_df(spark, ((n, f"http://h{n}/", None) for n in range(100))),
        spark.createDataFrame(rules, "action string, host string, path string"),
        spark.createDataFrame(redirects, "source string, target string"),
    )
    root_by_host = components(range(150), edges)

    def expected_verdict(n: int) -> str:
        component_actions = {
            action
            for host, action in action_by_host.items()
            if root_by_host[host] == root_by_host[n]
        }
        return action_by_host.get(n) or (
            "block" if component_actions == {"block"} else "allow"
        )

    assert_rows(
        result_df.select("page_id", "verdict"),
        [(n, expected_verdict(n)) for n in range(100)],
    )


def test_empty_input_returns_no_rows(spark):
    assert_rows(
        judge_urls(make_pages_df(spark, []), spark.sql(URL_RULES).where("false")), []
    )
