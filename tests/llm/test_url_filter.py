"""Tests for the URL filter against brute-force rule matching. All URLs are synthetic."""

from __future__ import annotations

import random
import re

from tests.llm.corpora import ascii_lower, row_multiset
from viewlake.llm.queries import URL_RULES
from viewlake.llm.url_filter import RULE_SCHEMA, classify_urls


def run_url_filter(spark, urls, rules, default="allow"):
    pages_df = spark.createDataFrame([(url,) for url in urls], "url string")
    return classify_urls(
        pages_df, spark.createDataFrame(rules, RULE_SCHEMA), default
    ).collect()


def brute_force(url, rules, default):
    host, path = re.match(
        r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
    ).groups()
    host = ascii_lower(host)
    matching_rules = [
        (len(domain + prefix), len(domain), verdict, domain + prefix)
        for domain, prefix, verdict in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    *_, verdict, rule = max(matching_rules, default=(default, None))
    return url, host, path, rule, verdict


def test_parses_and_classifies_example_urls(spark):
    expected = [
        (
            "https://a.example.com/en/1?x=/y",
            "a.example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        (
            "http://m.WWW.Example.com/en/#z",
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        ("http://badexample.com/en/1", "badexample.com", "/en/1", "com/", "allow"),
        ("http://example.com/EN/1", "example.com", "/EN/1", "com/", "allow"),
        ("http://example.com?to=http://x.net/es/", "example.com", "", None, "allow"),
        ("ftp://net/es/", "net", "/es/", "net/es/", "block"),
        ("ftp://net/es/", "net", "/es/", "net/es/", "block"),
        ("http://x.net:80/es/", "x.net:80", "/es/", None, "allow"),
        ("http://É.NET/fr/\n", "É.net", "/fr/\n", "net/fr/", "block"),
        ("example.com/en/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    assert row_multiset(
        run_url_filter(spark, [row[0] for row in expected], URL_RULES)
    ) == row_multiset(expected)


def test_nested_rules_match_brute_force_with_skewed_hosts(spark, tiny_batches):
    rng = random.Random(1)

    def random_host(max_labels):
        return ".".join(
            rng.choices(["a", "ab", "a-b", "é", "l" * 70], k=rng.randint(1, max_labels))
        )

    def random_path():
        return "".join(rng.choices(["/", "/x", "/xy"], k=rng.randint(0, 3)))

    rules = [
        (random_host(3), random_path(), rng.choice(["allow", "block"]))
        for _ in range(150)
    ]
    urls = [
        f"http://{'a.ab' if n % 3 == 0 else random_host(4)}{random_path()}?{n}"
        for n in range(1500)
    ]
    assert row_multiset(run_url_filter(spark, urls, rules, "block")) == row_multiset(
        brute_force(url, rules, "block") for url in urls
    )


def test_incomplete_rules(spark):
    rules = [
        (None, "/", "block"),
        ("", "", "block"),
        ("a.org", "/", None),
        ("B.org", None, "block"),
    ]
    rule_by_url = {
        row.url: row.rule
        for row in run_url_filter(spark, ["x://a.org/", "x://b.org", "none"], rules)
    }
    assert rule_by_url == {"x://a.org/": None, "x://b.org": "b.org", "none": None}
