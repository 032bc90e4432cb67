"""Rules for web addresses against a plain version, on made-up addresses."""

import itertools

import pytest

from rentwise.llm.url_rules import judge_urls
from tests.llm import brute

RULES = [
    ("net", "/", "block"), ("example.net", "/en/", "allow"), ("Example.com", "/de/", "block"), ("org", "/fr/", "allow"),
    ("a.org", "", "block"), ("a.org", "/x", "allow"), ("a.org", "/x", "block"), ("b.a.org", "/x/y/z", "allow"),
    (None, "/", "block"), ("", "/", "block"), ("com", None, "block"),
]
HOSTS = ["net", "WWW.example.NET", "example.com", "notexample.com", "a.org", "b.a.org", "org.", ".org", "", "a.org:80"]
PATHS = ["", "/", "/en/page?x=/fr/", "/en", "/de/a#b", "/fr//", "/x", "/xylophone", "/x/y/z/1/2/3", "?q=://net/", "/EN/"]


@pytest.fixture(scope="module")
def urls():
    urls = [f"https://{host}{path}" for host, path in itertools.product(HOSTS, PATHS)]
    return [*urls, None, "", "example.net/en/", "://net/", "a://b://net/", "http://org/fr/" + "deep/" * 3000, urls[3], urls[3]]


def test_longest_rule_wins(spark, urls):
    # Columns named like those that the operator adds.
    pages = spark.createDataFrame([(url, 1, "x") for url in urls], "url string, host int, rule string").repartition(3)
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    got = judge_urls(pages, rules).select("page.url", "host", "path", "rule", "verdict").collect()
    lowered = [(h.lower() if h else h, p, v) for h, p, v in RULES]
    assert sorted(map(tuple, got), key=repr) == sorted(brute.judge_urls(urls, lowered), key=repr)


def test_pages_without_rules_get_the_default(spark):
    rules = spark.createDataFrame([], "host string, path string, verdict string")
    pages = spark.createDataFrame([("http://a.net/",), (None,)], "url string")
    assert [row.verdict for row in judge_urls(pages, rules, default="block").collect()] == ["block"] * 2
    assert judge_urls(pages.limit(0), rules).count() == 0
