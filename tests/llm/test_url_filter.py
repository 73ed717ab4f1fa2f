"""Tests for URL filtering rules and learned templates on synthetic URLs."""

import pytest

from tallyard.llm.queries import URL_RULES, url_verdicts
from tallyard.llm.url_filter import Rule, TemplateOptions, classify_urls
from tests.building import create_df
from tests.llm.corpora import documents

URLS_SCHEMA = "url string, unwanted boolean"


def test_longest_matching_rule_takes_precedence(spark):
    expected = {
        "http://A.Example.NET/en/1?x=/y#z": (
            "a.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "x://net/": ("net", "/", "net/", "block"),
        "http://example.net?/en/": ("example.net", "", None, "allow"),
        "http://internet/": ("internet", "/", None, "allow"),
        "http://É.net:80/\n": ("É.net:80", "/\n", None, "allow"),
        "http://example.com/de/": ("example.com", "/de/", "example.com/de/", "block"),
        "://x.org/fr/#http://y.net/": ("x.org", "/fr/", "org/fr/", "allow"),
        "example.net/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = [(url, None, "old") for url in expected] * 2
    actual = classify_urls(
        documents(spark, rows, f"{URLS_SCHEMA}, host string"), URL_RULES
    ).collect()
    assert len(actual) == len(rows) and {row.row for row in actual} == {"unrelated"}
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict) for row in actual
    } == expected


def test_blocks_unlabelled_urls_matching_high_purity_templates(spark, tiny_thresholds):
    def generate_labelled_urls(
        prefix: str, n_urls: int, n_unwanted: int
    ) -> list[tuple]:
        return [(f"http://{prefix}/{n}.html", n < n_unwanted) for n in range(n_urls)]

    labelled_rows = [
        *generate_labelled_urls("a.test/tag", 30, 29),
        *generate_labelled_urls("a.test/search", 30, 30),
        *generate_labelled_urls("a.test/news", 100, 2),
        *(
            row
            for name in "uvwxyz"
            for row in generate_labelled_urls(f"a.test/{name}", 2, 0)
        ),
        *generate_labelled_urls("b.test/tag", 27, 0),
        *generate_labelled_urls("c.test/tag", 1, 1),
    ]
    expected = {
        "http://a.test/tag/999.html": ("/{search..tag}/{n}.html", "block"),
        "http://a.test/search/777.html": ("/{search..tag}/{n}.html", "allow"),
        "http://a.test/news/999.html": ("/news/{n}.html", "allow"),
        "http://a.test/unseen/999.html": ("/*/{n}.html", "allow"),
        "http://b.test/tag/999.html": ("/tag/{n}.html", "allow"),
        "http://c.test/tag/999.html": ("/tag/{n}.html", "allow"),
        "http://d.test/0123456789abcdef01/x" + "/y" * 5_000: ("/{id}/x/**", "allow"),
    }
    urls_df = create_df(
        spark, URLS_SCHEMA, [*labelled_rows, *((url, None) for url in expected)]
    )
    rules = [Rule("allow", "a.test", "/search/777")]
    classified_df = classify_urls(urls_df, rules, TemplateOptions(max_depth=2))
    rows_by_url = {
        row.url: row for row in classified_df.filter("unwanted IS NULL").collect()
    }
    assert {
        url: (row.template, row.verdict) for url, row in rows_by_url.items()
    } == expected
    # 62 of the 200 labelled URLs are unwanted, so the prior adds pseudocounts of 0.62 unwanted out of 2.
    assert rows_by_url["http://a.test/tag/999.html"].purity == pytest.approx(59.62 / 62)
    assert rows_by_url["http://c.test/tag/999.html"].purity == pytest.approx(1.62 / 3)


def test_empty_input_returns_no_rows(spark):
    assert classify_urls(create_df(spark, URLS_SCHEMA, [])).collect() == []


def test_url_verdicts_query_classifies_every_page(spark, medium_tables):
    classified_df = url_verdicts(spark, medium_tables)
    assert classified_df.columns[:5] == ["page_id", "host", "path", "rule", "verdict"]
    rows = classified_df.collect()
    assert len(rows) == spark.read.parquet(f"{medium_tables}/pages.parquet").count()
    assert all(
        (row.verdict == "block") == (row.purity >= 0.7)
        for row in rows
        if row.rule is None
    )
