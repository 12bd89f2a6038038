"""Tests for URL filter rules and path templates. All hosts are fictitious."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col

from tests.builders import rows
from tests.llm.texts import add_conflicting_columns, table
from trendlens.llm.queries import URL_RULES
from trendlens.llm.url_filter import BLOCK, Rule, filter_urls, looks_like_spam
from trendlens.llm.url_templates import TemplateTree, TreeSettings


def make_pages_df(spark, records):
    return add_conflicting_columns(
        table(spark, "page_id bigint, url string, junk boolean", records)
    )


def test_parses_urls_and_applies_longest_matching_rule(spark):
    cases = {
        "https://A.Example.ORG/es/1?x#y": (
            "a.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/12": (
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://example.org?to=/es/": ("example.org", "", None, "allow"),
        "x://É.com/de/a://b": ("É.com", "/de/a://b", "com/de/", "block"),
        "http://a.com:80/de/": ("a.com:80", "/de/", None, "allow"),
        "http://com/fr/\nx": ("com", "/fr/\nx", "com/fr/", "allow"),
        "http://a.net" + "/x" * 50_000: ("a.net", "/x" * 50_000, None, "allow"),
        "example.org/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    records = [(n, url, None) for n, url in enumerate(cases)] + [(None, None, None)] * 2
    result_df = filter_urls(
        make_pages_df(spark, records), URL_RULES, settings=TreeSettings(depth=2)
    )
    actual = rows(result_df, "page_id", "host", "path", "rule", "verdict")
    assert [row[1:] for row in actual] == [cases[None]] * 2 + list(cases.values())


def test_merges_variable_segments_and_similar_branches_but_isolates_spam_branch(spark):
    slugs = [first + second for first in "abcde" for second in "vwxyz"]
    urls = [
        ("h", f"/{section}/{slug}", False)
        for section in ("news", "blog")
        for slug in slugs
    ]
    urls += [
        ("h", f"/{section}/ad-{n}.html", True)
        for section in ("news", "blog")
        for n in range(25)
    ]
    urls += [("h", f"/tag/{slug}", True) for slug in slugs[:12]] + [("h", "/", None)]
    tree = TemplateTree.fit(
        table(spark, "host string, path string, is_bad boolean", urls)
    )
    assert rows(tree.templates(), "template", "labelled", "bad") == [
        ("/", 112, 62),
        ("/*", 0, 0),
        ("/*/", 100, 50),
        ("/*/*", 50, 0),
        ("/*/ad-{n}.html", 50, 50),
        ("/tag/", 12, 12),
        ("/tag/*", 12, 12),
    ]

    unseen_urls = [
        ("h", "/shop/ad-7.html"),
        ("h", "/shop/x"),
        ("h", "/tag/a/b"),
        ("other", "/tag/x"),
    ]
    scored_df = tree.score(
        table(spark, "host string, path string", unseen_urls), spread_by="path"
    )
    host_purity = (62 + 8 * 0.3) / 120
    section_purity = (50 + 8 * host_purity) / 108
    assert rows(scored_df, "path", "template", "purity") == [
        (
            "/shop/ad-7.html",
            "/*/ad-{n}.html",
            pytest.approx((50 + 8 * section_purity) / 58),
        ),
        ("/shop/x", "/*/*", pytest.approx(8 * section_purity / 58)),
        ("/tag/a/b", "/tag/", pytest.approx((12 + 8 * host_purity) / 20)),
        ("/tag/x", None, None),
    ]


def test_blocks_template_with_enough_evidence_unless_rule_allows(spark):
    urls = [(f"http://many.com/en/{n}", True) for n in range(30)] + [
        ("http://few.com/en/1", True)
    ]
    urls += [("http://many.com/en/99", None), ("http://many.com/fr/1", True)]
    records = [(n, *page) for n, page in enumerate(urls)]
    result_df = filter_urls(make_pages_df(spark, records), URL_RULES, col("junk"))
    verdicts = rows(result_df, "page_id", "verdict")
    assert [verdict for _, verdict in verdicts] == ["block"] * 30 + [
        "allow",
        "block",
        "allow",
    ]


def test_spam_keywords_match_only_whole_words_in_url_or_title(spark):
    records = [
        ("a://casino-x.b", ""),
        ("a://b/roads", "poker"),
        ("a://b", "<TITLE>Pills</TITLE>"),
    ]
    pages_df = table(spark, "url string, html string", [*records, ("a://casino", None)])
    labels = pages_df.select(looks_like_spam(col("url"), col("html"))).collect()
    assert [label for (label,) in labels] == [True, False, True, None]


def test_handles_empty_input_and_rejects_invalid_verdict(spark):
    assert rows(filter_urls(make_pages_df(spark, []), [Rule(BLOCK, "net", "/")])) == []
    with pytest.raises(ValueError, match="deny"):
        filter_urls(make_pages_df(spark, []), [Rule("deny", "net", "/")])
