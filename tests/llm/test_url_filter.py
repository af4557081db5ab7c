"""Tests for URL canonicalization, site rules and exact blocklist matching behind a Bloom filter."""

import pytest
from pyspark.sql import functions as F

from tests.comparison import collect_sorted_rows
from tests.llm.corpus import assert_input_columns_preserved, documents
from tests.samples import make_df
from tillbook.llm.url_filter import SiteRule, classify_urls
from tillbook.llm.urls import canonical_url


def make_urls_df(spark, urls):
    return make_df(spark, "url string", [(url,) for url in urls])


def test_equivalent_urls_have_same_canonical_form(spark):
    cases = {
        "HTTPS://user@WWW.Shop.example:443/a/./x/../b//?z=1&utm_source=feed&a=2#top": "shop.example/a/b?a=2&z=1",
        "http://shop.example./%61/b/index.html?a=2&z=1": "shop.example/a/b?a=2&z=1",
        "http://shop.example:8080/A+b%zz": "shop.example:8080/A+b%zz",
        "http://shop.example?ref=x": "shop.example/",
        "http://shop.example/../..#a?b=1": "shop.example/",
        **dict.fromkeys(["shop.example/a", "http:///a", "", None]),
    }
    assert (
        dict(make_urls_df(spark, cases).select("url", canonical_url("url")).collect())
        == cases
    )


def test_longest_matching_rule_takes_precedence_over_blocklist(spark):
    rules = [
        SiteRule("allow", "com"),
        SiteRule("block", "a.com", "/en/"),
        SiteRule("allow", "www.a.com", "/en/"),
    ]
    cases = {
        "http://M.A.com/en/1?x#y": ("m.a.com", "/en/1", "a.com/en/", "block"),
        "http://www.a.com/en/1": ("www.a.com", "/en/1", "www.a.com/en/", "allow"),
        "http://ba.com/en/1": ("ba.com", "/en/1", "com/", "allow"),
        "http://a.com/EN/1": ("a.com", "/EN/1", "com/", "allow"),
        "http://a.com?to=http://b.com/": ("a.com", "", None, "allow"),
        "http://É.org/listed": ("É.org", "/listed", None, "block"),
        **dict.fromkeys(["a.com/en/", None], ("", "", None, "allow")),
    }
    blocklist_df = make_urls_df(
        spark,
        [
            "https://É.org/listed/",
            "https://É.org/listed",
            "http://ba.com/en/1",
            "junk",
            None,
        ],
    )
    result = classify_urls(make_urls_df(spark, cases), blocklist_df, rules).select(
        "url", "host", "path", "rule", "verdict"
    )
    rows = result.collect()
    assert len(rows) == len(cases) and {row[0]: row[1:] for row in rows} == cases


@pytest.mark.parametrize("max_blocks", [1, 2**10])
def test_removes_false_positives_even_when_bloom_filter_is_saturated(spark, max_blocks):
    doc_ids = [*range(900), *[3] * 450]
    pages_df = documents(
        spark, [(doc_id, f"http://site.example/{doc_id}") for doc_id in doc_ids]
    )
    pages_df = pages_df.withColumnRenamed("text", "url").withColumn(
        "verdict", F.lit("old")
    )
    blocklist_df = make_urls_df(
        spark, [f"https://www.site.example/{doc_id}/" for doc_id in range(0, 900, 3)]
    )
    result = classify_urls(pages_df, blocklist_df, max_blocks=max_blocks)
    assert collect_sorted_rows(result, "doc_id", "verdict") == sorted(
        (n, "allow" if n % 3 else "block") for n in doc_ids
    )
    assert_input_columns_preserved(result)


def test_handles_empty_input_or_blocklist(spark):
    urls_df = make_urls_df(spark, ["http://a.example/"])
    empty_df = make_urls_df(spark, [])
    assert collect_sorted_rows(classify_urls(urls_df, empty_df), "verdict") == [
        ("allow",)
    ]
    assert classify_urls(empty_df, urls_df).count() == 0
