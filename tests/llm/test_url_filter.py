import random
import re

import pyarrow as pa
import pytest

from hoistway.llm import queries
from hoistway.llm.url_filter import classify_urls, create_rules_df
from tests.llm.corpus import make_df, with_conflicting_columns


def pages(spark, rows):
    return make_df(spark, rows, page_id=pa.int64(), url=pa.string())


def test_classifies_urls_with_production_rules(spark):
    expected = {
        "https://WWW.Example.COM/en/a?x#y": (
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
            "allow",
        ),
        "http://a.b.example.com/en/": (
            "a.b.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "http://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://example.com/en": ("example.com", "/en", "com/", "allow"),
        "http://example.com?next=/en/": ("example.com", "", None, "allow"),
        "ftp://net/fr/a://b": ("net", "/fr/a://b", "net/fr/", "block"),
        "http://x.net:80/es/": ("x.net:80", "/es/", None, "allow"),
        "http://É.net/es/\nx": ("É.net", "/es/\nx", "net/es/", "block"),
        f"http://{'a.' * 5000}net/es{'/b' * 5000}": (
            "a." * 5000 + "net",
            "/es" + "/b" * 5000,
            "net/es/",
            "block",
        ),
        "example.com/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages_df = with_conflicting_columns(
        pages(spark, list(enumerate(expected))),
        "host",
        "path",
        "rule",
        "verdict",
        "prefix",
        "page",
    )
    classified_df = classify_urls(pages_df, create_rules_df(spark, queries.URL_RULES))
    assert {row.url: row[1:5] for row in classified_df.collect()} == expected


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_matches_brute_force(spark, broadcast_bytes):
    rng = random.Random(1)

    def generate_host():
        return ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(1, 3)))

    def generate_path():
        return "".join(rng.choices(["/", "/x", "/xy", "/y/"], k=rng.randint(0, 3)))

    def find_most_specific_rule(url):
        url_host, url_path = re.search("://([^/]*)(.*)", url).groups()
        matching_rules = [
            (
                len(domain + prefix),
                len(domain),
                verdict == "block",
                domain + prefix,
                verdict,
            )
            for verdict, domain, prefix in rules
            if f".{url_host}".endswith(f".{domain}") and url_path.startswith(prefix)
        ]
        return max(matching_rules)[3:] if matching_rules else (None, "block")

    rules = [
        (rng.choice(["allow", "block"]), generate_host(), generate_path())
        for _ in range(60)
    ]
    urls = [f"http://{generate_host()}{generate_path()}" for _ in range(400)]
    classified_df = classify_urls(
        pages(spark, list(enumerate(urls))),
        create_rules_df(spark, rules),
        "block",
        broadcast_bytes,
    )
    assert [(row.rule, row.verdict) for row in sorted(classified_df.collect())] == list(
        map(find_most_specific_rule, urls)
    )


def test_duplicate_rows_null_ids_and_edge_case_rules(spark):
    rules = [
        ("allow", "A.org", None),
        ("block", "a.org", ""),
        (None, "a.org", "/x"),
        ("allow", None, "/x"),
    ]
    pages_df = pages(
        spark,
        [
            (1, "http://a.org/x"),
            (1, "http://a.org/x"),
            (None, "http://a.org"),
            (1, "http://b.org/x"),
        ],
    )
    classified_rows = (
        classify_urls(pages_df, create_rules_df(spark, rules))
        .select("page_id", "verdict")
        .collect()
    )
    assert sorted(map(tuple, classified_rows), key=str) == [
        (1, "allow"),
        (1, "block"),
        (1, "block"),
        (None, "block"),
    ]


def test_empty_tables(spark):
    assert (
        classify_urls(
            pages(spark, []), create_rules_df(spark, queries.URL_RULES)
        ).count()
        == 0
    )
    assert (
        classify_urls(pages(spark, [(1, "http://a.com/")]), create_rules_df(spark, []))
        .first()
        .verdict
        == "allow"
    )
