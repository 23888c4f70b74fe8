"""Tests for URL filtering against a brute-force scan of all rules. All URLs are synthetic."""

import random
import re

import pytest
from pyspark.errors import PySparkException

from tests.llm.corpora import assert_query_matches_sql
from tests.support import assert_same_rows, data_dir, frame, physical_plan, records
from ticketloom.llm import queries, queries_sql
from ticketloom.llm.url_filter import apply_url_rules, create_rules_df

RULES_SCHEMA = "verdict string, host string, path string"
EDGE_CASE_URLS = [
    None,
    "",
    "example.org/es/1",
    "://",
    "http:///es/",
    "HTTP://WWW.Example.ORG/es/1",
    "http://example.org/ES/1",
    "http://Éxample.org/es/1",
    "http://badexample.org/es/1",
    "http://org/",
    "http://example.org/en/123?x=/es/#y",
    "http://example.org#/es/",
    "http://a.com/de/\nb://c.org/",
    f"http://{'a.' * 20_000}example.org/es/{'b/' * 100_000}",
]


def make_pages_df(spark, urls, *conflicting_columns):
    pages = frame(spark, list(enumerate(urls)), "page_id bigint, url string")
    return pages.withColumns({name: pages["page_id"] for name in conflicting_columns})


def brute_force_match(url, rules) -> dict:
    url_match = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (
        (url_match[1].encode().lower().decode(), url_match[2])
        if url_match
        else ("", "")
    )
    matching_rules = [
        rule
        for rule in rules
        if f".{host}".endswith(f".{rule[1]}") and path.startswith(rule[2])
    ]
    best = max(
        matching_rules,
        key=lambda rule: (len(rule[1] + rule[2]), len(rule[1]), rule[0]),
        default=None,
    )
    return {
        "host": host,
        "path": path,
        "rule": best and best[1] + best[2],
        "verdict": best and best[0],
    }


def assert_matches_brute_force(spark, urls, rules, **options):
    result_rows = records(
        apply_url_rules(
            make_pages_df(spark, urls), frame(spark, rules, RULES_SCHEMA), **options
        ),
        "page_id",
    )
    actual = [
        {name: row[name] for name in ("host", "path", "rule", "verdict")}
        for row in result_rows
    ]
    assert [row | {"verdict": row["rule"] and row["verdict"]} for row in actual] == [
        brute_force_match(url, rules) for url in urls
    ]


def test_edge_case_urls_match_brute_force(spark):
    assert_matches_brute_force(spark, EDGE_CASE_URLS * 2, queries.URL_RULES)


def test_prefix_collisions_with_rules_too_large_to_broadcast(spark, nothing_is_small):
    rng = random.Random(0)

    def random_host_and_path(max_labels: int, max_path_chars: int) -> tuple[str, str]:
        host = ".".join(
            rng.choices(["a", "b", "ab", "c"], k=rng.randint(2, max_labels))
        )
        return host, "/" + "".join(
            rng.choices("xyé/", k=rng.randint(1, max_path_chars))
        )

    rules = [
        (rng.choice(["allow", "block"]), *random_host_and_path(3, 3))
        for _ in range(600)
    ]
    urls = ["http://{}{}".format(*random_host_and_path(5, 6)) for _ in range(1000)]
    assert_matches_brute_force(spark, urls + urls[:1] * 500, rules, prefix_bytes=1)


def test_obfuscated_urls_are_matched_by_canonical_form(spark):
    obfuscated = [
        "me@bad.net:80/ads/",
        "BAD.net./ads/",
        "b%61d..net/%61ds/",
        "bad.net//x/.././ads/.",
        "bad.net/../ads/",
    ]
    urls = [
        f"http://{address}"
        for address in [
            *obfuscated,
            "worse.net",
            "bad.net/ok/../ads/",
            "bad.net/a+b/%zz",
            "",
        ]
    ]
    rules = create_rules_df(
        spark,
        [
            ("block", "bad.net", "/ads/"),
            ("allow", "bad.net", "/ok"),
            ("block", "worse.net", "/"),
        ],
    )

    def get_verdicts(**options):
        return [
            row["verdict"]
            for row in records(
                apply_url_rules(make_pages_df(spark, urls), rules, **options), "page_id"
            )
        ]

    assert get_verdicts() == ["block"] * 6 + ["allow", "allow", "block"]
    assert get_verdicts(canonical_first=True, default="block") == ["block"] * 9


def test_tie_breaking_and_incomplete_rules(spark):
    rules = [
        ("block", "net", "/ab"),
        ("allow", "X.net", "/"),
        ("allow", "y.net", None),
        ("block", "y.net", ""),
    ]
    rules += [(None, "z.net", "/"), ("block", None, "/"), ("block", "", "/")]
    pages = make_pages_df(
        spark,
        ["a://x.net/ab", "a://y.net", "a://z.net/"],
        "rule",
        "host",
        "count",
        "address",
        "page",
    )
    result = apply_url_rules(pages, frame(spark, rules, RULES_SCHEMA))
    expected = [(0, "x.net/", "allow"), (1, "y.net", "block"), (2, None, "allow")]
    assert_same_rows(
        records(result.select("address", "rule", "verdict")),
        [dict(enumerate(row)) for row in expected],
    )


def test_invalid_verdict_raises(spark):
    with pytest.raises(PySparkException, match="not deny"):
        apply_url_rules(
            make_pages_df(spark, ["a://b/"]),
            create_rules_df(spark, [("deny", "b", "/")]),
        )


def test_empty_tables(spark):
    assert (
        records(
            apply_url_rules(
                make_pages_df(spark, []), create_rules_df(spark, queries.URL_RULES)
            )
        )
        == []
    )
    assert (
        apply_url_rules(
            make_pages_df(spark, ["a://b/"]), create_rules_df(spark, [])
        ).first()["verdict"]
        == "allow"
    )


def test_query_matches_sql_and_prunes_html_column(spark):
    assert_query_matches_sql(spark, queries.url_filter, queries_sql.URL_VERDICTS)
    plan = physical_plan(queries.url_filter(spark, data_dir("sf0.001")))
    assert "html" not in plan and "Python" not in plan
